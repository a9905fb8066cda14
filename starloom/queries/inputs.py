"""Source tables and run dates shared by the queries."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.operators.cleaning import nullify_missing_markers
from starloom.plans import csv_star, customers, extracts, star
from starloom.run import Days, Run
from starloom.sources.parquet import read_table, repartition_across_cores

RUN = Run(dt.date(2024, 1, 15), dt.datetime(2024, 1, 15, 3))
LATER_RUN = Run(dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 3))
THROUGH_RUN = Days(last=RUN.date)
AFTER_RUN = Days.after(RUN.date)
END_OF_JANUARY = dt.date(2024, 1, 31)


@dataclass(frozen=True)
class Inputs:
    """Reader for the source tables in a data directory."""

    spark: SparkSession
    data_dir: str

    def read(self, table: schemas.Table) -> DataFrame:
        return read_table(self.spark, f"{self.data_dir}/{table.name}.parquet", table)

    def orders(self) -> DataFrame:
        return self.read(schemas.RAW_ORDERS)

    def sales(self) -> DataFrame:
        return star.sales(self.orders())

    def articles(self) -> DataFrame:
        return self.read(schemas.RAW_ARTICLES)

    def source_customers(self) -> DataFrame:
        return self.read(schemas.SOURCE_CUSTOMERS)

    def active_customers(self) -> DataFrame:
        return extracts.active_customers(self.source_customers())

    def valid_customers(self) -> DataFrame:
        return star.valid_customers(self.active_customers())

    def customer_changes(self) -> DataFrame:
        return self.read(schemas.CUSTOMER_CHANGES)

    def customer_versions(self) -> DataFrame:
        return customers.union_customer_versions(
            self.source_customers(), self.customer_changes()
        )

    def lake_inputs(self) -> list[tuple[schemas.Table, DataFrame]]:
        """Return the three unvalidated star schema inputs, projected to their declared columns."""
        dfs = (self.orders(), self.active_customers(), self.articles())
        return [
            (table, df.select(*table.columns))
            for table, df in zip(schemas.INPUT_TABLES, dfs)
        ]

    def csv_orders(self) -> DataFrame:
        """Return the raw CSV orders with missing-value markers replaced by null."""
        return nullify_missing_markers(self.read(schemas.CSV_ORDERS))

    def csv_customers(self) -> DataFrame:
        return extracts.active_customers(
            self.source_customers(), csv_star.CUSTOMER_COLUMNS
        )

    def csv_drop(self) -> DataFrame:
        return repartition_across_cores(self.read(schemas.ORDER_CSV_FILES))

    def article_responses(self) -> DataFrame:
        return repartition_across_cores(self.read(schemas.ARTICLE_RESPONSES))

    def product_responses(self) -> DataFrame:
        return repartition_across_cores(self.read(schemas.PRODUCT_RESPONSES))
