"""Helpers for building small test tables. All people, addresses and orders in the tests are synthetic."""

import datetime as dt
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starloom import schemas

NAN = float("nan")
INFINITY = float("inf")
SOURCE_TABLES = (
    schemas.RAW_ORDERS,
    schemas.CSV_ORDERS,
    schemas.ORDER_CSV_FILES,
    schemas.SOURCE_CUSTOMERS,
    schemas.CUSTOMER_CHANGES,
    schemas.RAW_ARTICLES,
    schemas.ARTICLE_RESPONSES,
    schemas.PRODUCT_RESPONSES,
)

parse_timestamp = dt.datetime.fromisoformat
day = dt.date.fromisoformat


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return table(
        spark, schemas.Table.of(schema), (dict(zip(schema.names, row)) for row in rows)
    )


def _to_arrow_table(table_def: schemas.Table, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_def.schema))


def table(
    spark: SparkSession, table_def: schemas.Table, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries using the table's schema. Keys not in the schema are ignored."""
    return spark.createDataFrame(_to_arrow_table(table_def, rows), table_def.schema)


def write_parquet_file(
    path: Path | str, table_def: schemas.Table, rows: Iterable[Mapping]
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_def, rows), path)


def write_sources(folder: str, **rows: Iterable[Mapping]) -> str:
    """Write all source tables to a folder and return its path. Omitted tables are written empty."""
    for table_def in SOURCE_TABLES:
        write_parquet_file(
            f"{folder}/{table_def.name}.parquet",
            table_def,
            rows.get(table_def.name, ()),
        )
    return folder


def make_order(order_id: str | None = "O1", **overrides) -> dict:
    return {
        "order_id": order_id,
        "customer_id": "C1",
        "product_id": "P1",
        "amount": 10.0,
        "quantity": 1,
        "order_date": parse_timestamp("2024-01-15 12:00"),
        "status": "paid",
        "channel": "Web",
        "batch_date": day("2024-01-15"),
        **overrides,
    }


def make_customer(customer_id: str | None = "C1", **overrides) -> dict:
    return {
        "id": customer_id,
        "name": f"Name of {customer_id}",
        "email": f"{customer_id}@mail.example",
        "segment": "plus",
        "created_at": parse_timestamp("2023-01-01"),
        "active": True,
        "updated_at": parse_timestamp("2024-01-15"),
        "batch_date": day("2024-01-15"),
        **overrides,
    }


def make_article(article_id: str | None = "A1", **overrides) -> dict:
    return {
        "article_id": article_id,
        "title": f"Title of {article_id}",
        "category": "sport",
        "published_at": parse_timestamp("2024-01-15 08:00"),
        "views": 1,
        "author_id": "R1",
        "batch_date": day("2024-01-15"),
        **overrides,
    }
