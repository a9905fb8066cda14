"""Cleaning and profiling of CSV order files delivered by the branches, each with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.files import materialize
from starloom.functions.columns import all_not_null, concat_matching_labels, sum_or_zero
from starloom.functions.dates import day_of
from starloom.operators.joins import look_up
from starloom.plans.csv_star import cast_orders
from starloom.schemas import CSV_ORDERS
from starloom.sources.csv import cell, clean_records, has_duplicate_names, with_header

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "amount",
    "quantity",
    "price",
    "order_date",
    "channel",
)


def order_cells(accepted: DataFrame) -> DataFrame:
    """Explode the accepted files into one row per record, with the order columns as strings."""
    return accepted.withColumn("cells", F.explode("records")).select(
        "file_name", *map(cell, ORDER_COLUMNS)
    )


def clean_orders(accepted: DataFrame) -> DataFrame:
    """Clean each file independently, then cast the remaining orders and assign their size bands."""
    return cast_orders(order_cells(accepted.withColumn("records", clean_records())))


def summarize_header_layouts(csv_files: DataFrame) -> DataFrame:
    """Return one row per header layout with its file count and differences from the expected columns."""

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), "|")

    expected = F.lit(CSV_ORDERS.columns)
    layouts = (
        with_header(csv_files)
        .groupBy(F.array_join("names", "|").alias("layout"))
        .agg(F.count("*").alias("file_count"), F.min("names").alias("names"))
    )
    return layouts.select(
        "layout",
        "file_count",
        format_names(F.array_except(expected, "names")).alias("missing_columns"),
        format_names(F.array_except("names", expected)).alias("extra_columns"),
        has_duplicate_names(F.col("names")).alias("has_collision"),
    )


def clean_orders_with_file(accepted: DataFrame) -> DataFrame:
    """Return cleaned orders with file metadata in the `file` struct. A file with no orders gets one placeholder row."""

    def is_column_missing(name: str) -> Column:
        return ~F.array_contains("names", name)

    skip_conditions = {
        "dates": is_column_missing("order_date"),
        "bands": is_column_missing("amount"),
        "customers": is_column_missing("customer_id"),
        "aggregate": is_column_missing("order_date") | is_column_missing("amount"),
    }
    file_metadata = F.struct(
        "file_name",
        F.size("records").cast("long").alias("records"),
        (~skip_conditions["customers"]).alias("matched"),
        (~skip_conditions["aggregate"]).alias("aggregated"),
        concat_matching_labels(skip_conditions).alias("skipped_steps"),
    )
    # Compute the metadata before the explode to avoid copying a file's entire records array to every row.
    files_with_metadata = accepted.select(
        file_metadata.alias("file"), "names", clean_records().alias("clean")
    )
    records = files_with_metadata.withColumn("cells", F.explode_outer("clean"))
    return cast_orders(
        records.select(
            "file",
            F.col("cells").isNotNull().alias("is_record"),
            *map(cell, ("customer_id", "amount", "order_date"))
        )
    )


def simulate_file_loads(accepted: DataFrame, customers: DataFrame) -> DataFrame:
    """Simulate running the CSV job on each file independently, using a single query plan for all files.

    `customers` must be the job's cleaned customers. skipped_steps lists the steps skipped due to missing columns.
    """
    orders = materialize(clean_orders_with_file(accepted), "csv-records")
    version_counts = customers.groupBy(F.col("id").alias("customer_id")).agg(
        F.count("*").alias("versions")
    )
    match_count = F.when(F.col("file.matched"), F.col("versions"))
    fact_rows = F.when(F.col("is_record"), F.coalesce(match_count, F.lit(1))).otherwise(
        0
    )
    daily_totals = (
        look_up(orders, version_counts, ["customer_id"], null_safe=True)
        .groupBy("file", day_of("order_date").alias("date"), "amount_category")
        .agg(
            F.count_if("is_record").alias("clean_rows"),
            F.sum(fact_rows).alias("fact_rows"),
            F.sum(fact_rows * F.col("amount")).alias("revenue"),
        )
    )
    in_aggregate = all_not_null(["date", "amount_category"])
    file_totals = daily_totals.groupBy("file").agg(
        F.sum("clean_rows").alias("clean_rows"),
        F.sum("fact_rows").alias("fact_rows"),
        F.count_if(in_aggregate).alias("aggregate_rows"),
        sum_or_zero(F.when(in_aggregate, F.col("revenue"))).alias("total_revenue"),
    )
    return file_totals.select(
        "file.file_name",
        "file.records",
        "clean_rows",
        "fact_rows",
        "file.aggregated",
        "aggregate_rows",
        "total_revenue",
        "file.skipped_steps",
    )
