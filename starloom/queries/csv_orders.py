"""Queries over CSV orders: the standalone job's tables and the file drops from branches."""

from pyspark.sql import DataFrame, SparkSession

from starloom.files import materialize, create_scratch_dir
from starloom.jobs.csv_load import clean_and_report
from starloom.jobs.ingest import ingest_csv_drop, try_each_file
from starloom.operators.cleaning import clean
from starloom.operators.summaries import count_rows_by_table
from starloom.plans import csv_drop, csv_star
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import RUN, Inputs
from starloom.schemas import ORDER_CSV_FILES
from starloom.sinks.warehouse import ParquetWarehouse
from starloom.sources.csv import accepted_files, infer_types_per_file, parse_drop_files


def _load_and_read_back(df: DataFrame, table: str) -> DataFrame:
    """Write a table to an empty warehouse and read it back. Return the input if the load policy skips the write."""
    warehouse = ParquetWarehouse(
        df.sparkSession, create_scratch_dir(df.sparkSession, "warehouse")
    )
    return warehouse.read(table) if warehouse.write(df, table) else df


def clean_csv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and mostly empty rows from the order CSV, leaving values as strings."""
    cleaned_orders, _ = clean_and_report(Inputs(spark, data_dir).csv_orders(), "orders")
    return cleaned_orders


CLEAN_CSV_ORDERS_SQL = f"FROM {sql.CLEAN_CSV_CELLS}"


def normalized_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every row of the order CSV and add a size band. Unparseable values become null."""
    return csv_star.normalize_orders(
        Inputs(spark, data_dir).csv_orders(), RUN.loaded_at
    )


NORMALIZED_ORDERS_SQL = f"FROM {sql.typed_orders(sql.CSV_CELLS)}"


def _build_fact(inputs: Inputs) -> DataFrame:
    return csv_star.build_fact(
        inputs.csv_orders(), inputs.csv_customers(), RUN.loaded_at
    )


def csv_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV job's fact table: cleaned, typed and banded orders joined to customer attributes."""
    return _load_and_read_back(_build_fact(Inputs(spark, data_dir)), "fact_orders")


CSV_FACT_ORDERS_SQL = f"FROM {sql.CSV_FACT}"


def csv_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV job's customer dimension: active customers without duplicate or mostly empty rows."""
    cleaned_customers, _ = clean_and_report(
        Inputs(spark, data_dir).csv_customers(), "customers"
    )
    return _load_and_read_back(cleaned_customers, "dim_customers")


CSV_DIM_CUSTOMERS_SQL = f"FROM {sql.CLEAN_CSV_CUSTOMERS}"


def daily_revenue_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV job's revenue per day and size band, and return it sorted by date and band."""
    revenue = materialize(
        csv_star.revenue_by_band(_build_fact(Inputs(spark, data_dir))), "revenue"
    )
    return csv_star.sort_by_date_and_band(
        _load_and_read_back(revenue, "agg_daily_revenue")
    )


DAILY_REVENUE_BY_BAND_SQL = f"""
    SELECT *, list_position(['klein', 'mittel', 'groß', 'enterprise'], amount_category) AS band_order
    FROM {sql.revenue_by_band()} ORDER BY date, band_order"""


def csv_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the CSV job and return the row counts of its three output tables."""
    inputs = Inputs(spark, data_dir)
    return count_rows_by_table(
        csv_star.build_star(inputs.csv_orders(), inputs.csv_customers(), RUN.loaded_at)
    )


CSV_TABLE_SIZES_SQL = f"""
    SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM {sql.CSV_FACT}
    UNION ALL SELECT 'dim_customers', count(*) FROM {sql.CLEAN_CSV_CUSTOMERS}
    UNION ALL SELECT 'agg_daily_revenue', count(*) FROM {sql.revenue_by_band()}"""


def csv_files_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files with differing headers into one table, quarantining unreadable files."""
    return ingest_csv_drop(
        Inputs(spark, data_dir).csv_drop(), create_scratch_dir(spark, "drop")
    ).accepted


CSV_FILES_SCAN_SQL = f"FROM {sql.FILE_ORDERS}"


def csv_header_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each header layout found in the order files, with its missing and extra columns."""
    return csv_drop.summarize_header_layouts(
        Inputs(spark, data_dir).read(ORDER_CSV_FILES)
    )


CSV_HEADER_REPORT_SQL = f"""
    SELECT coalesce(array_to_string(names, '|'), '') AS layout, count(*) AS file_count,
           coalesce(array_to_string(list_sort(list_filter(expected, lambda name: name NOT IN names)), '|'), '')
               AS missing_columns,
           coalesce(array_to_string(list_sort(list_distinct(list_filter(names, lambda name: name NOT IN expected))),
               '|'), '') AS extra_columns,
           list_unique(names) < len(names) AS has_collision
    FROM (SELECT names, string_split('{sql.CSV_COLUMNS}', ', ') AS expected FROM {sql.PARSED_FILES})
    GROUP BY names, expected"""


def csv_files_tolerant_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CSV job's transform to each file independently, skipping steps whose input columns are missing."""
    inputs = Inputs(spark, data_dir)
    report = try_each_file(
        inputs.csv_drop(),
        clean(inputs.csv_customers()),
        create_scratch_dir(spark, "files"),
    )
    return report.drop("skipped_steps")


CSV_FILES_TOLERANT_LOAD_SQL = f"""
    WITH orders AS (FROM {sql.CLEAN_FILE_ORDERS}),
    cleaned AS (SELECT file_name, count(*) AS clean_rows FROM orders GROUP BY ALL),
    matched AS (
        SELECT file_name, count(*) AS fact_rows,
               count(DISTINCT (order_date::DATE, amount_category)) FILTER (order_date IS NOT NULL AND amount > 0)
                   AS aggregate_rows,
               sum(amount) FILTER (order_date IS NOT NULL AND amount > 0) AS total_revenue
        FROM orders
        LEFT JOIN {sql.CLEAN_CSV_CUSTOMERS} ON id IS NOT DISTINCT FROM customer_id AND 'customer_id' IN names
        GROUP BY file_name)
    SELECT file_name, len(records) AS records, coalesce(clean_rows, 0) AS clean_rows,
           coalesce(fact_rows, 0) AS fact_rows, list_has_all(names, ['order_date', 'amount']) AS aggregated,
           coalesce(aggregate_rows, 0) AS aggregate_rows, coalesce(total_revenue, 0) AS total_revenue
    FROM {sql.ACCEPTED_FILES} LEFT JOIN cleaned USING (file_name) LEFT JOIN matched USING (file_name)"""


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each file separately to reveal schema differences between files."""
    return infer_types_per_file(
        accepted_files(parse_drop_files(Inputs(spark, data_dir).csv_drop()))
    )


CSV_INFERRED_TYPES_SQL = rf"""
    SELECT file_name, column_name,
           CASE WHEN len(cells) = 0 THEN 'string'
                WHEN len(list_filter(cells, lambda cell: regexp_full_match(cell, ' *[+-]?\d+ *')
                         AND TRY_CAST(cell AS BIGINT) IS NOT NULL)) = len(cells) THEN 'bigint'
                WHEN list_count(list_transform(cells, lambda cell: {sql.number("cell")})) = list_count(cells)
                    THEN 'double'
                ELSE 'string' END AS inferred_type,
           list_count(cells) AS filled_cells, len(cells) - list_count(cells) AS missing_cells
    FROM (SELECT file_name, column_name,
                 list_transform(records, lambda record: record[list_position(names, column_name)]) AS cells
          FROM (SELECT *, unnest(names) AS column_name FROM {sql.ACCEPTED_FILES}))"""
