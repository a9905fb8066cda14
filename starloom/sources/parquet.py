"""Read Parquet files using declared schemas."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    TimestampType,
)

from starloom import files
from starloom.functions.columns import column
from starloom.functions.dates import instant_as_utc
from starloom.operators.summaries import union_all
from starloom.schemas import Table
from starloom.session import run_concurrently, single_row_df


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_columns = (
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in table.types.items()
    )
    return single_row_df(spark).filter(F.lit(False)).select(*null_columns)


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a directory whose files match the table's schema, returning columns in the declared order.

    This skips schema inference, gives partition columns their declared types, and returns an empty DataFrame for a
    directory that was written with no rows.
    """
    return (
        spark.read.schema(table.schema)
        .parquet(path)
        .select(*map(column, table.columns))
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer input files than cores. Useful when parsing is costly."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # DataFrame.inputFiles would fetch the paths from the JVM one by one, which takes minutes for a large table.
    return df.repartition(num_cores) if len(df._jdf.inputFiles()) < num_cores else df


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform df to the table's schema, matching column names case-insensitively.

    Extra columns are dropped, missing columns are filled with null, and mismatched types are cast. Values that
    can't be cast become null.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}
    return df.select(
        *(
            _cast_field(fields_by_name.get(name.lower()), data_type).alias(name)
            for name, data_type in table.types.items()
        )
    )


def _cast_field(field: StructField | None, data_type: DataType) -> Column:
    if field is None:
        return F.lit(None).cast(data_type)
    value = column(field.name)
    if isinstance(field.dataType, FractionalType) and isinstance(
        data_type, IntegralType
    ):
        value = F.when(value % 1 == 0, value)
    return (
        instant_as_utc(value) if isinstance(field.dataType, TimestampType) else value
    ).try_cast(data_type)


def read_by_schema(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Return one DataFrame per group of schema-compatible files, preserving every file's columns and types.

    The executors first try to merge the schemas from all footers. Only on a conflict are the paths split
    recursively, and the files under a single path grouped by schema.
    """
    try:
        return [spark.read.option("mergeSchema", True).parquet(*paths)]
    except (Py4JJavaError, PySparkException) as error:
        if not any(
            error_code in str(error) for error_code in ("CANNOT_MERGE", "CONFLICTING_")
        ):
            raise
    if len(paths) > 1:
        return [
            df for half in _split_in_half(paths) for df in read_by_schema(spark, half)
        ]
    listing_df = spark.read.schema("any_column int").parquet(*paths)
    # Set basePath to preserve partition columns when reading individual files from partition directories.
    options = {"basePath": paths[0]} if len(listing_df.columns) > 1 else {}
    file_paths = sorted(map(files.path_of, listing_df.inputFiles()))
    paths_by_schema = defaultdict(list)
    for path, df in zip(
        file_paths,
        run_concurrently(
            spark, (partial(spark.read.parquet, path) for path in file_paths)
        ),
    ):
        paths_by_schema[df.schema].append(path)
    return [
        spark.read.options(**options).schema(schema).parquet(*group)
        for schema, group in paths_by_schema.items()
    ]


def _split_in_half(paths: Sequence[str]) -> tuple[Sequence[str], Sequence[str]]:
    return paths[: len(paths) // 2], paths[len(paths) // 2 :]


def read_with_schema_drift(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> DataFrame:
    """Read external files with schema drift into a single DataFrame that conforms to the table's schema."""
    if not paths:
        return empty_table(spark, table)
    return union_all(
        conform_to_schema(df, table) for df in read_by_schema(spark, paths)
    )
