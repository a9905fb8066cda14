"""CSV readers for large exports with a shared header and for file drops of small files with individual headers."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom import files
from starloom.functions import csv_text
from starloom.functions.columns import column, first_match
from starloom.functions.text import null_if_missing, parse_integer, parse_number
from starloom.operators.cleaning import nullify_missing_markers, min_non_null_count


def _require_files(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no CSV at {path}")


def read_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read CSV files with a shared header as string columns, converting missing-value markers to null.

    Short records are padded with nulls. A record with too many cells, or a file with a different header, fails the
    read, because its values would end up in the wrong columns.

    A file is splittable only if no cell contains a line break. By default a quick scan detects multiline files, and
    only those are read by one task each. Setting multi_line applies that mode to all files and skips the scan.
    """
    _require_files(spark, path)
    paths_by_multiline = (
        _group_files_by_multiline(spark, path)
        if multi_line is None
        else {multi_line: [path]}
    )
    if len(paths_by_multiline) < 2:
        return _read_cells(spark, [path], True in paths_by_multiline)
    splittable_df = _read_cells(spark, paths_by_multiline[False], False)
    return splittable_df.union(
        _read_cells(spark, paths_by_multiline[True], True, splittable_df.schema)
    )


def _group_files_by_multiline(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group file paths by whether they need multiline parsing, i.e. any line has unclosed or malformed quotes."""
    line = csv_text.strip_bom(F.col("value"))
    lines = (
        spark.read.text(path)
        .filter(F.trim(line) != "")
        .select("_metadata.file_path", line.alias("line"))
    )
    paths_by_multiline = defaultdict(list)
    for uri, multi_line in (
        lines.groupBy("file_path")
        .agg(F.bool_or(~csv_text.has_valid_quoting(F.col("line"))))
        .collect()
    ):
        paths_by_multiline[multi_line].append(files.path_of(uri))
    return paths_by_multiline


def _read_cells(
    spark: SparkSession,
    paths: list[str],
    multi_line: bool,
    schema: StructType | None = None,
) -> DataFrame:
    reader = spark.read.options(
        header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    schema = schema or reader.csv(paths).schema
    read_schema = StructType([*schema, StructField("_misfit", StringType())])
    raw_df = reader.csv(paths, read_schema, columnNameOfCorruptRecord="_misfit")
    has_extra_cells = F.size(csv_text.split_cells(F.col("_misfit"))) > len(schema)
    # Spark checks a record's cell count only if it parses every column. Reference them all to prevent column pruning.
    parsed_json = F.to_json(F.array(*map(column, schema.names)))
    error_message = F.format_string(
        f"a CSV record has more than {len(schema)} cells: %s gives %s",
        "_misfit",
        parsed_json,
    )
    return nullify_missing_markers(
        raw_df.filter(
            F.when(has_extra_cells, F.raise_error(error_message)).isNull()
        ).drop("_misfit")
    )


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: column(name).cast(dtype) for name, dtype in column_types.items()}
    )


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) for each string column. This scans the data once.

    As in infer_types_per_file, integer columns with nulls become double, and dates remain strings.
    """
    string_columns = {
        name: column(name) for name, dtype in df.dtypes if dtype == "string"
    }
    if not string_columns:
        return {}
    type_exprs = (
        first_match(
            {
                "bigint": F.bool_and(parse_integer(col).isNotNull()),
                "double": F.bool_and(col.isNull() | parse_number(col).isNotNull()),
            },
            otherwise="string",
        )
        for col in string_columns.values()
    )
    return dict(zip(string_columns, df.agg(*type_exprs).first()))


def read_drop_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file drop as one row per file, with columns file_name and content."""
    _require_files(spark, path)
    return with_file_names(spark.read.text(path, wholetext=True))


def with_file_names(text_df: DataFrame) -> DataFrame:
    """Select file_name (the source path) and content from a batch or streaming wholetext read."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )


def with_header(files_df: DataFrame) -> DataFrame:
    """Add a `names` column with each file's normalized header, or an empty array if it has no parseable header."""
    header = F.col("header")
    names = F.transform(csv_text.split_cells(header), csv_text.header_name)
    return (
        files_df.withColumn("content", csv_text.strip_bom(F.col("content")))
        .withColumn("header", csv_text.first_record(F.col("content")))
        .withColumn(
            "names",
            F.when(csv_text.has_valid_quoting(header), names).otherwise(F.array()),
        )
        .drop("header")
    )


def has_duplicate_names(names: Column) -> Column:
    return F.size(F.array_distinct(names)) < F.size(names)


def parse_drop_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into one row: file_name, names, records (arrays of cells) and rejection (null if valid).

    Each file is accepted or rejected as a whole by the task that read it, so parsing needs no shuffle.
    """
    lines = F.col("lines")
    parsed_df = (
        with_header(files_df)
        .withColumn("lines", csv_text.split_records(F.col("content")))
        .withColumn(
            "records",
            F.transform(F.slice(lines, 2, F.size(lines)), csv_text.split_cells),
        )
    )
    rejection_reason = first_match(
        {
            "broken_quoting": ~csv_text.has_valid_quoting(F.col("content")),
            "no_header": F.size("names") == 0,
            "duplicate_column": has_duplicate_names(F.col("names")),
            "overlong_record": F.exists(
                "records", lambda cells: F.size(cells) > F.size("names")
            ),
        }
    )
    # The generator blocks predicate pushdown. Without it, each downstream filter would parse the file again.
    return parsed_df.select(
        "file_name",
        F.inline(
            F.array(F.struct("names", "records", rejection_reason.alias("rejection")))
        ),
    )


def accepted_files(parsed_df: DataFrame) -> DataFrame:
    """Return the valid files, with missing-value markers set to null and short records padded to the header length."""

    def normalize_record(cells: Column) -> Column:
        return F.zip_with("names", cells, lambda _, value: null_if_missing(value))

    accepted_df = parsed_df.filter(F.col("rejection").isNull())
    return accepted_df.select(
        "file_name", "names", F.transform("records", normalize_record).alias("records")
    )


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the file_name and reason for each rejected file."""
    return parsed_df.filter(F.col("rejection").isNotNull()).select(
        "file_name", F.col("rejection").alias("reason")
    )


def clean_records() -> Column:
    """Deduplicate an accepted file's records and drop those with too few non-null values across all its columns."""
    valid_records = F.filter(
        "records",
        lambda cells: F.size(F.array_compact(cells))
        >= min_non_null_count(F.size("names")),
    )
    # array_distinct hashes strings but compares arrays pairwise, so round-trip the records through JSON.
    distinct_json = F.array_distinct(
        F.transform(valid_records, lambda cells: F.to_json(cells))
    )
    return F.from_json(
        F.concat(F.lit("["), F.array_join(distinct_json, ","), F.lit("]")),
        "array<array<string>>",
    )


def cell(name: str) -> Column:
    """Look up a value in the `cells` array by column name, returning null if the file has no such column."""
    return F.get("cells", F.array_position("names", name).cast("int") - 1).alias(name)


def infer_types_per_file(accepted_df: DataFrame) -> DataFrame:
    """Return one row per file and column, with the narrowest type (bigint, double or string) that fits its values."""
    columns_df = accepted_df.select(
        "file_name",
        F.inline(
            F.transform(
                "names",
                lambda name, index: F.struct(
                    name.alias("column_name"),
                    F.transform("records", lambda cells: cells[index]).alias("cells"),
                ),
            )
        ),
    )
    cells = F.col("cells")
    non_null_cells = F.array_compact("cells")
    inferred_type = first_match(
        {
            "string": F.size(cells) == 0,
            "bigint": F.forall(cells, lambda value: parse_integer(value).isNotNull()),
            "double": F.forall(
                non_null_cells, lambda value: parse_number(value).isNotNull()
            ),
        },
        otherwise="string",
    )
    return columns_df.select(
        "file_name",
        "column_name",
        inferred_type.alias("inferred_type"),
        F.size(non_null_cells).cast("long").alias("filled_cells"),
        (F.size(cells) - F.size(non_null_cells)).cast("long").alias("missing_cells"),
    )
