"""Parse stored JSON API responses into tables.

Each response has a status_code, which is null on a timeout, and a body.
"""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starloom.files import materialize
from starloom.functions import json_values
from starloom.functions.columns import first_match
from starloom.operators.summaries import union_all
from starloom.sources.http import RetryPolicy


def parse_responses(responses: DataFrame, envelope: str | None = None) -> DataFrame:
    """Replace `body` with `records`, an array of JSON objects, and `failure`, the reason if parsing wasn't possible.

    The payload is the body, or its envelope field if one is specified and present. It must be an object or an array
    of objects. `failure` is timeout, http_error or unreadable. Duplicate JSON keys resolve to the last value, which
    Spark supports only through a session-wide setting that this function enables.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    status = F.col("status_code")
    payload = json_values.extract_document(
        F.col("parsed"), F.when(status < 400, F.col("body"))
    )
    if envelope:
        payload = json_values.unwrap_envelope(payload, envelope)
    failure_reason = first_match(
        {
            "timeout": status.isNull(),
            "http_error": status >= 400,
            "unreadable": F.col("records").isNull(),
        }
    )
    return (
        responses.withColumn(
            "parsed",
            json_values.parse_with_sentinel(F.when(status < 400, F.col("body"))),
        )
        .withColumn("payload", payload)
        # The generator blocks predicate pushdown. Without it, each downstream filter would parse the body again.
        .withColumn(
            "records", F.explode(F.array(json_values.as_records(F.col("payload"))))
        )
        .withColumn("failure", failure_reason)
        .drop("body", "parsed", "payload")
    )


def explode_records(responses: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode `records` into one row per record, with keep_columns and a `record` column."""
    return responses.select(*keep_columns, F.explode("records").alias("record"))


def apply_retry_policy(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Apply a retry policy to parsed responses with request_id and attempt columns, returning one row per request.

    A request ends at its first successful attempt. Missing attempts count as failures, and attempts beyond the
    policy's limit are ignored. The output columns are request_id, succeeded, attempts_used, waited_seconds,
    last_status, record_count and records.
    """
    attempt = F.col("attempt")
    is_terminal = attempt.between(1, policy.attempts) & (
        F.col("failure").isNull() | (attempt == policy.attempts)
    )
    terminal_attempt = F.when(is_terminal, attempt)
    outcomes = responses.groupBy("request_id").agg(
        F.coalesce(F.min(terminal_attempt), F.lit(policy.attempts)).alias(
            "attempts_used"
        ),
        F.min_by("status_code", terminal_attempt).alias("last_status"),
        F.min_by(F.array_size("records"), terminal_attempt).alias("record_count"),
        F.min_by("records", terminal_attempt).alias("records"),
    )
    cumulative_backoff = [
        policy.waited_before(attempt_number)
        for attempt_number in range(1, policy.attempts + 1)
    ]
    return outcomes.select(
        "request_id",
        F.col("record_count").isNotNull().alias("succeeded"),
        "attempts_used",
        F.element_at(F.lit(cumulative_backoff), F.col("attempts_used")).alias(
            "waited_seconds"
        ),
        "last_status",
        "record_count",
        "records",
    )


def flatten_records(
    records: DataFrame, schema: StructType, quoted_numbers: bool = False
) -> DataFrame:
    """Flatten the `record` column into one typed column per leaf field of the schema.

    Nested fields get dotted names such as review.stars. Arrays are not exploded.
    """
    columns = (
        json_values.strict_cast(
            json_values.get_field(F.col("record"), *path), data_type, quoted_numbers
        ).alias(".".join(path))
        for path, data_type in _iter_leaf_fields(schema)
    )
    return records.select(
        *(name for name in records.columns if name != "record"), *columns
    )


def flatten_all(records: DataFrame, max_columns: int = 10_000) -> DataFrame:
    """Flatten the `record` column into one column per observed field, for APIs with no declared schema.

    Each path's type is inferred from its values, falling back to string if they have no common type. A field that is
    an object in some records and a scalar in others produces columns for both. Raises ValueError if there are more
    than max_columns paths, for example when IDs are used as keys.
    """
    path_schemas = (
        _sample_leaf_values(records)
        .groupBy("path")
        .agg(F.schema_of_variant_agg("node"))
        .take(max_columns + 1)
    )
    if len(path_schemas) > max_columns:
        raise ValueError(
            f"the records have over {max_columns} different members; discover_fields lists them"
        )
    parent_paths = {
        tuple(path[:depth]) for path, _ in path_schemas for depth in range(len(path))
    }
    columns = []
    for path, variant_schema in sorted(path_schemas):
        if variant_schema != "VOID" or tuple(path) not in parent_paths:
            value = json_values.get_field(F.col("record"), *path)
            columns.append(
                F.when(
                    ~json_values.is_object(value),
                    value.try_cast(_variant_schema_to_type(variant_schema)),
                ).alias(".".join(path))
            )
    return records.select(
        *(name for name in records.columns if name != "record"), *columns
    )


def _variant_schema_to_type(variant_schema: str) -> str:
    """Convert a schema_of_variant result to a Spark SQL type string."""
    type_mapping = {
        "OBJECT": "STRUCT",
        "DECIMAL": "DOUBLE",
        "VARIANT": "STRING",
        "VOID": "STRING",
    }
    # Field names are quoted or followed by a colon, and are left unchanged. Only DECIMAL has type arguments.
    return re.sub(
        r"(`[^`]*`|\w+:?)(?:\(\d+,\d+\))?",
        lambda match: type_mapping.get(match[1], match[1]),
        variant_schema,
    )


def _iter_leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name), field.dataType


def discover_fields(records: DataFrame) -> DataFrame:
    """Return path, json_type and record_count for each dotted path in `record`, at any depth. Arrays are leaves."""
    by_path = _sample_leaf_values(records).groupBy(
        F.array_join("path", ".").alias("path"), "json_type"
    )
    return by_path.agg(F.sum("record_count").alias("record_count"))


def _sample_leaf_values(records: DataFrame) -> DataFrame:
    """Return a sample value and a record count for each path and variant schema, excluding objects.

    Objects with the same schema have the same paths, so only one sample per schema is expanded, weighted by its
    record count. Each nesting level takes one pass over those samples.
    """
    spark = records.sparkSession
    level_nodes = records.select(
        F.array().cast("array<string>").alias("path"),
        F.col("record").alias("node"),
        F.lit(1).alias("record_count"),
    )
    objects = _group_by_variant_schema(level_nodes)
    is_object = F.col("json_type") == "object"
    leaf_dfs = []
    while True:
        child_nodes = objects.lateralJoin(
            spark.tvf.variant_explode(F.col("node").outer())
        ).select(
            F.array_append("path", F.col("key")).alias("path"),
            F.col("value").alias("node"),
            "record_count",
        )
        level_nodes = materialize(_group_by_variant_schema(child_nodes), "json-level")
        leaf_dfs.append(level_nodes.filter(~is_object))
        objects = level_nodes.filter(is_object)
        if objects.isEmpty():
            return union_all(leaf_dfs)


def _group_by_variant_schema(nodes: DataFrame) -> DataFrame:
    return (
        nodes.groupBy("path", F.schema_of_variant("node").alias("shape"))
        .agg(
            F.any_value("node").alias("node"),
            F.sum("record_count").alias("record_count"),
        )
        .select(
            "path",
            json_values.json_type(F.col("shape")).alias("json_type"),
            "node",
            "record_count",
        )
    )
