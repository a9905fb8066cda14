"""Extracts from the customer database and the article and product APIs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starloom.schemas import ARTICLES, CUSTOMERS, DOUBLE, LONG, STRING
from starloom.sources.http import RetryPolicy
from starloom.sources.responses import (
    explode_records,
    flatten_records,
    parse_responses,
    apply_retry_policy,
)

PRODUCT_ENVELOPE = "data"
PRODUCT_SCHEMA = (
    StructType()
    .add("id", STRING)
    .add("title", STRING)
    .add("category", STRING)
    .add("price", DOUBLE)
    .add("review", StructType().add("stars", DOUBLE).add("votes", LONG))
    .add("shipping", StructType().add("box", StructType().add("grams", LONG)))
    .add("tags", ArrayType(STRING))
)


def active_customers(
    source: DataFrame, columns: Sequence[str] = tuple(CUSTOMERS.columns)
) -> DataFrame:
    """Select active customers. For a database source, the filter and projection are pushed down."""
    return source.filter(F.col("active") == F.lit(True)).select(*columns)


def extract_changed_customers(
    source: DataFrame, since: Column, columns: Sequence[str] = tuple(CUSTOMERS.columns)
) -> DataFrame:
    """Select active customers updated at or after `since`."""
    return active_customers(source.filter(F.col("updated_at") >= since), columns)


def extract_article_records(responses: DataFrame) -> DataFrame:
    """Extract typed articles from article API responses, keeping response_id and request_date.

    The API sometimes returns view counts as strings, so quoted numbers are accepted.
    """
    records = explode_records(responses, ["response_id", "request_date"])
    return flatten_records(records, ARTICLES.schema, quoted_numbers=True)


def resolve_product_requests(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the outcome of each product API request, with the records from its first successful attempt."""
    return apply_retry_policy(parse_responses(responses, PRODUCT_ENVELOPE), policy)


def extract_product_records(requests: DataFrame) -> DataFrame:
    """Flatten the products from successful requests, using dot-separated column names for nested fields."""
    return flatten_records(explode_records(requests, ["request_id"]), PRODUCT_SCHEMA)
