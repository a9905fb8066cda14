"""Queries over stored responses from the article and product APIs."""

from pyspark.sql import DataFrame, SparkSession

from starloom.files import materialize, create_scratch_dir
from starloom.jobs.ingest import ingest_articles, ingest_products
from starloom.plans.extracts import resolve_product_requests
from starloom.queries import shared_sql as sql
from starloom.queries.inputs import Inputs
from starloom.sources.responses import discover_fields, explode_records, flatten_all


def article_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the article API's JSON responses as typed rows, partitioned by request date."""
    return ingest_articles(
        Inputs(spark, data_dir).article_responses(),
        create_scratch_dir(spark, "articles"),
    ).accepted


ARTICLE_API_INGEST_SQL = f"FROM {sql.ARTICLE_RECORDS}"


def api_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product request's outcome, attempt count and total backoff time under the retry policy."""
    return resolve_product_requests(Inputs(spark, data_dir).product_responses()).drop(
        "records"
    )


API_RETRY_OUTCOMES_SQL = f"""
    WITH settled AS (
        SELECT request_id, attempt IS NOT NULL AS succeeded, coalesce(attempt, 3) AS attempts_used,
               len(records)::INT AS record_count
        FROM (SELECT DISTINCT request_id FROM product_responses)
        LEFT JOIN {sql.SUCCESSFUL_PRODUCT_ATTEMPTS} USING (request_id))
    SELECT settled.request_id, succeeded, attempts_used, [0, 2, 6][attempts_used] AS waited_seconds,
           status_code AS last_status, record_count
    FROM settled LEFT JOIN product_responses AS answers
        ON answers.request_id = settled.request_id AND attempt = attempts_used"""


def _replace_dots_in_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.replace(".", "_") for name in df.columns))


def product_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest nested product API records as a flat table. Return it with dots in column names replaced by underscores."""
    products = ingest_products(
        Inputs(spark, data_dir).product_responses(),
        create_scratch_dir(spark, "products"),
    )
    return _replace_dots_in_names(products.accepted)


def _extract_integer_sql(path: str) -> str:
    return f"CASE WHEN {sql.extract_number(path)} % 1 = 0 THEN TRY_CAST(record->>'$.{path}' AS BIGINT) END"


PRODUCT_API_INGEST_SQL = f"""
    SELECT request_id, {sql.extract_text("id")}, {sql.extract_text("title")}, {sql.extract_text("category")},
           {sql.extract_number("price")} AS price, {sql.extract_number("review.stars")} AS review_stars,
           {_extract_integer_sql("review.votes")} AS review_votes, {_extract_integer_sql("shipping.box.grams")} AS shipping_box_grams,
           CASE WHEN json_type(record, '$.tags') = 'ARRAY'
                 AND NOT list_has_any(json_type(record, '$.tags[*]'), ['OBJECT', 'ARRAY'])
                THEN record->>'$.tags[*]' END AS tags
    FROM {sql.PRODUCT_RECORDS}"""


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten product records without a declared schema, with one column for each field found in any record."""
    requests = resolve_product_requests(Inputs(spark, data_dir).product_responses())
    records = materialize(explode_records(requests, ["request_id"]), "products")
    return _replace_dots_in_names(flatten_all(records))


def product_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the product JSON by counting records per dotted field path and value type."""
    return discover_fields(
        explode_records(
            resolve_product_requests(Inputs(spark, data_dir).product_responses()), []
        )
    )


PRODUCT_JSON_FIELDS_SQL = f"""
    WITH RECURSIVE nodes AS (
        SELECT NULL::VARCHAR AS path, record AS node FROM {sql.PRODUCT_RECORDS}
        UNION ALL
        SELECT concat_ws('.', path, name), json_extract(node, '/' || name)
        FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes WHERE json_type(node) = 'OBJECT'))
    SELECT path,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'ARRAY', 'NULL') THEN lower(kind)
                ELSE 'number' END AS json_type,
           count(*) AS record_count
    FROM (SELECT path, coalesce(json_type(node), 'NULL') AS kind FROM nodes) WHERE kind <> 'OBJECT' GROUP BY ALL"""
