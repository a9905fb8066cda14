"""Tests for fetching and parsing JSON responses. No network requests are made, and all responses are synthetic."""

import email.message
import io
import json
import time
import urllib.error
import urllib.request

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.functions import json_values
from starloom.plans import extracts
from starloom.queries import services, shared_sql
from starloom.schemas import ARTICLES
from starloom.sources import http, responses
from tests.compare import assert_same_rows, connect
from tests.rows import day, create_df

NO_BACKOFF_POLICY = http.RetryPolicy(first_wait_seconds=0)


def parse_response_records(spark, *bodies):
    responses_df = create_df(
        spark, "status_code int, body string", ((200, body) for body in bodies)
    )
    return responses.explode_records(
        responses.parse_responses(responses_df, "data"), []
    )


def test_parse_responses_accepts_only_objects_or_arrays_of_objects(spark):
    valid = {
        '[{"id": 1}, {}]': 2,
        ' {"data": [{"id": 2}]} ': 1,
        '{"data": {}}': 1,
        '{"id": 3}': 1,
        "[]": 0,
    }
    malformed = [None, "", "<html>", '[{"id"', "{} x", "{},{}", "{'a': 1}"]
    invalid = [*malformed, "null", "7", "[{}, 1]", "[null]", '{"data": null}']
    df = create_df(
        spark,
        "status_code int, body string, sent string",
        ((200, body, body) for body in [*valid, *invalid]),
    )
    parsed_df = responses.parse_responses(df, "data").select(
        "sent", F.array_size("records"), "failure"
    )
    expected = [(body, count, None) for body, count in valid.items()] + [
        (body, None, "unreadable") for body in invalid
    ]
    assert_same_rows(parsed_df, expected)


def test_request_resolves_to_first_successful_attempt(spark):
    attempts = [
        *[(1, 1, 200, "[{}]"), (1, 2, 200, "[{}, {}]")],
        *[(2, 1, 404, "{}"), (2, 3, 200, "[]")],
        *[(3, 1, None, None), (3, 3, 503, "{}"), (3, 4, 200, "{}")],
        (4, 0, 200, "{}"),
    ]
    responses_df = create_df(
        spark, "request_id int, attempt int, status_code int, body string", attempts
    )
    succeeded = [(1, True, 1, 0, 200, 1), (2, True, 3, 6, 200, 0)]
    failed = [(3, False, 3, 6, 503, None), (4, False, 3, 6, None, None)]
    assert_same_rows(
        extracts.resolve_product_requests(responses_df).drop("records"),
        succeeded + failed,
    )


def test_schema_mismatch_nulls_only_the_affected_column(spark):
    body = '{"id": 7, "Title": "x", "price": "3", "review": {"stars": 4, "votes": 2.5}, "shipping": 1, "tags": []}'
    (row,) = responses.flatten_records(
        parse_response_records(spark, body), extracts.PRODUCT_SCHEMA
    ).collect()
    assert {
        name: value for name, value in row.asDict().items() if value is not None
    } == {
        "id": "7",
        "review.stars": 4.0,
        "tags": [],
    }


def test_schema_is_inferred_from_all_records(spark):
    bodies = (
        '{"OBJECT": 1.5, "a b": {"x": true}, "mixed": 1, "none": null}',
        '{"mixed": "x", "e": {}}',
    )
    records_df = parse_response_records(spark, *bodies)
    flat_df = responses.flatten_all(records_df)
    assert flat_df.dtypes == [
        ("OBJECT", "double"),
        ("a b.x", "boolean"),
        ("mixed", "string"),
        ("none", "string"),
    ]
    assert_same_rows(flat_df, [(1.5, True, "1", None), (None, None, "x", None)])


def test_flatten_with_inferred_schema_matches_pandas_non_null_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    records = (
        connect(data_dir)
        .sql(f"SELECT record FROM {shared_sql.PRODUCT_RECORDS}")
        .fetchall()
    )
    non_null_counts = pd.json_normalize(
        [json.loads(record) for (record,) in records], sep="_"
    ).count()
    flat_df = services.json_flatten(spark, data_dir).drop("request_id")
    assert (
        flat_df.toPandas().count().to_dict()
        == non_null_counts[non_null_counts > 0].to_dict()
    )


def test_discover_fields_recurses_into_objects_but_not_arrays(spark):
    records_df = parse_response_records(
        spark,
        '[{"a": {"b": {"c": {"d": 1}}}, "A": [{"x": 1}], "e": {}}, {"a": null}, {"a": null}]',
    )
    expected = [("a.b.c.d", "number", 1), ("A", "array", 1), ("a", "null", 2)]
    assert_same_rows(responses.discover_fields(records_df), expected)


def test_retries_use_exponential_backoff(spark):
    policy = http.RetryPolicy(first_wait_seconds=0.2)
    requests_df = http.build_paged_requests(spark, "https://shop.example/items")
    responses_df = http.fetch(
        requests_df,
        policy=policy,
        connections=1,
        transport=lambda *_: (500, str(time.monotonic())),
    )
    first, second, third = (float(row.body) for row in responses_df.collect())
    assert second - first >= 0.2 and third - second >= 0.4


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (
            urllib.error.HTTPError(
                "https://shop.example", 429, "", None, io.BytesIO("später".encode())
            ),
            (429, "später"),
        ),
        (TimeoutError(), (None, None)),
        (urllib.error.URLError("no route"), (None, None)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, failure, answer):
    def fake_urlopen(request, timeout):
        assert (request.headers, timeout) == (
            {"Accept": "application/json", "X-shop": "1"},
            10,
        )
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert (
        http.http_get(
            {"url": "https://shop.example", "headers": [("X-Shop", "1")]}, 1, 10
        )
        == answer
    )


def test_http_get_rejects_file_urls():
    with pytest.raises(ValueError):
        http.http_get({"url": "file:///etc/hostname"}, 1, 10)


def test_parses_records_from_very_large_response(spark):
    body = F.concat(
        F.lit('[{"id": "P1", "blurb": "'),
        F.repeat(F.lit("x"), F.col("id").cast("int")),
        F.lit('"}, {}]'),
    )
    responses_df = spark.range(21_000_000, 21_000_001).select(
        F.lit(200).alias("status_code"), body.alias("body")
    )
    assert_same_rows(
        responses.parse_responses(responses_df).select(F.size("records"), "failure"),
        [(2, None)],
    )


def test_unparseable_oversized_response_raises_error_with_body_size(spark, monkeypatch):
    monkeypatch.setattr(json_values, "_SURELY_FITTING_BYTES", 5)
    with pytest.raises((PySparkException, Py4JJavaError), match="JSON body of 7 bytes"):
        parse_response_records(spark, "[{}, {}").collect()


def test_flatten_nulls_nested_values_in_string_columns_and_coerces_whole_numbers(spark):
    bodies = (
        '{"id": {"x": 1}, "title": "{a}", "tags": ["a", {"b": 1}], "review": {"votes": 1e3}}',
        '{"id": "first", "id": "last", "title": [1], "tags": ["a", null], "review": {"votes": 1e30}}',
    )
    flat_df = responses.flatten_records(
        parse_response_records(spark, *bodies), extracts.PRODUCT_SCHEMA
    )
    expected = [(None, "{a}", None, 1000), ("last", None, ["a", None], None)]
    assert_same_rows(flat_df.select("id", "title", "tags", "`review.votes`"), expected)

    articles_df = parse_response_records(
        spark, '[{"title": {}, "views": "12"}, {"views": "1e3"}, {"views": 3000000000}]'
    )
    typed_df = responses.flatten_records(
        articles_df, ARTICLES.schema, quoted_numbers=True
    ).select("title", "views")
    assert_same_rows(typed_df, [(None, 12), (None, None), (None, None)])


def test_flatten_all_keeps_fields_with_special_characters_or_mixed_types(spark):
    bodies = (
        """{"editor's note": {"why?": "x"}, "review": {"stars": 4}}""",
        '{"review": "none"}',
    )
    flat_df = responses.flatten_all(parse_response_records(spark, *bodies))
    assert flat_df.columns == ["editor's note.why?", "review", "review.stars"]
    assert_same_rows(flat_df, [("x", None, 4), (None, "none", None)])
    with pytest.raises(ValueError, match="over 2 different members"):
        responses.flatten_all(parse_response_records(spark, *bodies), max_columns=2)


def test_fetch_retries_exactly_the_responses_the_parser_rejects(spark):
    numbers = ["NaN", "Infinity", "-Infinity", "1e999", "9" * 5000, "01", "+1", "1."]
    values = [*numbers, "tru", "'a'", '"\\x"', '"\t"', "1,"]
    bodies = [f'{{"price": {value}}}' for value in values] + [
        '{"a": 1, "a": 2}',
        "{} x",
        "[{},]",
        "\ufeff{}",
        " [] ",
    ]
    requests_df = create_df(spark, "request_id int, url string", enumerate(bodies))
    responses_df = http.fetch(
        requests_df,
        policy=NO_BACKOFF_POLICY,
        connections=1,
        transport=lambda request, *_: (200, request["url"]),
    )
    results = (
        responses.parse_responses(responses_df)
        .groupBy("url")
        .agg(F.max("attempt"), F.max("failure"))
        .collect()
    )
    assert {tuple(result[1:]) for result in results} == {
        (1, None),
        (3, "unreadable"),
    }, results


@pytest.mark.parametrize(
    ("declared", "used"),
    [
        ("iso-8859-1", "latin-1"),
        ("utf-16", "utf-16"),
        ("", "latin-1"),
        ("unknown", "utf-8-sig"),
    ],
)
def test_http_get_decodes_body_losslessly(monkeypatch, declared, used):
    headers = email.message.Message()
    headers["Content-Type"] = f"application/json; charset={declared}"

    def fake_urlopen(request, timeout):
        return urllib.error.HTTPError(
            request.full_url, 200, "", headers, io.BytesIO("groß".encode(used))
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http.http_get({"url": "https://shop.example"}, 1, 10) == (200, "groß")
