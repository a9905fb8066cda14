"""Fetch data from JSON APIs on the executors, with timeouts, retries and exponential backoff."""

import datetime as dt
import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HttpResponse = tuple[int | None, str | None]
# A transport takes a request row, the attempt number and the timeout, and returns the status code and body.
Transport = Callable[[Mapping, int, float], HttpResponse]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: maximum total attempts, per-attempt timeout, and an initial backoff that doubles each retry."""

    attempts: int = 3
    timeout_seconds: float = 10
    first_wait_seconds: float = 2

    def wait_after(self, attempt: int) -> float:
        return self.first_wait_seconds * 2 ** (attempt - 1)

    def waited_before(self, attempt: int) -> float:
        return sum(
            self.wait_after(prior_attempt) for prior_attempt in range(1, attempt)
        )


def http_get(request: Mapping, attempt: int, timeout: float) -> HttpResponse:
    """GET the request's URL with its optional headers. Return (None, None) on a timeout or connection error."""
    headers = {"Accept": "application/json", **dict(request.get("headers") or ())}
    if not request["url"].lower().startswith(("http://", "https://")):
        raise ValueError(f"not a web address: {request['url']}")
    try:
        try:
            response = urllib.request.urlopen(
                urllib.request.Request(request["url"], headers=headers), timeout=timeout
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            charset = (
                response.headers.get_content_charset() if response.headers else None
            )
            return response.status, _decode(response.read(), charset)
    except (OSError, http.client.HTTPException):
        return None, None


def _decode(body: bytes, declared_charset: str | None) -> str:
    """Decode the body with the declared charset, falling back to UTF-8 and then Latin-1, which is lossless."""
    for charset in filter(None, (declared_charset, "utf-8")):
        with suppress(UnicodeDecodeError, LookupError):
            return body.decode(charset).removeprefix("\N{BYTE ORDER MARK}")
    return body.decode("latin-1")


def build_url(url: str, query_params: Mapping[str, Column]) -> Column:
    """Build a URL column with URL-encoded query parameters."""
    pairs = (
        F.concat(F.lit(f"{name}="), F.url_encode(value.cast("string")))
        for name, value in query_params.items()
    )
    return F.concat(F.lit(url + ("&" if "?" in url else "?")), F.concat_ws("&", *pairs))


def build_daily_requests(
    spark: SparkSession, url: str, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Build one request (request_id, request_date, url) per day, passing the day as the `date` query parameter."""
    request_date = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1).select(
        F.unix_date(request_date).cast("long").alias("request_id"),
        request_date.alias("request_date"),
        build_url(url, {"date": request_date}).alias("url"),
    )


def build_paged_requests(
    spark: SparkSession,
    url: str,
    num_pages: int | None = None,
    page_param: str = "page",
) -> DataFrame:
    """Build one request (request_id, url) per page, starting at 1, or a single request for an unpaginated API."""
    request_url = (
        F.lit(url) if num_pages is None else build_url(url, {page_param: F.col("id")})
    )
    return spark.range(1, (num_pages or 1) + 1).select(
        F.col("id").alias("request_id"), request_url.alias("url")
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} isn't JSON")


def _contains_records(response: HttpResponse, envelope: str | None) -> bool:
    """Return whether the response has a valid payload, using the same rules as responses.parse_responses.

    Unlike Python's default JSON parsing, this rejects NaN and accepts numbers of any length.
    """
    status, body = response
    if status is None or status >= 400 or body is None:
        return False
    try:
        payload = json.loads(
            body, parse_constant=_reject_json_constant, parse_int=float
        )
    except (ValueError, RecursionError):
        return False
    if isinstance(payload, dict) and envelope in payload:
        payload = payload[envelope]
    return all(
        isinstance(record, dict)
        for record in (payload if isinstance(payload, list) else [payload])
    )


def fetch(
    requests: DataFrame,
    keep_columns: tuple[str, ...] = ("request_id", "url"),
    *,
    policy: RetryPolicy = RetryPolicy(),
    envelope: str | None = None,
    connections: int | None = None,
    transport: Transport = http_get,
) -> DataFrame:
    """Send every request and return one row per attempt, with keep_columns, attempt, status_code and body.

    A request is retried until its response has a valid payload or its attempts are exhausted. `connections` is the
    number of concurrent requests across the cluster and defaults to one per core. Spark may rerun a task, so
    materialize the result before using it.
    """
    output_schema = (
        requests.select(*keep_columns)
        .withColumns({"attempt": F.lit(0), "status_code": F.lit(0), "body": F.lit("")})
        .schema.toNullable()
    )

    def send_with_retries(request: Mapping) -> Iterator[HttpResponse]:
        for attempt in range(1, policy.attempts + 1):
            if attempt > 1:
                time.sleep(policy.wait_after(attempt - 1))
            response = transport(request, attempt, policy.timeout_seconds)
            yield response
            if _contains_records(response, envelope):
                return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        response_fields = [
            ("attempt", pa.int32()),
            ("status_code", pa.int32()),
            ("body", pa.string()),
        ]
        for batch in batches:
            arrow_schema = pa.schema(
                [*(batch.schema.field(name) for name in keep_columns), *response_fields]
            )
            # Response bodies are far larger than requests, so yield them in small batches.
            for offset in range(0, batch.num_rows, 64):
                responses = [
                    {**request, "attempt": attempt, "status_code": status, "body": body}
                    for request in batch.slice(offset, 64).to_pylist()
                    for attempt, (status, body) in enumerate(
                        send_with_retries(request), start=1
                    )
                ]
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

    num_partitions = (
        connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    return requests.repartition(num_partitions).mapInArrow(
        fetch_partition, output_schema
    )
