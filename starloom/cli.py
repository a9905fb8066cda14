"""Run the loads, merges, streams and reports from a shell or a scheduler."""

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.files import materialize, create_scratch_dir
from starloom.jobs import compaction, incremental, ingest
from starloom.jobs import lake as lake_jobs
from starloom.jobs.catch_up import catch_up
from starloom.jobs.csv_load import load_typed_csv, run_csv_load
from starloom.operators.joins import find_hot_keys
from starloom.plans import csv_star, extracts, star
from starloom.queries.catalog import discover_queries
from starloom.run import Days, Run
from starloom.session import start_session
from starloom.sinks.lake import Lake
from starloom.sinks.snapshots import SnapshotTable
from starloom.sinks.warehouse import (
    JdbcWarehouse,
    WriteMode,
    ParquetWarehouse,
    Warehouse,
)
from starloom.sources import http
from starloom.sources.jdbc import Database, read_query
from starloom.sources.parquet import (
    conform_to_schema,
    read_with_schema_drift,
    read_table,
)
from starloom.streaming import orders as order_streams
from starloom.streaming import upserts
from starloom.streaming.runner import StreamConfig, read_csv_file_stream, parquet_stream

_MERGES = {
    "orders": (incremental.merge_orders, schemas.RAW_ORDERS, incremental.ORDER_STATE),
    "customers": (
        incremental.upsert_customers,
        schemas.CUSTOMER_CHANGES,
        incremental.CUSTOMER_STATE,
    ),
    "articles": (
        incremental.refresh_articles,
        schemas.RAW_ARTICLES,
        incremental.ARTICLE_STATE,
    ),
}
_STREAMS = (
    "fact",
    "revenue",
    "quality",
    "first-week",
    "csv-revenue",
    "customers",
    "ranking",
)


def _read_json_options(path: str) -> dict[str, str]:
    return {
        name: str(value) for name, value in json.loads(Path(path).read_text()).items()
    }


_DATE_ARGUMENT = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_JDBC_OPTIONS_ARGUMENT = {
    "type": _read_json_options,
    "default": {},
    "metavar": "FILE",
    "help": "JDBC options, such as the password, as JSON",
}
_OPTIONS = {
    "date": {"--date": {**_DATE_ARGUMENT, "required": True, "help": "the run date"}},
    "days": {
        "--first": {
            **_DATE_ARGUMENT,
            "help": "the first delivery date; by default the earliest",
        },
        "--last": {
            **_DATE_ARGUMENT,
            "help": "the last delivery date; by default the latest",
        },
    },
    "lake": {
        "--lake": {"type": Lake, "required": True, "help": "the lake's root folder"}
    },
    "warehouse": {
        "--warehouse": {
            "required": True,
            "help": "a JDBC address, or a folder for Parquet tables",
        },
        "--schema": {"help": "the schema within the warehouse"},
        "--warehouse-options": _JDBC_OPTIONS_ARGUMENT,
    },
    "customers": {
        "--customers": {
            "required": True,
            "help": "the customer database's JDBC address, or its table as Parquet",
        },
        "--customers-query": {
            "default": "SELECT * FROM customers",
            "help": "the query that gives the table",
        },
        "--customers-split-by": {
            "default": "created_at",
            "help": "the column that divides the read",
        },
        "--customers-options": _JDBC_OPTIONS_ARGUMENT,
    },
    "articles": {
        "--articles": {
            "required": True,
            "help": "the article service's address, or its stored answers",
        }
    },
    "changes": {
        "--changes": {"required": True, "help": "the daily customer changes as Parquet"}
    },
    "reload": {
        "--reload": {
            "action": "store_true",
            "help": "load the run even if it has been loaded before",
        }
    },
    "csv": {
        "--orders": {
            "required": True,
            "help": "the order CSV: a file, a folder or a pattern",
        },
        "--date-format": {
            "action": "append",
            "default": [],
            "help": "a pattern for dates that aren't ISO",
        },
        "--one-line-records": {
            "action": "store_true",
            "help": "no cell has a line break, so don't look for any",
        },
        "--products": {"help": "the product service's address, or its stored answers"},
        "--product-pages": {
            "type": int,
            "help": "the number of pages to ask the product service for",
        },
        "--require-products": {
            "action": "store_true",
            "help": "load nothing if a product request fails for good",
        },
    },
    "csv-table": {
        "--csv": {"required": True, "help": "a file, a folder or a pattern"},
        "--table": {"required": True, "help": "the table's name in the warehouse"},
        "--mode": {
            "type": WriteMode,
            "choices": list(WriteMode),
            "default": WriteMode.APPEND,
            "help": "what to do if it exists",
        },
    },
    "last": {
        "--last": {
            **_DATE_ARGUMENT,
            "help": "the last date to run; by default the latest delivery",
        }
    },
    "compact": {
        "--fact": {
            "required": True,
            "help": "the order fact's folder, partitioned by year and month",
        },
        "--target-mib": {
            "type": int,
            "default": compaction.TARGET_BYTES >> 20,
            "help": "the file size to aim for",
        },
    },
    "merge": {
        "table": {"choices": _MERGES},
        "--delivery": {
            "required": True,
            "help": "the new rows as Parquet, with their batch_date",
        },
        "--into": {"required": True, "help": "the stored table's folder"},
    },
    "stream": {
        "name": {"choices": _STREAMS},
        "--inbox": {"required": True, "help": "the folder in which files arrive"},
        "--into": {"required": True, "help": "the output folder"},
        "--progress": {
            "required": True,
            "help": "the folder in which the stream saves its progress",
        },
        "--every": {
            "help": "keep running at an interval such as '1 minute'; by default stop when up to date"
        },
        "--remember": {
            "help": "for fact and revenue, how long repeats are recognised, such as '60 days'"
        },
        "--customers": {
            "help": "for fact, the customer table as Parquet; for first-week, the inbox of its changes"
        },
    },
    "query": {
        "name": {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "one of those that the command list shows",
        },
        "--data": {"required": True, "help": "the folder that holds the source tables"},
        "--output": {
            "help": "a new folder for the result; without it the first rows are shown"
        },
    },
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.warehouse.startswith("jdbc:"):
        return JdbcWarehouse(
            spark, Database(args.warehouse, args.warehouse_options), args.schema
        )
    return ParquetWarehouse(spark, args.warehouse, args.schema)


def _read_customers(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.customers.startswith("jdbc:"):
        return read_with_schema_drift(spark, [args.customers], schemas.SOURCE_CUSTOMERS)
    database = Database(args.customers, args.customers_options)
    return conform_to_schema(
        read_query(spark, database, args.customers_query, args.customers_split_by),
        schemas.SOURCE_CUSTOMERS,
    )


def _is_http_url(source: str) -> bool:
    return source.startswith(("http://", "https://"))


def _load_article_responses(
    spark: SparkSession, args: argparse.Namespace, date_range: Days
) -> DataFrame:
    if not _is_http_url(args.articles):
        return read_with_schema_drift(spark, [args.articles], schemas.ARTICLE_RESPONSES)
    if not (date_range.first and date_range.last):
        raise ValueError("asking the article service needs both --first and --last")
    requests = http.build_daily_requests(
        spark, args.articles, date_range.first, date_range.last
    )
    return ingest.require_answered_days(
        ingest.fetch_articles(requests, create_scratch_dir(spark, "answers"))
    )


def _load_product_responses(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    if args.products is None:
        return None
    if not _is_http_url(args.products):
        return read_with_schema_drift(spark, [args.products], schemas.PRODUCT_RESPONSES)
    requests = http.build_paged_requests(spark, args.products, args.product_pages)
    return ingest.fetch_products(requests, create_scratch_dir(spark, "answers"))


def _daily(args: argparse.Namespace) -> None:
    """Run the pipeline for one day, from the three sources to the warehouse."""
    spark = start_session()
    sources = _read_customers(spark, args), _load_article_responses(
        spark, args, Days.only(args.date)
    )
    lake_jobs.run_daily(
        spark, Run(args.date), args.lake, _create_warehouse(spark, args), *sources
    ).show(truncate=False)


def _stage(args: argparse.Namespace) -> None:
    """Stage one day's orders and articles, and all active customers."""
    spark = start_session()
    date_range = Days.only(args.date)
    sources = (
        args.lake.read_raw_orders(spark, date_range),
        _read_customers(spark, args),
        _load_article_responses(spark, args, date_range),
    )
    lake_jobs.stage_run(args.lake, args.date, *sources)


def _stage_changes(args: argparse.Namespace) -> None:
    """Stage the orders, articles and only the changed customers for each day in a date range."""
    spark = start_session()
    date_range = Days(args.first, args.last)
    orders = args.lake.read_raw_orders(spark, date_range)
    changes = read_with_schema_drift(spark, [args.changes], schemas.CUSTOMER_CHANGES)
    lake_jobs.extract_and_stage(
        args.lake,
        date_range,
        orders,
        changes,
        _load_article_responses(spark, args, date_range),
    )


def _transform(args: argparse.Namespace) -> None:
    """Build and publish one day's star schema from its staged extracts."""
    folders = (
        zone.day_folder(args.date) for zone in (args.lake.staging, args.lake.processed)
    )
    lake_jobs.transform(start_session(), Run(args.date), *folders).show(truncate=False)


def _load(args: argparse.Namespace) -> None:
    """Load one day's published tables into the warehouse, or restart an interrupted load."""
    spark = start_session()
    load_summary = lake_jobs.load_warehouse(
        spark, args.date, args.lake, _create_warehouse(spark, args), reload=args.reload
    )
    load_summary.show(truncate=False)


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild the published fact and revenue tables for a date range."""
    spark = start_session()
    date_range = Days(args.first, args.last)
    lake_jobs.backfill(
        args.lake,
        args.lake.read_raw_orders(spark, date_range),
        _read_customers(spark, args),
        date_range,
    )


def _csv_load(args: argparse.Namespace) -> None:
    """Load an order CSV and the active customers directly into the warehouse."""
    spark = start_session()
    customers = _read_customers(spark, args)
    products = _load_product_responses(spark, args)
    options = {
        "date_formats": args.date_format,
        "multi_line": False if args.one_line_records else None,
        "require_products": args.require_products,
    }
    print(
        run_csv_load(
            spark,
            args.orders,
            customers,
            _create_warehouse(spark, args),
            products,
            **options,
        )
    )


def _csv_table(args: argparse.Namespace) -> None:
    """Load any CSV into a warehouse table, inferring the column types."""
    spark = start_session()
    print(
        load_typed_csv(
            spark, args.csv, _create_warehouse(spark, args), args.table, args.mode
        ),
        "rows",
    )


def _catch_up(args: argparse.Namespace) -> None:
    """Process the dates missing from the warehouse fact table, using customer data as of each date."""
    spark = start_session()
    orders = args.lake.read_raw_orders(spark, Days(last=args.last))
    changes = read_with_schema_drift(spark, [args.changes], schemas.CUSTOMER_CHANGES)
    print(
        *catch_up(
            args.last,
            _create_warehouse(spark, args),
            orders,
            _read_customers(spark, args),
            changes,
        ),
        sep="\n",
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files in a partitioned order fact table."""
    print(
        compaction.compact(start_session(), args.fact, args.target_mib << 20),
        "partitions rewritten",
    )


def _merge(args: argparse.Namespace) -> None:
    """Upsert a batch into the current-state table for orders, customers or articles."""
    spark = start_session()
    merge_fn, source_table, target_table = _MERGES[args.table]
    merge_fn(
        read_with_schema_drift(spark, [args.delivery], source_table),
        SnapshotTable(spark, args.into, target_table),
    )


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    config = StreamConfig(args.progress, args.every)
    read_stream = partial(parquet_stream, spark, args.inbox)
    open_target = partial(SnapshotTable, spark, args.into)
    match args.name:
        case "fact" if args.customers:
            source_customers = read_with_schema_drift(
                spark, [args.customers], schemas.SOURCE_CUSTOMERS
            )
            customers = materialize(
                star.valid_customers(extracts.active_customers(source_customers)),
                "customers",
            )
            hot_keys = star.find_hot_customers(
                read_table(spark, args.inbox, schemas.ORDERS), customers
            )
            orders = read_stream(schemas.ORDERS)
            return order_streams.start_fact_stream(
                orders, customers, args.into, config, hot_keys, args.remember
            )
        case "first-week" if args.customers:
            changes = parquet_stream(spark, args.customers, schemas.CUSTOMER_CHANGES)
            hot_keys = find_hot_keys(
                read_table(spark, args.inbox, schemas.ORDERS), None, ["customer_id"]
            )
            return order_streams.start_first_week_orders_stream(
                read_stream(schemas.ORDERS), changes, args.into, config, hot_keys
            )
        case "revenue":
            revenue = open_target(order_streams.LIVE_REVENUE)
            return order_streams.start_daily_revenue_stream(
                read_stream(schemas.ORDERS), revenue, config, args.remember
            )
        case "quality":
            return order_streams.start_validation_stream(
                read_stream(schemas.RAW_ORDERS), args.into, config
            )
        case "csv-revenue":
            revenue = open_target(csv_star.REVENUE_BY_BAND)
            return order_streams.start_csv_revenue_stream(
                read_csv_file_stream(spark, args.inbox), revenue, config
            )
        case "customers":
            state = open_target(incremental.CUSTOMER_STATE)
            return upserts.start_customer_upsert(
                read_stream(schemas.CUSTOMER_CHANGES), state, config
            )
        case "ranking":
            ranking = open_target(upserts.ARTICLE_RANKING)
            return upserts.start_article_ranking(
                read_stream(schemas.ARTICLE_RESPONSES), ranking, config
            )
    raise ValueError(f"the stream {args.name} needs --customers")


def _stream(args: argparse.Namespace) -> None:
    """Start or resume one of the streams."""
    _start_stream(start_session(), args).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run one of the built-in queries."""
    result = discover_queries()[args.name].run(start_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.purpose}")


_COMMANDS: dict[str, tuple[Callable[[argparse.Namespace], None], Sequence[str]]] = {
    "daily": (_daily, ("date", "lake", "customers", "articles", "warehouse")),
    "stage": (_stage, ("date", "lake", "customers", "articles")),
    "transform": (_transform, ("date", "lake")),
    "load": (_load, ("date", "lake", "warehouse", "reload")),
    "stage-changes": (_stage_changes, ("days", "lake", "changes", "articles")),
    "backfill": (_backfill, ("days", "lake", "customers")),
    "catch-up": (_catch_up, ("last", "lake", "customers", "changes", "warehouse")),
    "compact": (_compact, ("compact",)),
    "csv-table": (_csv_table, ("csv-table", "warehouse")),
    "csv-load": (_csv_load, ("csv", "customers", "warehouse")),
    "merge": (_merge, ("merge",)),
    "stream": (_stream, ("stream",)),
    "query": (_query, ("query",)),
    "list": (_list, ()),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_groups) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for group in option_groups:
            for flag, kwargs in _OPTIONS[group].items():
                subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    args.action(args)
