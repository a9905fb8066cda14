"""Schema definitions for the tables that the jobs read and publish.

Timestamps are timezone-naive and represent UTC, so results don't depend on the session time zone.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table definition: name, column types, columns required by validation, and partition columns.

    small_partitions indicates that many partitions are small enough for a single file; see starloom.sinks.parquet.
    """

    name: str
    types: dict[str, DataType]
    required: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    small_partitions: bool = False

    @classmethod
    def of(cls, schema: StructType, name: str = "rows") -> "Table":
        return cls(name, {field.name: field.dataType for field in schema})

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    @property
    def key(self) -> str:
        """The business key of an input table. Required, but not unique: a record may have multiple versions."""
        return self.required[0]


# The three input tables of the star schema.
ORDERS = Table(
    "orders",
    {
        "order_id": STRING,
        "customer_id": STRING,
        "product_id": STRING,
        "amount": DOUBLE,
        "quantity": INT,
        "order_date": TIMESTAMP,
        "status": STRING,
        "channel": STRING,
    },
    required=("order_id", "customer_id", "amount"),
)
CUSTOMERS = Table(
    "customers",
    {
        "id": STRING,
        "name": STRING,
        "email": STRING,
        "segment": STRING,
        "created_at": TIMESTAMP,
    },
    required=("id", "email"),
)
ARTICLES = Table(
    "articles",
    {
        "article_id": STRING,
        "title": STRING,
        "category": STRING,
        "published_at": TIMESTAMP,
        "views": INT,
        "author_id": STRING,
    },
    required=("article_id",),
)
INPUT_TABLES = (ORDERS, CUSTOMERS, ARTICLES)

# Raw tables from the source systems. batch_date is the date the batch was delivered.
RAW_ORDERS = Table("raw_orders", {**ORDERS.types, "batch_date": DATE})
RAW_ARTICLES = Table("raw_articles", {**ARTICLES.types, "batch_date": DATE})
SOURCE_CUSTOMERS = Table(
    "source_customers", {**CUSTOMERS.types, "active": BOOLEAN, "updated_at": TIMESTAMP}
)
CUSTOMER_CHANGES = Table(
    "customer_changes", {**SOURCE_CUSTOMERS.types, "batch_date": DATE}
)
CSV_ORDERS = Table(
    "csv_orders",
    dict.fromkeys(
        ("order_id", "customer_id", "amount", "quantity", "order_date", "channel"),
        STRING,
    ),
)
ORDER_CSV_FILES = Table("order_csv_files", {"file_name": STRING, "content": STRING})
ARTICLE_RESPONSES = Table(
    "article_responses",
    {"response_id": LONG, "request_date": DATE, "status_code": INT, "body": STRING},
)
PRODUCT_RESPONSES = Table(
    "product_responses",
    {
        "request_id": LONG,
        "attempt": INT,
        "url": STRING,
        "status_code": INT,
        "body": STRING,
    },
)

# The published star schema.
AUDIT_COLUMN_TYPES = {"etl_run_date": STRING, "etl_loaded_at": TIMESTAMP}
_CALENDAR_COLUMN_TYPES = dict.fromkeys(
    ("order_year", "order_month", "order_day", "order_week"), INT
)
_MONTH_PARTITION_COLUMNS = ("order_year", "order_month")

FACT_ORDERS = Table(
    "fact_orders",
    {
        "customer_id": STRING,
        **ORDERS.types,
        "amount_category": STRING,
        **_CALENDAR_COLUMN_TYPES,
        "customer_segment": STRING,
        "customer_name": STRING,
        **AUDIT_COLUMN_TYPES,
    },
    partition_by=_MONTH_PARTITION_COLUMNS,
    small_partitions=True,
)
DIM_CUSTOMERS = Table(
    "dim_customers",
    {
        **CUSTOMERS.types,
        "email_domain": STRING,
        "days_since_registration": INT,
        "customer_tier": STRING,
        **AUDIT_COLUMN_TYPES,
    },
)
AGG_DAILY_REVENUE = Table(
    "agg_daily_revenue",
    {
        **_CALENDAR_COLUMN_TYPES,
        "channel": STRING,
        "customer_segment": STRING,
        "amount_category": STRING,
        "total_revenue": DOUBLE,
        "order_count": LONG,
        "avg_order_value": DOUBLE,
        "unique_customers": LONG,
        "total_units_sold": LONG,
        **AUDIT_COLUMN_TYPES,
    },
    partition_by=_MONTH_PARTITION_COLUMNS,
    small_partitions=True,
)
AGG_ARTICLE_PERFORMANCE = Table(
    "agg_article_performance",
    {
        **ARTICLES.types,
        "views_7d_rolling": LONG,
        "rank_in_category": INT,
        **AUDIT_COLUMN_TYPES,
    },
)
STAR_TABLES = (FACT_ORDERS, DIM_CUSTOMERS, AGG_DAILY_REVENUE, AGG_ARTICLE_PERFORMANCE)
