"""Run metadata and date ranges for ETL loads."""

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """The logical date and start time of an ETL run.

    Both are set once, so all tables in a run share the same audit values and past runs are reproducible.
    """

    date: dt.date
    loaded_at: dt.datetime = field(default_factory=utc_now)

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the audit columns etl_run_date and etl_loaded_at."""
        return df.withColumns(
            {
                "etl_run_date": F.lit(self.date.isoformat()),
                "etl_loaded_at": timestamp_literal(self.loaded_at),
            }
        )


@dataclass(frozen=True)
class Days:
    """An inclusive date range. A bound of None leaves that side unbounded."""

    first: dt.date | None = None
    last: dt.date | None = None

    @classmethod
    def only(cls, day: dt.date) -> "Days":
        return cls(day, day)

    @classmethod
    def after(cls, day: dt.date) -> "Days":
        return cls(first=day + dt.timedelta(days=1))

    @property
    def is_single(self) -> bool:
        return self.first is not None and self.first == self.last

    def __str__(self) -> str:
        return (
            str(self.first)
            if self.is_single
            else f"{self.first or 'the start'} to {self.last or 'the end'}"
        )

    def __contains__(self, day: dt.date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def contain(self, date: Column) -> Column:
        start_filter = (date >= self.first) if self.first else True
        end_filter = (date <= self.last) if self.last else True
        return F.lit(start_filter) & F.lit(end_filter)

    def select(self, df: DataFrame, date_column: str = "batch_date") -> DataFrame:
        """Return the rows whose date falls within the range."""
        return df.filter(self.contain(F.col(date_column)))


ALL_DAYS = Days()
