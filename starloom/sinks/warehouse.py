"""Warehouse sinks for dashboards: SQL database tables, or Parquet directories where a database would be too slow."""

import datetime as dt
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import closing
from enum import StrEnum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.files import ScratchSpace
from starloom.session import ObservedMetrics
from starloom.sinks.manifests import ManifestStore
from starloom.sources.jdbc import Database, read_query, split_table

log = logging.getLogger(__name__)


class WriteMode(StrEnum):
    """Write behavior when the target table already exists."""

    APPEND = "append"
    REPLACE = "replace"
    FAIL = "fail"


class TableExistsError(RuntimeError):
    """Raised when writing to an existing table with WriteMode.FAIL."""


# The rows a write overwrites: one run's rows for a date, all rows for WriteMode.REPLACE, and none for other modes.
OverwriteScope = dt.date | WriteMode

LOAD_POLICY = {
    "fact_orders": WriteMode.APPEND,
    "dim_customers": WriteMode.REPLACE,
    "agg_daily_revenue": WriteMode.REPLACE,
}


def get_mode_by_policy(
    table: str, policy: Mapping[str, WriteMode] = LOAD_POLICY
) -> WriteMode:
    """Return the CSV job's write mode for a table. Unlisted tables default to append, which is non-destructive."""
    return policy.get(table, WriteMode.APPEND)


def get_mode_by_name(table: str) -> WriteMode:
    """Return the lake's write mode: replace for dimensions and aggregates, which every run rebuilds, else append."""
    return (
        WriteMode.REPLACE
        if any(marker in table for marker in ("dim_", "agg_"))
        else WriteMode.APPEND
    )


class Warehouse(ABC):
    """Base class for stores of named tables that executors write to directly."""

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table has been successfully written at least once."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def column_types(self, table: str) -> dict[str, str]:
        """Return a mapping of column names to types, which is empty if the table doesn't exist."""

    @abstractmethod
    def _store(
        self,
        df: DataFrame,
        table: str,
        overwrite_scope: OverwriteScope,
        if_empty: bool = True,
    ) -> int:
        """Evaluate df once into a staging area, commit it only on success, and return the row count."""

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows, creating the table if needed."""
        self._store(df, table, WriteMode.APPEND)

    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite the table, even if df is empty."""
        self._store(df, table, WriteMode.REPLACE)

    def append_run(self, df: DataFrame, table: str, run_date: dt.date) -> None:
        """Idempotently append the rows for one etl_run_date, replacing any from an earlier attempt at that run."""
        self._store(df, table, run_date)

    def read_run(self, table: str, run_date: dt.date) -> DataFrame:
        """Read the rows for one etl_run_date."""
        return self.read(table).filter(
            F.col("etl_run_date").try_cast("date") == run_date
        )

    def load(
        self, df: DataFrame, table: str, mode: WriteMode, if_empty: bool = True
    ) -> int:
        """Write df in the given mode and return the row count. With if_empty=False, empty input is a no-op."""
        if mode is not WriteMode.FAIL or not self.exists(table):
            return self._store(df, table, mode, if_empty)
        if if_empty or not df.isEmpty():
            raise TableExistsError(f"table {table} exists already")
        return 0

    def write(
        self, df: DataFrame, table: str, mode: WriteMode | str | None = None
    ) -> bool:
        """Write df in the given mode, which defaults to the load policy's, and return whether any rows were written.

        Empty input is skipped in every mode, so that an empty source can't truncate a table.
        """
        mode = get_mode_by_policy(table) if mode is None else WriteMode(mode)
        if row_count := self.load(df, table, mode, if_empty=False):
            log.info("wrote %d rows to %s in mode %s", row_count, table, mode)
        else:
            log.warning("skipped %s: there are no rows to write", table)
        return row_count > 0


class ParquetWarehouse(Warehouse):
    """Parquet tables under <root>/<schema>/<table>, with one directory per load and a manifest of the active ones."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str | None = None
    ) -> None:
        self._spark = spark
        self._root = f"{root}/{schema}" if schema else root

    def _manifests(self, table: str) -> ManifestStore:
        return ManifestStore(self._spark, f"{self._root}/{table}")

    def exists(self, table: str) -> bool:
        return self._manifests(table).newest().version >= 0

    def read(self, table: str) -> DataFrame:
        manifests = self._manifests(table)
        if (current := manifests.newest()).version < 0:
            raise FileNotFoundError(f"there is no table {table} under {self._root}")
        return self._spark.read.schema(current.schema).parquet(
            *manifests.paths(current)
        )

    def column_types(self, table: str) -> dict[str, str]:
        return {
            field.name: field.dataType.simpleString()
            for field in self._manifests(table).newest().schema or ()
        }

    def superseded(self, table: str) -> list[str]:
        """List the directories of replaced and failed loads. Cleanup is left to the storage retention policy."""
        return self._manifests(table).superseded("load-*")

    def _store(
        self,
        df: DataFrame,
        table: str,
        overwrite_scope: OverwriteScope,
        if_empty: bool = True,
    ) -> int:
        manifests = self._manifests(table)
        load_dir = f"load-{uuid.uuid4().hex}"
        current = manifests.newest()
        retained_parts = {} if overwrite_scope is WriteMode.REPLACE else current.parts
        # A directory doesn't enforce a schema, so reject mismatches here as a database would.
        if retained_parts and (
            schema_diff := set(df.dtypes) ^ self.column_types(table).items()
        ):
            raise ValueError(f"the rows don't fit table {table}: {sorted(schema_diff)}")
        observed = ObservedMetrics(df, [F.count("*").alias("rows")])
        observed.rows.write.parquet(f"{manifests.folder}/{load_dir}")
        if (row_count := observed.values()["rows"]) or if_empty:
            part_key = (
                f"run-{overwrite_scope}"
                if isinstance(overwrite_scope, dt.date)
                else load_dir
            )
            manifests.commit(
                current,
                {**retained_parts, part_key: load_dir},
                current.schema if retained_parts else df.schema,
            )
        return row_count


class JdbcWarehouse(Warehouse):
    """Tables in a SQL database, written in batches over as many connections as the database allows.

    Each task commits independently, so a lost executor can cause missing rows or, after a task retry, duplicates.
    Tasks therefore write to a staging table, which is checked by row count and copied to the target in one transaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        schema: str | None = None,
        batch_size: int = 5000,
    ) -> None:
        self._spark = spark
        self._database = database
        self._schema = schema
        self._batch_size = batch_size

    def _qualified(self, table: str) -> str:
        return f"{self._schema}.{table}" if self._schema else table

    def exists(self, table: str) -> bool:
        with self._database.connect(self._spark) as connection:
            metadata = connection.getMetaData()
            identifiers = [self._schema or connection.getSchema(), table]
            if metadata.storesUpperCaseIdentifiers():
                identifiers = [name and name.upper() for name in identifiers]
            elif metadata.storesLowerCaseIdentifiers():
                identifiers = [name and name.lower() for name in identifiers]
            # getTables treats the identifiers as LIKE patterns, where an underscore matches any character.
            with closing(
                metadata.getTables(connection.getCatalog(), *identifiers, None)
            ) as result_set:
                while result_set.next():
                    if result_set.getString("TABLE_NAME") == identifiers[1]:
                        return True
        return False

    def read(self, table: str) -> DataFrame:
        """Read the table, using a partitioned JDBC read if it has a non-constant temporal or numeric column."""
        return split_table(
            self._spark, self._database, self._qualified(table), self._quoted
        )

    def column_types(self, table: str) -> dict[str, str]:
        query = f"SELECT * FROM {self._qualified(table)}"
        return (
            dict(read_query(self._spark, self._database, query).dtypes)
            if self.exists(table)
            else {}
        )

    @cached_property
    def _quote(self) -> str:
        with self._database.connect(self._spark) as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _quoted(self, name: str) -> str:
        return self._quote + name.replace(self._quote, 2 * self._quote) + self._quote

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.options(
            batchsize=self._batch_size, numPartitions=self._database.connections
        )
        writer.jdbc(self._database.url, table, mode, self._database.properties)

    def _store(
        self,
        df: DataFrame,
        table: str,
        overwrite_scope: OverwriteScope,
        if_empty: bool = True,
    ) -> int:
        with ScratchSpace(self._spark, "load") as scratch:
            df = scratch.store(df)
            if (row_count := df.count()) or if_empty:
                self._send(df, row_count, table, overwrite_scope)
        return row_count

    def _send(
        self,
        df: DataFrame,
        expected_count: int,
        table: str,
        overwrite_scope: OverwriteScope,
    ) -> None:
        target = self._qualified(table)
        staging = self._qualified(f"incoming_{uuid.uuid4().hex[:16]}")
        columns = ", ".join(map(self._quoted, df.columns))
        self._save(df.limit(0), staging, "errorifexists")
        try:
            self._save(df, staging, "append")
            (staged_count,) = read_query(
                self._spark,
                self._database,
                f"SELECT COUNT(*) AS arrived FROM {staging}",
            ).first()
            if staged_count != expected_count:
                raise RuntimeError(
                    f"{expected_count} rows were sent to {table} but {staged_count} arrived; the table is unchanged"
                )
            insert_sql = (
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}"
            )
            self._database.transact(
                self._spark, *self._make_room(df, table, overwrite_scope), insert_sql
            )
        finally:
            self._database.transact(self._spark, f"DROP TABLE {staging}")

    def _make_room(
        self, df: DataFrame, table: str, overwrite_scope: OverwriteScope
    ) -> list[str]:
        """Return the SQL statements that prepare the target table, to run before the insert in the same transaction."""
        target = self._qualified(table)
        existing_types = self.column_types(table)
        create_sql = f"CREATE TABLE {target} ({self._database.column_definitions(self._spark, df)})"
        if not existing_types:
            return [create_sql]
        if overwrite_scope is WriteMode.REPLACE:
            return (
                [f"DELETE FROM {target}"]
                if existing_types == dict(df.dtypes)
                else [f"DROP TABLE {target}", create_sql]
            )
        if unknown_columns := set(df.columns) - set(existing_types):
            raise ValueError(
                f"the rows don't fit table {table}: {sorted(unknown_columns)}"
            )
        if isinstance(overwrite_scope, dt.date):
            return [
                f"DELETE FROM {target} WHERE CAST({self._quoted('etl_run_date')} AS CHAR(10)) = '{overwrite_scope}'"
            ]
        return []
