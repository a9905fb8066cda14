"""Versioned tables whose next snapshot is computed from the previous one."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from starloom import files
from starloom.schemas import Table
from starloom.sinks.manifests import Manifest, ManifestStore
from starloom.sinks.parquet import overwrite
from starloom.sources.parquet import empty_table


class SnapshotTable:
    """A Parquet table that is never modified in place: every write goes to the next version=<n> directory.

    For partitioned tables, each version contains only the partitions it replaces. See starloom.sinks.manifests for
    the atomic commit protocol.
    """

    def __init__(self, spark: SparkSession, folder: str, table: Table) -> None:
        self.table = table
        self._spark = spark
        self._folder = folder
        self._manifests = ManifestStore(spark, folder)
        self._partition_pattern = "/*=*" * len(table.partition_by)

    def next_version(self) -> int:
        return self._manifests.newest().version + 1

    def read(self) -> DataFrame:
        """Return the current snapshot, or an empty DataFrame before the first write."""
        return self._read_parts(self._manifests.newest().parts.values())

    def _read_parts(self, parts: Iterable[str]) -> DataFrame:
        if not (paths := [f"{self._folder}/{part}" for part in parts]):
            return empty_table(self._spark, self.table)
        reader = self._spark.read.schema(self.table.schema).option(
            "basePath", self._folder
        )
        return reader.parquet(*paths).select(*self.table.columns)

    def _write_next(self, df: DataFrame, base_manifest: Manifest) -> str:
        version_dir = f"version={base_manifest.version + 1}"
        table = self.table
        overwrite(
            df.select(*table.columns),
            f"{self._folder}/{version_dir}",
            table.partition_by,
            table.small_partitions,
        )
        return version_dir

    def write(self, df: DataFrame) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in `df`."""
        base_manifest = self._manifests.newest()
        version_dir = self._write_next(df, base_manifest)
        parts = {version_dir: version_dir}
        if self.table.partition_by:
            written_paths = files.glob(
                self._spark, f"{self._folder}/{version_dir}{self._partition_pattern}"
            )
            partitions = (
                path.rpartition(f"/{version_dir}/")[2] for path in written_paths
            )
            parts = {
                **base_manifest.parts,
                **{partition: f"{version_dir}/{partition}" for partition in partitions},
            }
        self._manifests.commit(base_manifest, parts, self.table.schema)

    def add_layer(self, df: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Append a layer to an unpartitioned merge-on-read table without a full rewrite. Readers must apply `merge`.

        The newest layers are compacted once their combined size reaches half that of the preceding layer. This keeps
        both the layer count and write amplification logarithmic in the table size.
        """
        base_manifest = self._manifests.newest()
        layers = list(base_manifest.parts)
        sizes = [
            files.size(self._spark, path)
            for path in self._manifests.paths(base_manifest)
        ]
        compaction_candidates = (
            index
            for index, size in enumerate(sizes)
            if size <= 2 * sum(sizes[index + 1 :])
        )
        compact_from = next(compaction_candidates, len(layers))
        version_dir = self._write_next(
            merge(self._read_parts(layers[compact_from:]).unionByName(df)),
            base_manifest,
        )
        self._manifests.commit(
            base_manifest,
            {layer: layer for layer in [*layers[:compact_from], version_dir]},
            self.table.schema,
        )

    def superseded(self) -> list[str]:
        """List directories not referenced by the current snapshot. Cleanup is left to storage retention policies."""
        return self._manifests.superseded(f"version=*{self._partition_pattern}")
