"""Manifest-based atomic commits for Parquet tables.

Data is always written to a new directory. It becomes visible when a manifest listing that directory is committed
as _manifests/<version>.json. A write that fails at any point therefore leaves the table unchanged, and readers need
only the latest manifest, however long the table's history is. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom import files


@dataclass(frozen=True)
class Manifest:
    """A table version, mapping part names to directories relative to the table root, in insertion order."""

    version: int = -1
    parts: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | None = None


@dataclass(frozen=True)
class ManifestStore:
    """Reads and commits the manifests in a table directory."""

    spark: SparkSession
    folder: str

    def _path(self, version: int) -> str:
        return f"{self.folder}/_manifests/{version}.json"

    def _is_free(self, version: int) -> bool:
        return not files.exists(self.spark, files.escape_glob(self._path(version)))

    def newest(self) -> Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        upper_bound = 0
        while not self._is_free(upper_bound):
            upper_bound = 2 * upper_bound + 1
        if not upper_bound:
            return Manifest()
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_free
            )
            - 1
        )
        metadata = json.loads(files.read_text(self.spark, self._path(version)))
        return Manifest(
            version, metadata["parts"], StructType.fromJson(metadata["schema"])
        )

    def commit(
        self, base_manifest: Manifest, parts: Mapping[str, str], schema: StructType
    ) -> None:
        content = json.dumps(
            {"parts": parts, "schema": schema.toNullable().jsonValue()}
        )
        files.create_text_atomically(
            self.spark, self._path(base_manifest.version + 1), content
        )

    def paths(self, manifest: Manifest) -> list[str]:
        return [f"{self.folder}/{part}" for part in manifest.parts.values()]

    def superseded(self, pattern: str) -> list[str]:
        """List matching directories not referenced by the latest manifest. Cleanup is left to retention policies."""
        active_parts = set(self.newest().parts.values())
        depth = pattern.count("/") + 1
        matched_paths = files.glob(
            self.spark, f"{files.escape_glob(self.folder)}/{pattern}"
        )
        return [
            path
            for path in matched_paths
            if "/".join(path.split("/")[-depth:]) not in active_parts
        ]
