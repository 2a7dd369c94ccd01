"""Versioned Parquet storage with atomic multi-table commits.

Each version is a folder containing only the changes, so update cost scales with the size of the
change rather than the tables. A version becomes visible once its commit marker exists; until then
readers see the previous version. Each table defines its own merge-on-read rule. Concurrent writers
are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordloom import filesystem
from wordloom.scaling.joins import num_partitions_for
from wordloom.sources.outputs import IncompleteOutputError
from wordloom.sources.tables import write_table

COMMIT_MARKER = "_COMMIT"
VERSION_NAME_GLOB = "v[0-9]*"

# Number of same-generation parts to compact into one part of the next generation. This keeps the
# number of parts per read logarithmic in the number of updates, and old rows are rarely rewritten.
PARTS_PER_MERGE = 8
_BULK_GENERATION = 5

MergeRule = Callable[[DataFrame], DataFrame]


def appended(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the merge rule for append-only tables."""
    return rows


def sum_by_key(keys: Sequence[str], value_cols: Sequence[str]) -> MergeRule:
    """Return a merge rule that sums ``value_cols`` by key and drops keys whose sums are all zero.

    Each part has one row per key, so map-side aggregation would use memory without reducing the
    shuffle size.
    """

    def merge(rows: DataFrame) -> DataFrame:
        repartitioned = rows.repartition(
            num_partitions_for(rows.sparkSession, rows.count()), *keys
        )
        totals = repartitioned.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
        return totals.where(" OR ".join(f"{name} != 0" for name in value_cols))

    return merge


def latest(keys: Sequence[str], sort_cols: Sequence[str]) -> MergeRule:
    """Return a merge rule that keeps the latest row per key, ordered by ``sort_cols``."""

    def merge(rows: DataFrame) -> DataFrame:
        other_cols = [name for name in rows.columns if name not in (*keys, *sort_cols)]
        latest_df = rows.groupBy(*keys).agg(
            F.max(F.struct(*sort_cols, *other_cols)).alias("last")
        )
        return latest_df.select(*keys, "last.*").select(*rows.columns)

    return merge


@dataclass
class Version:
    """A snapshot of a store's tables and properties."""

    store: VersionedStore
    number: int = -1
    properties: dict[str, Any] = field(default_factory=dict)
    # Maps each table to its parts, oldest first, as (path relative to the store, generation).
    parts: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    schemas: dict[str, dict[str, Any]] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The version's folder name, zero-padded so that names sort in version order."""
        return f"v{self.number:012d}"

    def has(self, table: str) -> bool:
        """Return whether ``table`` has ever been written to."""
        return table in self.parts

    def changes(self, table: str) -> DataFrame:
        """Read all stored changes for a table without merging them."""
        if not self.has(table):
            raise IncompleteOutputError(f"{self.store.folder} holds no {table} yet")
        return self._scan(table, self.parts[table])

    def read(self, table: str, key_filter: MergeRule = appended) -> DataFrame:
        """Read a table's merged rows, applying the optional ``key_filter`` before the merge."""
        rows = key_filter(self.changes(table))
        return self.store.tables[table](rows) if len(self.parts[table]) > 1 else rows

    def write(self, table: str, changes: DataFrame, bulk: bool = False) -> DataFrame:
        """Write changes (at most one per key) to an uncommitted version and return the stored rows.

        Set ``bulk`` for an initial load that is much larger than later updates, so that it is not
        rewritten by the first few compactions.
        """
        part = self._store_part(table, changes, _BULK_GENERATION if bulk else 0)
        parts = [*self.parts.get(table, []), part]
        while (
            len(parts) >= PARTS_PER_MERGE and parts[-PARTS_PER_MERGE][1] == parts[-1][1]
        ):
            merged = self.store.tables[table](
                self._scan(table, parts[-PARTS_PER_MERGE:])
            )
            parts[-PARTS_PER_MERGE:] = [
                self._store_part(table, merged, parts[-1][1] + 1)
            ]
        self.parts[table] = parts
        return self._scan(table, [part])

    def _store_part(
        self, table: str, rows: DataFrame, generation: int
    ) -> tuple[str, int]:
        folder = f"{self.name}/{table}-{generation}"
        self.store.write_part(rows, folder)
        self.schemas[table] = rows.schema.jsonValue()
        return folder, generation

    def _scan(self, table: str, parts: Sequence[tuple[str, int]]) -> DataFrame:
        root = filesystem.escape_glob(self.store.folder)
        reader = self.store.spark.read.schema(StructType.fromJson(self.schemas[table]))
        return reader.parquet(*(filesystem.join(root, name) for name, _ in parts))


class VersionedStore:
    """Manages the versions in a folder. ``tables`` maps each table name to its merge rule."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, MergeRule]
    ):
        self.spark = spark
        self.folder = folder
        self.tables = tables
        self._own_parts: list[filesystem.ManagedFolder] = []

    def current(self) -> Version:
        """Return the latest committed version, or an empty version if there is none."""
        name = filesystem.find_last_marked_folder(
            self.spark, self.folder, VERSION_NAME_GLOB, COMMIT_MARKER
        )
        if name is None:
            return Version(self)
        marker_path = filesystem.join(self.folder, name, COMMIT_MARKER)
        return Version(self, **filesystem.read_marker(self.spark, marker_path))

    @contextmanager
    def next_version(self) -> Iterator[Version]:
        """Yield a new version based on the current one, and commit it if the block succeeds."""
        version = self.current()
        version.number += 1
        yield version
        metadata = {
            name: value for name, value in vars(version).items() if name != "store"
        }
        marker_path = filesystem.join(self.folder, version.name, COMMIT_MARKER)
        filesystem.write_marker(self.spark, marker_path, metadata)

    def write_part(self, rows: DataFrame, name: str) -> None:
        """Write one part of an uncommitted version to the subfolder ``name``."""
        folder = filesystem.join(self.folder, name)
        self._own_parts.append(filesystem.ManagedFolder(self.spark, folder))
        write_table(rows, folder)

    def superseded(self) -> list[str]:
        """List the folders of committed parts that the current version no longer references."""
        current = self.current()
        active_parts = {name for parts in current.parts.values() for name, _ in parts}
        pattern = filesystem.join(
            filesystem.escape_glob(self.folder), VERSION_NAME_GLOB, "*"
        )
        parts_by_folder = {
            f: f.split("/")[-2:]
            for f in filesystem.list_matching_folders(self.spark, pattern)
        }
        return [
            folder
            for folder, (version, part) in parts_by_folder.items()
            if version <= current.name and f"{version}/{part}" not in active_parts
        ]

    def prune(self) -> None:
        """Delete ``superseded`` parts this instance wrote. Call only when none are being read."""
        self._own_parts = filesystem.remove_managed_folders(
            self._own_parts, self.superseded()
        )
