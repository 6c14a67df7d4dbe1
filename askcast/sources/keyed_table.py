"""Upsert support for tables stored as plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import join, split

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from askcast.operators.relational import first_per_key
from askcast.sources.folders import read_marker, get_size_bytes, write_marker
from askcast.sources.outputs import overwrite_output

_SNAPSHOTS = ("snapshot-a", "snapshot-b")
_CHANGES_FOLDER = "_changes"


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table with one row per key. Keys must not be null.

    The table consists of a snapshot plus subsequent change sets, so upsert cost scales with the
    changed rows rather than the table size. Changes are compacted into a new snapshot as soon as
    they exceed both ``small_bytes`` and a fifth of the snapshot size. Otherwise, change sets are
    merged into one when there are more than ``max_change_sets``. Folders are reused in rotation,
    and writes are committed through a marker file, so an interrupted write leaves the table
    unchanged. Use one writer at a time, and never change ``max_change_sets`` for an existing table.

    For duplicate keys, the row with the lowest ``precedence`` is kept. If ``precedence`` is unset
    or tied, the most recently written row is kept. Upserts are therefore idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Column | None = None
    max_change_sets: int = 32
    small_bytes: int = 8 << 20

    def read(self, *columns: str) -> DataFrame:
        """Return the current rows. Pass ``columns`` to read only those columns plus the keys.

        The snapshot is not shuffled if few keys have changed; otherwise it is shuffled once.
        """
        snapshot, versions = self._state()
        keys = list(self.keys)
        output_cols = [*keys, *columns] if columns else ["*"]
        if snapshot is None:
            return self.spark.createDataFrame([], self.schema).select(*output_cols)
        snapshot_df = self.spark.read.schema(self.schema).parquet(
            join(self.path, snapshot)
        )
        output_cols = snapshot_df.select(*output_cols).columns
        if not versions:
            return snapshot_df.select(*output_cols)

        changes_df = self._changes(snapshot, versions)
        upserts_df = self._latest(changes_df, output_cols)
        if self.precedence is None:
            retained_df = snapshot_df.join(changes_df.select(*keys), keys, "left_anti")
        else:
            min_precedence_df = changes_df.groupBy(*keys).agg(F.min(self.precedence))
            joined_df = snapshot_df.join(
                min_precedence_df.toDF(*keys, "_rival"), keys, "left"
            )
            keep_existing = self.precedence < col("_rival")
            retained_df = joined_df.where(col("_rival").isNull() | keep_existing)
            upserts_df = upserts_df.join(
                joined_df.where(keep_existing).select(*keys), keys, "left_anti"
            )
        return retained_df.select(*output_cols).unionByName(upserts_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        snapshot, _ = self._state()
        next_snapshot = next(name for name in _SNAPSHOTS if name != snapshot)
        overwrite_output(df, self.path, next_snapshot)
        self._commit(next_snapshot, range(0))

    def upsert(self, df: DataFrame) -> None:
        """Insert or update the rows in ``df``, which must have one row per key."""
        snapshot, versions = self._state()
        if snapshot is None:
            self.replace(df)
            return
        versions = range(versions.start, versions.stop + 1)
        self._write_changes(df, snapshot, versions)
        folder = join(self.path, snapshot)
        paths = (
            folder,
            join(folder, _CHANGES_FOLDER),
            *self._change_paths(snapshot, versions),
        )
        total_bytes, all_change_bytes, *active_change_sizes = (
            get_size_bytes(self.spark, path) for path in paths
        )
        if sum(active_change_sizes) > max(
            self.small_bytes, (total_bytes - all_change_bytes) / 5
        ):
            self.compact()
        elif len(versions) > self.max_change_sets:
            merged_df = self._latest(self._changes(snapshot, versions), df.columns)
            self._write_changes(
                merged_df, snapshot, range(versions.stop, versions.stop + 1)
            )

    def compact(self) -> None:
        """Merge the change sets into a new snapshot that can be read without a shuffle."""
        self.replace(self.read())

    def _change_paths(self, snapshot: str, versions: range) -> list[str]:
        num_folders = 2 * self.max_change_sets + 2
        return [
            join(self.path, snapshot, _CHANGES_FOLDER, str(version % num_folders))
            for version in versions
        ]

    def _changes(self, snapshot: str, versions: range) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _version bigint")
        return reader.parquet(*self._change_paths(snapshot, versions))

    def _latest(self, changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        sort_key = -col("_version")
        if self.precedence is not None:
            sort_key = struct(self.precedence, sort_key)
        candidates_df = changes_df.select(*columns, sort_key.alias("_order"))
        return first_per_key(candidates_df, self.keys, col("_order")).drop("_order")

    def _write_changes(self, df: DataFrame, snapshot: str, versions: range) -> None:
        """Write ``df`` as change set ``versions[-1]`` and commit only ``versions`` as active."""
        versioned_df = df.withColumn("_version", lit(versions[-1]).cast("bigint"))
        overwrite_output(
            versioned_df, *split(self._change_paths(snapshot, versions)[-1])
        )
        self._commit(snapshot, versions)

    def _commit(self, snapshot: str, versions: range) -> None:
        state = f"{snapshot} {versions.start} {versions.stop}"
        write_marker(self.spark, join(self.path, "_current"), state)

    def _state(self) -> tuple[str | None, range]:
        """Return the current snapshot name and the versions of its active change sets."""
        state = read_marker(self.spark, join(self.path, "_current")).split()
        return (state[0], range(*map(int, state[1:]))) if state else (None, range(0))
