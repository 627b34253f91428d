"""Merge-on-read table that supports upserts without a full rewrite for each batch."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.clustering.blocks import Block, map_blocks
from patronlens.operators.joins import lookup_join
from patronlens.operators.ranking import get_latest_per_key
from patronlens.schema import TableSchema, to_ddl
from patronlens.sources import store
from patronlens.sources.workspace import materialize

COMPACT_AFTER = 16
# Rewrite the snapshot only when the changes reach this fraction of its row count.
COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A snapshot plus a change log, resolved to the latest row per ``key`` by ``order``.

    The ordering columns are stored in each row, so late or duplicate changes give the same result.
    Deletes are stored as tombstone rows, which prevents an older change from restoring the key.

    The ``snapshots``, ``digests`` (compacted changes) and ``changes`` directories share one version
    sequence, and a snapshot or digest includes all changes with a lower version. Snapshots and
    digests are range-partitioned by key, so lookups on the first key column can skip files.
    """

    spark: SparkSession
    path: str
    layout: TableSchema
    key: tuple[str, ...]
    order: tuple[str, ...]

    def start_with(self, rows: DataFrame) -> None:
        """Write the initial snapshot if none exists. ``rows`` must have one row per key."""
        if not self._versions("snapshots"):
            self._write(rows, "snapshots")

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Append a batch of changes, compact if needed, and return the batch as written."""
        batch_dir = self._write(rows, "changes")
        snapshot_dirs, change_dirs = self._current_folders()
        if len(change_dirs) >= COMPACT_AFTER:
            if (
                self._scan(change_dirs).count()
                >= COMPACTION_THRESHOLD * self._scan(snapshot_dirs).count()
            ):
                self._write(self.read(), "snapshots")
            else:
                self._write(
                    get_latest_per_key(self._scan(change_dirs), self.key, self.order),
                    "digests",
                )
        return self._scan([batch_dir])

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the latest rows matching ``lookup_df`` on the first key column (an integer)."""
        key_column = self.key[0]
        version_dirs = [
            version_dir for dirs in self._current_folders() for version_dir in dirs
        ]
        if not version_dirs:
            return self._scan([])
        keys_df = materialize(lookup_df.select(key_column).dropna().distinct())
        files = [
            path
            for version_dir in version_dirs
            for path in self._files_with(keys_df, version_dir)
        ]
        matched_df = lookup_join(
            self._scan(files), keys_df, [key_column], "inner", keys_df.count()
        )
        return get_latest_per_key(matched_df, self.key, self.order)

    def read(self) -> DataFrame:
        """Return the latest row per key, deduplicating only keys changed since the snapshot."""
        snapshot_dirs, change_dirs = self._current_folders()
        snapshot_df = self._scan(snapshot_dirs)
        changes_df = self._scan(change_dirs)
        if not change_dirs:
            return snapshot_df
        if not snapshot_dirs:
            return get_latest_per_key(changes_df, self.key, self.order)
        changed_keys_df = changes_df.select(*self.key).distinct()
        candidates_df = snapshot_df.join(
            changed_keys_df, list(self.key), "left_semi"
        ).unionByName(changes_df)
        unchanged_df = snapshot_df.join(changed_keys_df, list(self.key), "left_anti")
        return unchanged_df.unionByName(
            get_latest_per_key(candidates_df, self.key, self.order)
        )

    def _write(self, rows: DataFrame, kind: str) -> str:
        paths = (f"{self.path}/{name}" for name in ("snapshots", "digests", "changes"))
        version = store.get_next_version(self.spark, *paths)
        if kind != "changes":
            rows = rows.repartitionByRange(*self.key)
        store.write_table(rows.select(*self.layout), f"{self.path}/{kind}", version)
        return store.get_version_path(f"{self.path}/{kind}", version)

    def _files_with(self, keys_df: DataFrame, version_dir: str) -> list[str]:
        """Return paths that may contain the keys, pruned by min/max file stats (computed once)."""
        key_column = self.key[0]
        version_df = self._scan([version_dir])
        if (
            version_dir.startswith(f"{self.path}/changes/")
            or len(version_df.inputFiles()) <= 1
        ):
            return [version_dir]
        key_ranges_df = version_df.groupBy("_metadata.file_name").agg(
            F.min(key_column).alias("low"), F.max(key_column).alias("high")
        )
        version = version_dir.rpartition("/")[2]
        store.write_part_once(
            self.spark, f"{self.path}/ranges", version, lambda: key_ranges_df
        )
        file_stats = store.read_table(
            self.spark, f"{self.path}/ranges/{version}"
        ).collect()
        min_keys, max_keys = (
            np.array([row[bound] for row in file_stats], np.int64)
            for bound in ("low", "high")
        )

        def find_matching_files(blocks: Iterator[Block]) -> Iterator[Block]:
            for sorted_keys in (np.sort(block[key_column]) for block in blocks):
                has_key_in_range = sorted_keys.searchsorted(
                    min_keys
                ) < sorted_keys.searchsorted(max_keys, "right")
                yield {"file": np.flatnonzero(has_key_in_range)}

        file_indices = (
            map_blocks(keys_df, find_matching_files, {"file": "bigint"})
            .distinct()
            .collect()
        )
        return [
            f"{version_dir}/{file_stats[index].file_name}" for (index,) in file_indices
        ]

    def _versions(self, kind: str, after: int = 0) -> dict[int, str]:
        path = f"{self.path}/{kind}"
        versions = store.list_committed_versions(self.spark, path)
        return {
            version: store.get_version_path(path, version)
            for version in versions
            if version > after
        }

    def _current_folders(self) -> tuple[list[str], list[str]]:
        snapshots = self._versions("snapshots")
        digests = self._versions("digests", after=max(snapshots, default=0))
        changes = self._versions("changes", after=max(snapshots | digests, default=0))
        return [*snapshots.values()][-1:], [*digests.values()][-1:] + [
            *changes.values()
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.layout)).parquet(*paths)
