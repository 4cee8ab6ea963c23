"""Versioned Parquet tables that make interrupted jobs safe to rerun.

Each version is a folder that becomes visible only once it is marked as finished. Readers therefore
never see a partial write, and a retried step commits the same version again.
"""

import re
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from polypin import workspace
from polypin.operators.joins import lookup_join
from polypin.operators.numbering import first_per_group
from polypin.operators.sizing import Measured, checkpoint_with_stats

# Tiered compaction fan-in: this many deltas at each level are merged into one at the next.
CHANGES_PER_FOLD = 32

_PARTITION_COLUMN = "part"


def _as_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])


def collect_partition_values(rows: DataFrame, part: Column) -> list[int]:
    """Collect the distinct values of a partition expression with bounded cardinality."""
    return [value for (value,) in rows.select(part).distinct().collect()]


class AppendTable:
    """A versioned, append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = _as_schema(schema)

    def versions(self, before: int | None = None) -> dict[int, str]:
        """Map each committed version to its folder, in ascending order.

        If a version was committed with several kinds, the alphabetically last kind is used.
        """
        folders = {}
        for name in workspace.list_finished_subfolders(self.spark, self.path):
            version = _parse_version(name)
            if before is None or version < before:
                folders[version] = f"{self.path}/{name}"
        return folders

    def append(
        self,
        version: int,
        rows: DataFrame,
        kind: str = "rows",
        part: Column | None = None,
    ) -> None:
        """Commit ``rows`` as ``version``, in a folder named after the version and ``kind``.

        The output is partitioned by the integer expression ``part``, if given.
        """
        folder = f"{self.path}/{version:010d}-{kind}"
        rows = rows.to(self.schema)
        writer = rows.write
        if part is not None:
            writer = (
                rows.withColumn(_PARTITION_COLUMN, part)
                .hint("rebalance", _PARTITION_COLUMN)
                .write.partitionBy(_PARTITION_COLUMN)
            )
        writer.mode("overwrite").parquet(folder)
        workspace.mark_finished(self.spark, folder)

    def read(
        self, folders: Sequence[str] | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the given version folders, or all committed versions by default.

        If ``parts`` is given, partitioned versions are pruned to those partitions.
        """
        folders = list(self.versions().values()) if folders is None else folders
        if parts is not None:
            folders = [
                path for folder in folders for path in self._part_folders(folder, parts)
            ]
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _part_folders(self, folder: str, parts: Collection[int]) -> list[str]:
        existing = workspace.children(self.spark, folder, f"{_PARTITION_COLUMN}=*")
        requested = {f"{_PARTITION_COLUMN}={part}" for part in parts}
        return (
            [f"{folder}/{name}" for name in existing if name in requested]
            if existing
            else [folder]
        )


class KeyedTable:
    """A versioned merge-on-read table with one row per key, supporting upserts and deletes.

    A merge stores only the changed rows as a delta, so small updates to a large table are cheap and
    the base snapshot is never rewritten. If ``part``, a bounded-cardinality expression over the
    keys, is given, snapshots and compacted deltas are partitioned by it and lookups read only the
    partitions they need. Keys must not be null. Older versions are retained for active readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        part: Column | None = None,
    ):
        schema = _as_schema(schema)
        self.columns = schema.names
        self.keys = list(keys)
        self._part = part
        log_schema = (
            StructType([*schema]).add("_version", "long").add("_deleted", "boolean")
        )
        self._log = AppendTable(spark, path, log_schema)

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return max(self._log.versions(), default=-1) + 1

    def create(self, rows: DataFrame) -> None:
        """Commit ``rows`` as version 0, unless the table already exists."""
        if self.next_version() == 0:
            self.replace(0, rows)

    def replace(self, version: int, rows: DataFrame) -> None:
        """Commit ``rows`` as a full snapshot that replaces the table's contents."""
        self._log.append(
            version, self._logged(rows, version, deleted=False), "whole", self._part
        )

    def merge(
        self, version: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Commit the rows to upsert and the keys to delete. A key must not appear in both."""
        changes_df = self._logged(upserts, version, deleted=False)
        if deletes is not None:
            tombstones_df = self._logged(
                deletes.select(*self.keys), version, deleted=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._log.append(version, changes_df, "changes")
        compaction_span = 1
        while (version + 1) % (compaction_span * CHANGES_PER_FOLD) == 0:
            compaction_span *= CHANGES_PER_FOLD
        if compaction_span > 1:
            self._fold(version + 1 - compaction_span, version)

    def _fold(self, first_version: int, last_version: int) -> None:
        """Compact the deltas in an inclusive version range into one, so reads open fewer files."""
        _, delta_folders = self._folders(last_version + 1)
        if not delta_folders[-1].endswith("-changes"):
            return
        folders = [
            folder
            for folder in delta_folders
            if _parse_version(folder) >= first_version
        ]
        latest_df = first_per_group(
            self._log.read(folders), self.keys, [desc("_version")]
        )
        self._log.append(last_version, latest_df, f"since{first_version}", self._part)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table as it was just prior to version ``before``."""
        snapshot_folders, delta_folders = self._folders(before)
        snapshot_df = self._log.read(snapshot_folders).select(*self.columns)
        if not delta_folders:
            return snapshot_df
        changes_df = self._log.read(delta_folders)
        if not snapshot_folders:
            return self._latest(changes_df)
        unchanged_df = lookup_join(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.select(*self.columns).union(self._latest(changes_df))

    def lookup(self, requested_keys: Measured, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match ``requested_keys`` on their shared key columns.

        A small key set is broadcast to avoid shuffling the table.
        """
        snapshot_folders, delta_folders = self._folders(before)
        join_keys = [key for key in self.keys if key in requested_keys.frame.columns]
        key_values = requested_keys.narrowed(requested_keys.frame.select(*join_keys))
        partitions = (
            None
            if self._part is None
            else collect_partition_values(requested_keys.frame, self._part)
        )
        matched_df = self._log.read(snapshot_folders + delta_folders, partitions).join(
            key_values.hinted, join_keys, "left_semi"
        )
        return (
            self._latest(matched_df)
            if delta_folders
            else matched_df.select(*self.columns)
        )

    def _folders(self, before: int | None) -> tuple[list[str], list[str]]:
        """Return the folders of the latest snapshot, if any, and of the deltas that follow it."""
        snapshot_folders, delta_folders = [], []
        for folder in self._log.versions(before).values():
            if folder.endswith("-whole"):
                snapshot_folders, delta_folders = [folder], []
            elif compaction_match := re.search(r"-since(\d+)$", folder):
                delta_folders = [
                    *(
                        path
                        for path in delta_folders
                        if _parse_version(path) < int(compaction_match[1])
                    ),
                    folder,
                ]
            else:
                delta_folders.append(folder)
        return snapshot_folders, delta_folders

    def _latest(self, log_df: DataFrame) -> DataFrame:
        latest_df = first_per_group(log_df, self.keys, [desc("_version")])
        return latest_df.where("NOT _deleted").select(*self.columns)

    @staticmethod
    def _logged(rows: DataFrame, version: int, deleted: bool) -> DataFrame:
        return rows.selectExpr("*", f"{version}L AS _version", f"{deleted} AS _deleted")


class DerivedTable:
    """An incrementally maintained table of rows derived from input keys.

    Processed keys are tracked, so a refresh computes rows only for new keys and deletes the rows of
    removed keys. ``keys`` and ``values`` are DDL strings such as ``"lat double, lon double"``;
    together they identify a row. Keys are committed last, so an interrupted refresh can be retried.
    """

    def __init__(self, spark: SparkSession, path: str, keys: str, values: str):
        self.keys = _as_schema(keys).names
        self.columns = _as_schema(f"{keys}, {values}").names
        self._rows = KeyedTable(
            spark, f"{path}/rows", f"{keys}, {values}", self.columns
        )
        self._done = KeyedTable(spark, f"{path}/keys", keys, self.keys)

    def read(self) -> DataFrame:
        """Read the rows as of the last completed refresh."""
        return self._rows.read(before=self._done.next_version())

    def create(self, keys: DataFrame, derive: Callable[[DataFrame], DataFrame]) -> None:
        """Store ``derive(keys)``, unless the table already exists. ``keys`` must be distinct."""
        if self._done.next_version() == 0:
            keys = workspace.stage(keys)
            self._rows.replace(0, derive(keys))
            self._done.replace(0, keys)

    def refresh(
        self, keys: DataFrame, derive: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Sync with the current distinct ``keys`` and return the 'added' and 'removed' rows."""
        version = self._done.next_version()
        changed_keys = checkpoint_with_stats(
            keys.selectExpr(*self.keys, "1 AS balance")
            .union(self._done.read().selectExpr(*self.keys, "-1 AS balance"))
            .groupBy(*self.keys)
            .agg(F.sum("balance").alias("balance"))
            .where("balance != 0")
        )
        added_keys_df = changed_keys.frame.where("balance > 0").drop("balance")
        removed_keys_df = changed_keys.frame.where("balance < 0").drop("balance")
        added_df = derive(added_keys_df).selectExpr(*self.columns, "'added' AS change")
        removed_df = self._rows.lookup(
            changed_keys.narrowed(removed_keys_df), before=version
        )
        changes_df = workspace.checkpoint(
            added_df.union(removed_df.selectExpr("*", "'removed' AS change"))
        )
        if changed_keys.rows:
            is_added = col("change") == "added"
            self._rows.merge(
                version, changes_df.where(is_added), changes_df.where(~is_added)
            )
            self._done.merge(version, added_keys_df, removed_keys_df)
        return changes_df
