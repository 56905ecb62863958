"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old data before the new data exists. Instead, each write
goes to a new version directory and is committed by a marker file with its row count and metadata:

    gold/stock_features/00000001-full-5f0c.../_COMMITTED-304887+origin=7be0...+window=14
    gold/stock_features/00000002-changes-91ab.../_COMMITTED-7992+origin=7be0...+window=14

Tables are merge-on-read: the latest full snapshot plus subsequent deltas, so a merge writes only
changed rows. Each table supports one writer at a time. Old versions are not deleted because readers
may still be using them; `obsolete` lists the directories eligible for cleanup.
"""

import posixpath
from collections.abc import Iterator
from itertools import groupby, takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from oddtape.errors import EmptyTableError, MissingTableError
from oddtape.execution.files import Folder
from oddtape.execution.probing import without_keys
from oddtape.execution.scratch import scratch_path
from oddtape.execution.sizing import CheckpointResult, broadcast_if_small
from oddtape.functions.dates import to_year_month
from oddtape.sources.catalog import query_tables
from oddtape.sources.store import EMPTY_METADATA, TableMetadata
from oddtape.tables import Table

_COMMIT_MARKER_PREFIX = "_COMMITTED-"

# A version is a full snapshot, one merge's delta, or a compaction of all deltas since the snapshot.
_FULL = "full"
_CHANGES = "changes"
_COMBINED = "combined"

# Metadata key for the ID that stays constant from one `replace` to the next.
_ORIGIN = "origin"
_MONTH_EXPR = f"{to_year_month('date')} AS month"

# The fraction of changed rows at which compaction rewrites the whole table.
_REWRITE_THRESHOLD = 0.25

# Price data is about 25% smaller than with Spark's default codec, at about the same speed.
_COMPRESSION = "zstd"


class _TableVersion(NamedTuple):
    number: int
    kind: str
    folder: str
    row_count: int
    notes: TableMetadata


class Warehouse:
    """A store of versioned Parquet tables under one root directory.

    To keep reads cheap, deltas are compacted once there are `max_changes` of them: into a single
    delta, or into a new full snapshot if they are large.
    """

    def __init__(self, spark: SparkSession, root: str, max_changes: int = 8) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.max_changes = max_changes

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage, kept until the application ends."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def location(self, table: Table) -> str:
        return self.root.path(_folder(table))

    def exists(self, table: Table) -> bool:
        return bool(self._live_versions(_folder(table)))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current state. Later writes do not affect the returned DataFrame."""
        if table.is_log:
            if not self.root.glob(_folder(table)):
                raise self._missing(table)
            return self.spark.read.schema(table.schema).parquet(self.location(table))
        return self._current_rows(table).selectExpr(*table.columns)

    def read_by_month(self, table: Table) -> DataFrame:
        """Like `read`, but add a `month` column that filters can use for partition pruning."""
        return self._current_rows(table, with_month=True).selectExpr(
            *table.columns, "month"
        )

    def query(self, sql: str) -> DataFrame:
        """Run a read-only SQL query against the current tables, referenced as `layer.name`."""
        return query_tables(self, sql)

    def notes(self, table: Table) -> TableMetadata:
        return self._required_versions(table)[-1].notes

    def stored_rows(self, table: Table) -> int:
        """Return the number of rows a read scans, including rows superseded by merges."""
        return _sum_row_counts(self._required_versions(table))

    def stamp(self, table: Table) -> str:
        """Return a token identifying the table's current version, for use with `changes_since`."""
        latest = self._required_versions(table)[-1]
        return f"{latest.notes.get(_ORIGIN)}.{latest.number}"

    def changes_since(
        self, table: Table, version_token: str | None
    ) -> DataFrame | None:
        """Return the current state of the rows upserted since `version_token`.

        Return None if the history is unavailable because the table was replaced or old versions
        were deleted.
        """
        latest = self._required_versions(table)[-1]
        origin, _, version_number = (version_token or "").partition(".")
        if origin != latest.notes.get(_ORIGIN):
            return None
        since_version = int(version_number)
        newer_versions = list(
            takewhile(
                lambda v: v.number > since_version, self._committed(_folder(table))
            )
        )
        if len(newer_versions) != latest.number - since_version:
            return None
        deltas = [
            version for version in reversed(newer_versions) if version.kind == _CHANGES
        ]
        if not deltas:
            return self.read(table).limit(0)
        return (
            self._newest_rows(table, deltas)
            .filter("NOT _removed")
            .selectExpr(*table.columns)
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        *,
        require_rows: bool = False,
        notes: TableMetadata = EMPTY_METADATA,
        by_month: bool = False,
    ) -> None:
        """Overwrite the table with `rows`. With `require_rows`, empty input is rejected.

        `by_month` partitions the data by month, which benefits tables that will be updated.
        """
        live_versions = self._live_versions(_folder(table))
        version_number = live_versions[-1].number + 1 if live_versions else 1
        metadata = {**notes, _ORIGIN: uuid4().hex}
        version = self._write(
            table, version_number, _FULL, rows.select(table.columns), metadata, by_month
        )
        if require_rows and not version.row_count:
            raise EmptyTableError(
                f"no rows for {table.name}; the stored table is unchanged"
            )
        self._commit(version)

    def create_if_missing(
        self, table: Table, notes: TableMetadata = EMPTY_METADATA
    ) -> None:
        if not self.exists(table):
            folder = _generate_version_path(table, 1, _FULL)
            self._commit(
                _TableVersion(1, _FULL, folder, 0, {**notes, _ORIGIN: uuid4().hex})
            )

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        remove_when: str = "false",
        notes: TableMetadata = EMPTY_METADATA,
    ) -> None:
        """Upsert `rows` on the table's key, which must be unique in the input.

        Keys of rows that match the SQL predicate `remove_when` are deleted instead. `notes` is
        merged into the existing metadata.
        """
        snapshot, *deltas = live_versions = self._required_versions(table)
        version_number = live_versions[-1].number + 1
        metadata = {**live_versions[-1].notes, **notes}
        delta_df = rows.selectExpr(
            *table.columns,
            f"{version_number} AS _version",
            f"({remove_when}) IS TRUE AS _removed",
        )
        deltas.append(self._write(table, version_number, _CHANGES, delta_df, metadata))
        self._commit(deltas[-1])
        if len(deltas) < self.max_changes:
            return
        if _sum_row_counts(deltas) >= _REWRITE_THRESHOLD * snapshot.row_count:
            by_month = "date" in table.key
            self._commit(
                self._write(
                    table,
                    version_number + 1,
                    _FULL,
                    self.read(table),
                    metadata,
                    by_month,
                )
            )
        else:
            compacted_df = self._newest_rows(table, deltas)
            self._commit(
                self._write(
                    table, version_number + 1, _COMBINED, compacted_df, metadata
                )
            )

    def obsolete(self) -> list[str]:
        """List the paths of superseded and abandoned writes, which no new reader will open."""
        paths = []
        version_folders = self.root.glob(f"*/*/*-{{{_FULL},{_CHANGES},{_COMBINED}}}-*")
        for table_folder, folders in groupby(version_folders, posixpath.dirname):
            live_folders = [
                version.folder for version in self._live_versions(table_folder)
            ]
            older_folders = (
                folder
                for folder in folders
                if live_folders and folder < live_folders[-1]
            )
            paths += [
                self.root.path(folder)
                for folder in older_folders
                if folder not in live_folders
            ]
        return paths

    def _current_rows(self, table: Table, with_month: bool = False) -> DataFrame:
        live_versions = self._required_versions(table)
        if len(live_versions) == 1:
            return self._scan_full(table, live_versions[0], with_month)
        return self._newest_rows(table, live_versions, with_month).filter(
            "NOT _removed"
        )

    def _newest_rows(
        self, table: Table, versions: list[_TableVersion], with_month: bool = False
    ) -> DataFrame:
        """Return the latest row per key across `versions`, including `_version` and `_removed`."""
        delta_schema = f"{table.schema}, _version int, _removed boolean"
        deltas = [version for version in versions if version.kind != _FULL]
        changes = CheckpointResult(
            self._scan(delta_schema, deltas), _sum_row_counts(deltas), {}
        )
        delta_df = (
            changes.rows.selectExpr("*", _MONTH_EXPR) if with_month else changes.rows
        )
        if later_deltas := [version for version in deltas if version.row_count][1:]:
            later_keys_df = self._scan(delta_schema, later_deltas).selectExpr(
                *(f"{name} AS later_{name}" for name in table.key),
                "_version AS later_version",
            )
            keys_match = " AND ".join(f"{name} = later_{name}" for name in table.key)
            is_superseded = F.expr(f"{keys_match} AND _version < later_version")
            delta_df = delta_df.join(
                broadcast_if_small(later_keys_df, _sum_row_counts(later_deltas)),
                is_superseded,
                "left_anti",
            )
        if versions[0].kind != _FULL or not versions[0].row_count:
            return delta_df
        snapshot_df = self._scan_full(table, versions[0], with_month)
        if changes.count:
            snapshot_df = without_keys(snapshot_df, changes, table.key)
        return snapshot_df.selectExpr(
            "*", "0 AS _version", "false AS _removed"
        ).unionByName(delta_df)

    def _scan(self, schema: str, versions: list[_TableVersion]) -> DataFrame:
        paths = [self.root.path(version.folder) for version in versions]
        return self.spark.read.schema(schema).parquet(*paths)

    def _scan_full(
        self, table: Table, version: _TableVersion, with_month: bool
    ) -> DataFrame:
        if with_month and next(
            self.root.glob_backwards(f"{version.folder}/month=*"), None
        ):
            return self._scan(f"{table.schema}, month int", [version])
        df = self._scan(table.schema, [version]).selectExpr(*table.columns)
        return df.selectExpr("*", _MONTH_EXPR) if with_month else df

    def _write(
        self,
        table: Table,
        version_number: int,
        kind: str,
        rows: DataFrame,
        notes: TableMetadata,
        by_month: bool = False,
    ) -> _TableVersion:
        """Write an uncommitted version, partitioned by month or sorted to enable data skipping.

        Neither layout requires a shuffle. Each task writes one file per month in its partition.
        """
        folder = _generate_version_path(table, version_number, kind)
        observation = Observation()
        partition_columns = list(table.partition_by) if kind == _FULL else []
        if by_month:
            rows = rows.selectExpr("*", _MONTH_EXPR)
            partition_columns = ["month", *partition_columns]
        elif table.sort_by:
            rows = rows.sortWithinPartitions(*partition_columns, *table.sort_by)
        rows.observe(observation, F.expr("count(1) AS row_count")).write.parquet(
            self.root.path(folder),
            partitionBy=partition_columns,
            compression=_COMPRESSION,
        )
        return _TableVersion(
            version_number, kind, folder, observation.get["row_count"], notes
        )

    def _commit(self, version: _TableVersion) -> None:
        metadata_suffix = "".join(
            f"+{key}={quote(value, '')}" for key, value in sorted(version.notes.items())
        )
        self.root.touch(
            f"{version.folder}/{_COMMIT_MARKER_PREFIX}{version.row_count}{metadata_suffix}"
        )

    def _live_versions(self, table_folder: str) -> list[_TableVersion]:
        """Return the latest committed snapshot, followed by the deltas that still apply to it."""
        live_versions: list[_TableVersion] = []
        for version in self._committed(table_folder):
            live_versions.insert(0, version)
            if version.kind == _COMBINED:
                live_versions.insert(0, next(self._committed(table_folder, _FULL)))
            if version.kind != _CHANGES:
                break
        return live_versions

    def _committed(
        self, table_folder: str, kind_pattern: str = "*"
    ) -> Iterator[_TableVersion]:
        """Yield committed versions, newest first, so readers need not scan the full history."""
        for folder in self.root.glob_backwards(f"{table_folder}/*-{kind_pattern}-*"):
            version_number, kind, _ = posixpath.basename(folder).split("-")
            for marker in self.root.glob(f"{folder}/{_COMMIT_MARKER_PREFIX}*"):
                row_count, *pairs = marker.rpartition(_COMMIT_MARKER_PREFIX)[2].split(
                    "+"
                )
                metadata = dict(map(unquote, pair.split("=")) for pair in pairs)
                yield _TableVersion(
                    int(version_number), kind, folder, int(row_count), metadata
                )

    def _required_versions(self, table: Table) -> list[_TableVersion]:
        live_versions = self._live_versions(_folder(table))
        if not live_versions:
            raise self._missing(table)
        return live_versions

    def _missing(self, table: Table) -> MissingTableError:
        return MissingTableError(
            f"{table.name} has not been written to {self.root.location}"
        )


def _folder(table: Table) -> str:
    return table.name.replace(".", "/")


def _generate_version_path(table: Table, version_number: int, kind: str) -> str:
    return f"{_folder(table)}/{version_number:08d}-{kind}-{uuid4().hex}"


def _sum_row_counts(versions: list[_TableVersion]) -> int:
    return sum(version.row_count for version in versions)
