"""Parquet tables with atomic commits and an optional primary key.

Each write goes to a new numbered partition (a commit) and becomes visible once Spark writes its
``_SUCCESS`` marker. Nothing is overwritten, so a failed write leaves the table unchanged, and a
DataFrame keeps seeing the version it was read from until that version expires. A table supports
one writer at a time, plus one concurrent compaction.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.files import (
    get_file_age,
    exists,
    qualify_path,
    join_path,
    make_owned_folder,
    iter_names_descending,
    read_file,
    remove_folder_if_owned,
    get_folder_size,
    write_file,
)
from corkboard.operators.ranking import first
from corkboard.schemas import Schema, conform_to_schema, to_ddl
from corkboard.session import get_advisory_partition_bytes
from corkboard.sources.daily import DailyTable
from corkboard.sources.parquet import SUCCESS_MARKER_OPTIONS, create_empty_df

# Possible outcomes of expiring a superseded commit folder.
STATUS_RETAINED = "retained"
STATUS_REMOVED = "removed"
STATUS_LEFT_TO_OWNER = "left to owner"

_COMMIT = "commit"
_COMMIT_NAME_PATTERN = re.compile(
    rf"{_COMMIT}=(\d+)(?:\.(\d+))?-([a-z]+)(\d*)(?:-(\d+))?"
)

# An empty bucketed snapshot has no Parquet file to infer the schema from.
_SCHEMA_FILE = "_schema.json"
_MAX_SCHEMA_BYTES = 2**20

# A snapshot commit holds the full table; a changes commit is a delta on top of earlier commits.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class _Commit(NamedTuple):
    """Commit metadata. A compaction reuses its last input's ``number`` with a new ``revision``."""

    number: int
    revision: int
    kind: str
    n_buckets: int
    batch_id: int | None

    @classmethod
    def from_name(cls, name: str) -> "_Commit":
        number, revision, kind, n_buckets, raw_batch_id = (
            _COMMIT_NAME_PATTERN.fullmatch(name).groups()
        )
        batch_id = None if raw_batch_id is None else int(raw_batch_id)
        return cls(int(number), int(revision or 0), kind, int(n_buckets or 0), batch_id)

    @property
    def name(self) -> str:
        revision_suffix = f".{self.revision:04d}" if self.revision else ""
        batch_suffix = "" if self.batch_id is None else f"-{self.batch_id}"
        return f"{_COMMIT}={self.number:010d}{revision_suffix}-{self.kind}{self.n_buckets or ''}{batch_suffix}"


@dataclass(frozen=True)
class Table:
    """A table with a fixed schema that is created on first write and reads as empty until then.

    Streaming writers pass ``batch_id`` with each write and call :meth:`has_batch` to detect a
    micro-batch that Spark replays after a restart.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self._newest() is not None

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or populated from ``df``."""
        if not self.exists():
            self.replace(create_empty_df(self.spark, self.schema) if df is None else df)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._commit(df, _SNAPSHOT, batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append ``df`` atomically and return the committed rows."""
        commit = self._commit(df, _CHANGES if self.exists() else _SNAPSHOT, batch_id)
        return self._scan([commit]).drop(_COMMIT)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._content(self._live())

    def stored_schema(self) -> Schema:
        """Return the schema of the latest commit, which may differ from ``schema``."""
        latest_commit = self._newest()
        if latest_commit is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema_path = join_path(self._folder(latest_commit), _SCHEMA_FILE)
        if exists(self.spark, schema_path):
            return json.loads(read_file(self.spark, schema_path, _MAX_SCHEMA_BYTES))
        return dict(self.spark.read.parquet(self._folder(latest_commit)).dtypes)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the latest commit was written by the given micro-batch."""
        latest_commit = self._newest()
        return latest_commit is not None and latest_commit.batch_id == batch_id

    def compact(self) -> None:
        """Compact the live commits into one snapshot. Concurrent writes apply on top of it."""
        live_commits = self._live()
        if len(live_commits) > 1:
            number = live_commits[0].number
            batch_id = live_commits[0].batch_id
            last_revision = next(
                commit.revision for commit in self._commits() if commit.number == number
            )
            snapshot = _Commit(
                number, last_revision + 1, _SNAPSHOT, self._n_buckets(), batch_id
            )
            compacted_df = self._packed(live_commits)
            make_owned_folder(self.spark, self._folder(snapshot))
            self._write(compacted_df, snapshot)

    def expired_folders(self) -> list[str]:
        """Return the commit folders superseded by a later snapshot."""
        return [folder for folder, _ in self._replaced()]

    def expire(self, retention: timedelta = timedelta(0)) -> dict[str, str]:
        """Expire folders superseded at least ``retention`` ago and return a status per folder.

        Only folders written by this application are deleted. Others are left to the table's
        owner, who can delete them without affecting the table's contents.
        """
        statuses = {}
        for folder, superseded_for in list(self._replaced()):
            if superseded_for < retention:
                statuses[folder] = STATUS_RETAINED
            else:
                statuses[folder] = (
                    STATUS_REMOVED
                    if remove_folder_if_owned(self.spark, folder)
                    else STATUS_LEFT_TO_OWNER
                )
        return statuses

    def is_compact(self) -> bool:
        """Return whether a snapshot supersedes all other commits, including incomplete ones."""
        last_attempt = next(self._commits(), None)
        return (
            last_attempt is not None
            and last_attempt.kind == _SNAPSHOT
            and self._is_finished(last_attempt)
        )

    def _replaced(self) -> Iterator[tuple[str, timedelta]]:
        """Yield each superseded folder with the age of the first completed snapshot after it."""
        superseded_for = None
        for commit in self._commits():
            if superseded_for is not None:
                yield self._folder(commit), superseded_for
            if commit.kind == _SNAPSHOT and self._is_finished(commit):
                superseded_for = get_file_age(self.spark, self._marker(commit))

    def _commit(self, df: DataFrame, kind: str, batch_id: int | None) -> _Commit:
        last_attempt = next(self._commits(), None)
        n_buckets = self._n_buckets() if kind == _SNAPSHOT else 0
        commit = _Commit(
            last_attempt.number + 1 if last_attempt else 1, 0, kind, n_buckets, batch_id
        )
        df = conform_to_schema(df, self.schema)
        make_owned_folder(self.spark, self._folder(commit))
        self._write(df, commit)
        return commit

    def _n_buckets(self) -> int:
        return 0

    def _write(self, df: DataFrame, commit: _Commit) -> None:
        df.write.mode("append").options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(commit)
        )

    def _content(self, live_commits: Sequence[_Commit]) -> DataFrame:
        return self._scan(live_commits).drop(_COMMIT)

    def _packed(self, live_commits: Sequence[_Commit]) -> DataFrame:
        """Coalesce the contents to the advisory partition size, merging files without a shuffle."""
        n_bytes = sum(
            get_folder_size(self.spark, self._folder(commit)) for commit in live_commits
        )
        return self._content(live_commits).coalesce(
            1 + n_bytes // get_advisory_partition_bytes(self.spark)
        )

    def _commits(self) -> Iterator[_Commit]:
        """Iterate over all commits, including incomplete ones, newest first."""
        names = iter_names_descending(self.spark, join_path(self.path, f"{_COMMIT}=*"))
        return map(_Commit.from_name, names)

    def _is_finished(self, commit: _Commit) -> bool:
        return exists(self.spark, self._marker(commit))

    def _marker(self, commit: _Commit) -> str:
        return join_path(self._folder(commit), "_SUCCESS")

    def _newest(self) -> _Commit | None:
        return next(filter(self._is_finished, self._commits()), None)

    def _live(self) -> list[_Commit]:
        """Return completed commits, newest first, back to and including the latest snapshot."""
        live_commits = []
        for commit in filter(self._is_finished, self._commits()):
            live_commits.append(commit)
            if commit.kind == _SNAPSHOT:
                break
        return live_commits

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = self.schema | {_COMMIT: "string"}
        if not commits:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*map(self._folder, commits))

    def _folder(self, commit: _Commit) -> str:
        return join_path(self.path, commit.name)


@dataclass(frozen=True)
class ReplaceableDailyTable(Table):
    """A table whose snapshot is a :class:`DailyTable`, appended to in place until it is replaced.

    Appends create no commit and read only the affected partitions, so no compaction is needed.
    """

    key: Sequence[str]
    time: str
    day: str

    def add(self, df: DataFrame) -> None:
        """Insert rows whose key is not already in the table."""
        if latest_commit := self._newest():
            self._days(latest_commit).add(df)
        else:
            self.replace(df)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append via :meth:`add`. Replays are deduplicated by key, so ``batch_id`` is not stored."""
        self.add(df)
        return conform_to_schema(df, self.schema)

    def stored_schema(self) -> Schema:
        """Return the schema of the data files, or ``schema`` if there are none."""
        if self.exists() and not self.read().inputFiles():
            return self.schema
        return {
            name: sql_type
            for name, sql_type in super().stored_schema().items()
            if name != self.day
        }

    def _write(self, df: DataFrame, commit: _Commit) -> None:
        self._days(commit).append(df)

    def _content(self, live_commits: Sequence[_Commit]) -> DataFrame:
        if not live_commits:
            return create_empty_df(self.spark, self.schema | {self.day: "date"})
        return self._days(live_commits[0]).read()

    def _days(self, commit: _Commit) -> DailyTable:
        folder = self._folder(commit)
        return DailyTable(
            self.spark, folder, self.schema, self.key, self.time, self.day
        )


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``.

    Pin IDs are random, so even a small batch touches every file, and copy-on-write would rewrite
    the whole table every few minutes. Instead, an upsert writes only its own rows, and readers
    keep the first row per key by ``precedence``, breaking ties by the latest commit.

    When ``is_large`` is set, snapshots are bucketed by the first key column, with one bucket per
    shuffle partition. Readers repartition the changes to match, so the snapshot is never shuffled.
    """

    key: Sequence[str]
    precedence: Sequence[Column] = ()
    is_large: bool = True

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert full rows and return them as committed. ``df`` must be unique by key."""
        return self.append(df, batch_id)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current version, optionally filtered to ``keys_df`` on the first key column."""
        return self._content(self._live(), keys_df)

    def _n_buckets(self) -> int:
        return (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            if self.is_large
            else 0
        )

    def _write(self, df: DataFrame, commit: _Commit) -> None:
        if not commit.n_buckets:
            super()._write(df, commit)
            return
        folder = qualify_path(self.spark, self._folder(commit))
        writer = df.repartition(commit.n_buckets, self.key[0]).write.format("parquet")
        writer.options(path=folder, **SUCCESS_MARKER_OPTIONS)
        with self._catalog_name() as table_name:
            writer.bucketBy(commit.n_buckets, self.key[0]).saveAsTable(table_name)
        if not any(iter_names_descending(self.spark, join_path(folder, "part-*"))):
            schema_json = json.dumps(self.schema).encode()
            write_file(self.spark, join_path(folder, _SCHEMA_FILE), schema_json)

    def _content(
        self, live_commits: Sequence[_Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        if not live_commits or (len(live_commits) == 1 and keys_df is None):
            return super()._content(live_commits)
        *change_commits, snapshot = live_commits
        df = (
            self._scan_buckets(snapshot)
            if snapshot.n_buckets
            else self._scan(live_commits)
        )
        if change_commits and snapshot.n_buckets:
            # A union preserves partitioning shared by both sides, provided the left side has
            # unqualified column names.
            changes_df = self._scan(change_commits).repartition(
                snapshot.n_buckets, self.key[0]
            )
            df = df.toDF(*df.columns).union(changes_df)
        if keys_df is not None:
            distinct_keys_df = keys_df.select(self.key[0]).distinct()
            df = df.join(distinct_keys_df.hint("shuffle_hash"), self.key[0], "semi")
        if change_commits:
            df = first(df, self.key, [*self.precedence, F.desc(_COMMIT)])
        return df.select(*self.schema)

    def _packed(self, live_commits: Sequence[_Commit]) -> DataFrame:
        """Return the contents for compaction, rebalanced unless the snapshot will be bucketed.

        Deduplication drops superseded rows, so input file sizes do not predict the output size.
        """
        df = self._content(live_commits)
        return df if self.is_large else df.hint("rebalance")

    def _scan_buckets(self, snapshot: _Commit) -> DataFrame:
        """Read a bucketed snapshot with a commit name that sorts before all change commits."""
        location = re.sub(
            r"[\\'$]", r"\\\g<0>", qualify_path(self.spark, self._folder(snapshot))
        )
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({to_ddl(self.schema)}) USING parquet LOCATION '{location}' "
                f"CLUSTERED BY (`{self.key[0]}`) INTO {snapshot.n_buckets} BUCKETS"
            )
            return self.spark.table(table_name).withColumn(_COMMIT, F.lit(""))

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, since only catalog tables support bucketing.

        The table is external, so dropping it on exit does not delete its files.
        """
        table_name = f"spark_catalog.default.corkboard_{uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
