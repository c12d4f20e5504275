"""Date-partitioned, append-only tables for the file log, archives, quarantines and rejects."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from secrets import randbits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.files import exists, join_path, make_folder
from corkboard.functions.documents import ASCII_JSON_OPTIONS
from corkboard.operators.narrowing import filter_by_keys
from corkboard.schemas import Schema, conform_to_schema, to_ddl
from corkboard.scratch import materialize, short_lived_scratch
from corkboard.sources.parquet import (
    SUCCESS_MARKER_OPTIONS,
    create_file_stream_reader,
    create_empty_df,
)

FORMAT_OPTIONS = {
    "parquet": {},
    "json": ASCII_JSON_OPTIONS | {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}

# Hadoop names a job's staging folder after this attempt ID. A unique ID per write prevents
# committing files that a crashed write left staged.
_STAGING_OPTION = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by the ``day`` column, which holds the date of the ``time`` column.

    ``key`` uniquely identifies rows within a partition. With ``regroup``, rows are shuffled into a
    few large files per day, which is unnecessary for bulk data that arrives roughly in time order.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str]
    time: str
    day: str
    file_format: str = "parquet"
    regroup: bool = True

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read rows with their partition column. Given ``days``, no other partitions are listed."""
        schema = self.schema | {self.day: "date"}
        candidate_folders = (
            [self.path] if days is None else map(self._folder, sorted(set(days)))
        )
        folders = [folder for folder in candidate_folders if exists(self.spark, folder)]
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        return (
            reader.format(self.file_format).option("basePath", self.path).load(folders)
        )

    def read_near(self, df: DataFrame, margin: timedelta = timedelta(0)) -> DataFrame:
        """Read stored rows within each day's timestamp range in ``df``, padded by ``margin``.

        ``margin`` must be less than a day. Only the relevant partitions are read, and the range
        filters are pushed down to the scan.
        """
        ts_col = F.col(self.time)
        daily_ranges = (
            df.groupBy(ts_col.cast("date"))
            .agg(F.min(ts_col), F.max(ts_col))
            .dropna()
            .collect()
        )
        padded_ranges = [
            (min_ts - margin, max_ts + margin) for _, min_ts, max_ts in daily_ranges
        ]
        days = [day for day, _, _ in daily_ranges] + [
            ts.date() for bounds in padded_ranges for ts in bounds
        ]
        range_literals = (
            (F.lit(str(ts)).cast("timestamp_ntz") for ts in bounds)
            for bounds in padded_ranges
        )
        return self.read(days).filter(
            _any_of([ts_col.between(*bounds) for bounds in range_literals])
        )

    def stream(self) -> DataFrame:
        """Stream existing and future rows without the partition column, even before any write."""
        make_folder(self.spark, self.path)
        reader = create_file_stream_reader(self.spark, self.schema).options(
            **FORMAT_OPTIONS[self.file_format]
        )
        return (
            reader.option("recursiveFileLookup", True)
            .format(self.file_format)
            .load(self.path)
        )

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates of the rows in ``df``."""
        days_df = df.select(F.col(self.time).cast("date")).dropna().distinct()
        return [day for (day,) in days_df.collect()]

    def missing(self, df: DataFrame) -> DataFrame:
        """Return rows not yet in the table. The keys and timestamps of ``df`` are read repeatedly.

        A duplicate has the same timestamp as its original, so only stored keys in the matching
        time ranges are read.
        """
        if not exists(self.spark, self.path):
            return df
        join_key = F.struct(*self.key)
        existing_df = filter_by_keys(self.read_near(df), df.select(*self.key))
        existing_df = existing_df.select(join_key.alias("_stored"))
        return df.join(existing_df, join_key == F.col("_stored"), "anti")

    def add(self, df: DataFrame) -> None:
        """Idempotently append the :meth:`missing` rows. A retry completes an interrupted write.

        The input is computed once and staged in shared storage, which suits small sets of rejects
        that are expensive to compute. If the keys are cheap to read, call :meth:`missing` and
        :meth:`append` directly.
        """
        with short_lived_scratch():
            self.append(
                self.missing(materialize(df)) if exists(self.spark, self.path) else df
            )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates."""
        output_df = conform_to_schema(df, self.schema).withColumn(
            self.day, F.col(self.time).cast("date")
        )
        if self.regroup:
            # Unlike repartitioning by day, rebalancing splits a skewed partition across tasks.
            output_df = output_df.hint("rebalance", self.day)
        (
            output_df.write.mode("append")
            .partitionBy(self.day)
            .options(**FORMAT_OPTIONS[self.file_format], **SUCCESS_MARKER_OPTIONS)
            .option(_STAGING_OPTION, randbits(31))
            .format(self.file_format)
            .save(self.path)
        )

    def _folder(self, day: date) -> str:
        return join_path(self.path, f"{self.day}={day}")


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, which stays shallow for thousands of days."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
