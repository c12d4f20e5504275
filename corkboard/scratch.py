"""Materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from corkboard.files import TemporaryFolder
from corkboard.session import default_settings, is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Pins are mostly long, high-cardinality strings, so cache compression only adds overhead.
_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

# Clean up shuffle files once a result is written instead of waiting for garbage collection.
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "scratch_cleanup", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty, application-scoped folder accessible to all executors and return its path.

    The folder is created under ``spark.checkpoint.dir``, which may be left unset only in local
    mode.
    """
    return _create_temp_folder(spark, purpose).path


def create_persistent_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder that is exempt from :func:`short_lived_scratch` cleanup."""
    return Context().run(scratch_folder, spark, purpose)


@contextmanager
def short_lived_scratch() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete scratch folders created inside the block on exit so they do not accumulate.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield partial(outer_context.run, materialize)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to a scratch folder and read it back.

    Besides truncating the lineage, this enables downstream column pruning and gives the planner
    accurate size statistics for choosing broadcast joins.
    """
    spark = rows.sparkSession
    folder = _create_temp_folder(spark, "step")
    with default_settings(spark, _STEP_SETTINGS):
        rows.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that will not be read again."""
    for rows in dfs:
        if folder := _materialized_folders.pop(rows, None):
            folder.discard()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and return the result along with its named aggregates."""
    # An Observation would avoid this scan, but in Spark 4.1 it leaves the session unserializable,
    # which breaks any MLlib model applied afterwards.
    materialized_df = materialize(rows)
    return materialized_df, dict(
        zip(aggregates, materialized_df.agg(*aggregates.values()).first(), strict=True)
    )


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer input files than the default parallelism.

    Intended for file-backed DataFrames that feed expensive per-row processing.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key) if len(df.inputFiles()) < parallelism else df
    )


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed.

    ``eager`` populates the cache up front, so joins have size statistics and concurrent actions
    share the cached data.
    """
    with default_settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def _create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = TemporaryFolder(spark, base_dir, f"corkboard-{purpose}")
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.discard)
    return folder
