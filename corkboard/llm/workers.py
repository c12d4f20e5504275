"""Helpers for running this package's Python code on Spark executors."""

import io
import zipfile
from collections.abc import Callable
from pathlib import Path
from typing import Any
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from corkboard.files import join_path, write_file
from corkboard.scratch import create_persistent_scratch_folder

# The JVM and Python hold several copies of each batch, so Spark's 64 MB default can use gigabytes.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 2**20

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size if none is configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        archive_path = join_path(
            create_persistent_scratch_folder(spark, "code"), "corkboard-workers.zip"
        )
        write_file(spark, archive_path, _zip_library())
        spark.sparkContext.addPyFile(archive_path)
        _prepared_contexts.add(spark.sparkContext)


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as a vectorized UDF that receives Arrow arrays."""
    prepare_workers(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    # Marked nondeterministic only to stop the optimizer re-evaluating it in downstream filters.
    return F.arrow_udf(apply, return_type).asNondeterministic()(*columns)


def apply_row_udf(
    func: Callable[..., Any], return_type: str, *columns: Column
) -> Column:
    """Like :func:`apply_batch_udf`, but convert and pass values to ``func`` one row at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        rows = zip(*arrays, strict=True)
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in rows], arrow_type
        )

    return apply_batch_udf(apply, return_type, *columns)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    if zipfile.is_zipfile(package_dir.parent):
        return package_dir.parent.read_bytes()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
