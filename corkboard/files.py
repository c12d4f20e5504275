"""File utilities built on the Hadoop FileSystem API, so any supported URL works as a path."""

from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timedelta, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Captures the file name, length and modification time from Hadoop's FileStatus.toString().
_FILE_STATUS_PATTERN = (
    r"(?s)/([^/]*); isDirectory=false; length=(\d+);.*? modification_time=(-?\d+);"
)

# Folders created by :func:`make_owned_folder`, as (application ID, qualified path) pairs.
_owned_folders: set[tuple[str, str]] = set()


def join_path(folder: str, *parts: str) -> str:
    """Join ``folder`` and ``parts`` into a slash-separated path."""
    return "/".join([folder.rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_owned_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder and register it as removable by the current application only."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    make_folder(spark, path)
    _owned_folders.add(_get_ownership_key(spark, path))


def remove_folder_if_owned(spark: SparkSession, path: str) -> bool:
    """Remove a folder if this application created it with :func:`make_owned_folder`.

    Return whether the folder was removed.
    """
    ownership_key = _get_ownership_key(spark, path)
    if ownership_key not in _owned_folders:
        return False
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"Could not remove {path}")
    _owned_folders.discard(ownership_key)
    return True


def get_file_age(spark: SparkSession, path: str) -> timedelta:
    """Return the time since a file was modified, clamped to zero in case of clock skew."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    epoch_seconds = fs.getFileStatus(hadoop_path).getModificationTime() / 1000
    modified_at = datetime.fromtimestamp(epoch_seconds, timezone.utc)
    return max(datetime.now(timezone.utc) - modified_at, timedelta(0))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def iter_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield names matching a glob in descending order, fetching each lazily from the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``name``, ``length`` and ``modificationTime`` of a folder's files, non-recursively.

    Unlike Spark's readers, this skips no files. The listing stays in the JVM.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    to_string_array = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toStringArray
    status_strings = to_string_array(
        _to_object_array(spark, fs.listStatus(hadoop_path))
    )
    status_list = spark._jvm.java.util.Arrays.asList(
        _to_object_array(spark, status_strings)
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    status_df = DataFrame(
        spark._jsparkSession.createDataset(status_list, encoder).toDF(), spark
    )
    name, length, millis = (
        F.regexp_extract("value", _FILE_STATUS_PATTERN, n) for n in (1, 2, 3)
    )
    return status_df.filter(name != "").select(
        name.alias("name"),
        length.try_cast("long").alias("length"),
        F.timestamp_millis(millis.try_cast("long")).alias("modificationTime"),
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_file(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a small file, raising ``ValueError`` if it exceeds ``max_bytes``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} has more than {max_bytes} bytes")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


class TemporaryFolder:
    """A uniquely named folder in ``parent``, deleted on application exit or when discarded."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join_path(parent, f"{prefix}-{uuid4().hex}")
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _get_ownership_key(spark: SparkSession, path: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, qualify_path(spark, path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_object_array(spark: SparkSession, java_array):
    """Copy a typed Java array into an ``Object[]``, since Py4J does not convert it implicitly."""
    object_array = spark.sparkContext._gateway.new_array(
        spark._jvm.java.lang.Object, len(java_array)
    )
    spark._jvm.java.lang.System.arraycopy(
        java_array, 0, object_array, 0, len(java_array)
    )
    return object_array
