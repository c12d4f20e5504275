"""Readers for the landing bucket, which stores one JSON document per object."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.files import qualify_path, join_path, list_files
from corkboard.functions.keys import OBJECT_SUFFIX
from corkboard.functions.times import from_utc_ntz, to_utc_ntz
from corkboard.schemas import OBJECT_SCHEMA
from corkboard.sources.keyed import KeyedTable
from corkboard.sources.parquet import read_table

_PIN_FILE_GLOB = f"*{OBJECT_SUFFIX}"

# Spark treats files whose names start with one of these characters as hidden metadata files.
_HIDDEN_FILE_PREFIXES = "_."
_LINKS_PER_SCAN = 1_000


def read_bucket(
    spark: SparkSession, path: str, layout: str = "table", since: str | None = None
) -> DataFrame:
    """Read the bucket's objects as ``object_key``, ``modified_ts`` and ``body``.

    ``layout`` is ``files`` for a folder with one document per ``*.json`` file, ``table`` for
    Parquet with one object per row, or ``keyed`` for a :func:`keyed_bucket`. Objects modified
    before the UTC timestamp ``since`` are filtered out; such files are skipped without being opened.
    """
    since_ts = F.lit(since).cast("timestamp_ntz")
    match layout:
        case "table":
            objects_df = read_table(spark, path, OBJECT_SCHEMA)
        case "keyed":
            objects_df = keyed_bucket(spark, path).read()
        case "files":
            files_df = _read_all_pin_files(spark, path)
            is_recent = F.col("modificationTime") >= from_utc_ntz(since_ts)
            return _files_to_objects(files_df.filter(is_recent) if since else files_df)
        case _:
            raise ValueError(
                f"A bucket's layout is table, files or keyed, not {layout!r}"
            )
    return objects_df.filter(F.col("modified_ts") >= since_ts) if since else objects_df


def keyed_bucket(spark: SparkSession, path: str) -> KeyedTable:
    """Return a table-backed bucket that upserts objects by ``object_key``."""
    return KeyedTable(spark, path, OBJECT_SCHEMA, ["object_key"])


def read_inferred(spark: SparkSession, bucket: str) -> DataFrame:
    """Read a folder of JSON documents with schema inference, for exploring unfamiliar data.

    Inference requires an extra pass over every file, so the jobs use the fixed schema.
    """
    return spark.read.options(multiLine=True, pathGlobFilter=_PIN_FILE_GLOB).json(
        bucket
    )


def _read_all_pin_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.json`` file, including empty and hidden files that Spark normally skips."""
    listing_df = list_files(spark, folder).filter(F.col("name").endswith(OBJECT_SUFFIX))
    empty_files_df = listing_df.filter("length = 0").select(
        "name", "modificationTime", F.lit(b"")
    )
    hidden_df = listing_df.filter(
        (F.col("length") > 0) & F.col("name").rlike(f"^[{_HIDDEN_FILE_PREFIXES}]")
    )
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"[!{_HIDDEN_FILE_PREFIXES}]{_PIN_FILE_GLOB}"
    )
    visible_df = _with_file_name(reader.load(folder), _path_basename())
    return reduce(
        DataFrame.union,
        [visible_df, empty_files_df, *_read_hidden_files(hidden_df, folder)],
    )


def _read_hidden_files(files_df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Read hidden files in batches, using a Hadoop ViewFS mount table to give them visible names.

    The links exist only in the reader options, and executors read the file contents as usual.
    """
    spark = files_df.sparkSession
    base_uri = quote(qualify_path(spark, folder), safe="/:@")
    name_rows = files_df.select("name").toLocalIterator()
    while batch := [row.name for row in islice(name_rows, _LINKS_PER_SCAN)]:
        mount_table = f"m{uuid5(NAMESPACE_URL, join_path(base_uri, *batch)).hex}"
        link_prefix = f"fs.viewfs.mounttable.{mount_table}.link./"
        links = {
            link_prefix + name.encode().hex(): join_path(base_uri, quote(name))
            for name in batch
        }
        reader = spark.read.format("binaryFile").options(**links)
        batch_df = reader.load(
            [f"viewfs://{mount_table}/{name.encode().hex()}" for name in batch]
        )
        yield _with_file_name(batch_df, F.unhex(_path_basename()).cast("string"))


def _path_basename() -> Column:
    return F.substring_index("path", "/", -1)


def _with_file_name(files_df: DataFrame, name: Column) -> DataFrame:
    return files_df.select(name.alias("name"), "modificationTime", "content")


def _files_to_objects(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.col("name").alias("object_key"),
        to_utc_ntz(F.col("modificationTime")).alias("modified_ts"),
        F.col("content").cast("string").alias("body"),
    )
