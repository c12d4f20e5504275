"""Batch and streaming readers for Parquet sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from corkboard.schemas import Schema, to_ddl

# Config key for the maximum number of input bytes per micro-batch.
BATCH_BYTES_SETTING = "spark.corkboard.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES_PER_CORE = 512 * 2**20

# Write a ``_SUCCESS`` marker on commit, even if the cluster disables it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# By default Spark skips files a week older than the newest seen, but late files must be processed.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet file, or recursively from a directory."""
    return (
        spark.read.schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def stream_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Stream the same rows as :func:`read_table`, starting from the oldest file."""
    return (
        create_file_stream_reader(spark, schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def create_file_stream_reader(spark: SparkSession, schema: Schema) -> DataStreamReader:
    """Create a reader that processes each file once, regardless of age, in bounded micro-batches."""
    default_max_bytes = (
        DEFAULT_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return spark.readStream.schema(to_ddl(schema)).options(
        maxBytesPerTrigger=spark.conf.get(BATCH_BYTES_SETTING, str(default_max_bytes)),
        maxFileAge=_MAX_FILE_AGE,
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = (
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
    )
    return spark.range(1).filter("false").selectExpr(*columns)
