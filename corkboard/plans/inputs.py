"""The five input tables in a data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from corkboard import schemas
from corkboard.files import join_path
from corkboard.sources.parquet import read_table


class InputTable(NamedTuple):
    """A table stored in the data directory as ``NAME.parquet``, either a file or a directory."""

    name: str
    schema: schemas.Schema

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return join_path(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return read_table(spark, self.path(data_dir), self.schema)


REQUESTS = InputTable("pin_requests", schemas.REQUEST_SCHEMA)
MESSAGES = InputTable("pin_messages", schemas.MESSAGE_SCHEMA)
OBJECTS = InputTable("landed_objects", schemas.OBJECT_SCHEMA)
RECORDS = InputTable("pin_records", schemas.RECORD_SCHEMA)
SERVED = InputTable("served_pins", schemas.EXPORTED_PIN_SCHEMA)

INPUTS = (REQUESTS, MESSAGES, OBJECTS, RECORDS, SERVED)
