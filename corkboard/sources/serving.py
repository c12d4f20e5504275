"""The serving table, with one cleaned row per pin, and the table of rejected rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.schemas import (
    CLEAN_PIN_SCHEMA,
    JSON_FIELD_NAMES,
    RAW_PIN_SCHEMA,
    Schema,
    conform_to_schema,
    to_ddl,
)
from corkboard.scratch import materialize, short_lived_scratch
from corkboard.sources.keyed import KeyedTable, ReplaceableDailyTable, Table

# Lineage columns also act as the row version: the highest version of each pin is served. This lets
# all jobs write to the same table and makes late or duplicate writes safe.
LINEAGE_SCHEMA: Schema = {
    "source_ts": "timestamp_ntz",
    "source_key": "string",
    "source_partition": "int",
    "source_position": "bigint",
}
SERVED_PIN_SCHEMA = CLEAN_PIN_SCHEMA | LINEAGE_SCHEMA
REJECTED_PIN_SCHEMA = (
    LINEAGE_SCHEMA
    | {"reason": "string"}
    | RAW_PIN_SCHEMA
    | {"corrupt_record": "string"}
)

_CASSANDRA_SCHEME = "cassandra://"


def with_lineage(df: DataFrame, **columns: str) -> DataFrame:
    """Add lineage columns from the source columns in ``columns``. Unmapped ones are set to null."""
    return df.withColumns(
        {
            name: (
                F.col(columns[name]) if name in columns else F.lit(None).cast(sql_type)
            )
            for name, sql_type in LINEAGE_SCHEMA.items()
        }
    )


def resolve_column_mapping(
    target_schema: Schema, aliases: Mapping[str, str]
) -> dict[str, str]:
    """Map pin fields to target columns, including lineage columns if the target has all of them.

    A field whose name is not in ``target_schema`` must be present under its name in ``aliases``.
    """
    mapping = {
        name: name if name in target_schema else aliases.get(name)
        for name in CLEAN_PIN_SCHEMA
    }
    if missing_fields := [
        name for name, column in mapping.items() if column not in target_schema
    ]:
        raise ValueError(f"The table has no column for {', '.join(missing_fields)}")
    if len(set(mapping.values())) < len(mapping):
        raise ValueError("Two pin fields are mapped to one column")
    return mapping | {
        name: name
        for name in LINEAGE_SCHEMA
        if LINEAGE_SCHEMA.keys() <= target_schema.keys()
    }


def conform_to_target_schema(
    df: DataFrame, target_schema: Schema, aliases: Mapping[str, str]
) -> DataFrame:
    """Rename and cast pin columns to match the target schema. Failed casts produce null."""
    column_pairs = resolve_column_mapping(target_schema, aliases).items()
    return df.select(
        *(
            F.col(source).try_cast(target_schema[target]).alias(target)
            for source, target in column_pairs
        )
    )


@dataclass(frozen=True)
class FixedSchemaTable:
    """A file-based serving table that preserves its original schema."""

    table: KeyedTable
    other_names: Mapping[str, str]

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert whole rows. Target columns not mapped to a pin field are set to null."""
        mapped_df = conform_to_target_schema(df, self.table.schema, self.other_names)
        null_columns = (
            F.lit(None).alias(name)
            for name in self.table.schema.keys() - set(mapped_df.columns)
        )
        return self.table.upsert(mapped_df.select("*", *null_columns))


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra serving table, accessed through a Spark Cassandra Connector catalog.

    An existing table may have a ``uuid`` key, narrower numeric types and no lineage columns.
    Missing pin columns are resolved through the aliases in ``other_names``, which default to the
    JSON field names (e.g. ``index``). Concurrent writers are not supported.
    """

    spark: SparkSession
    catalog: str
    keyspace: str
    table: str
    provider: str = "cassandra"
    other_names: Mapping[str, str] = field(default_factory=JSON_FIELD_NAMES.copy)

    @property
    def name(self) -> str:
        """The fully qualified Spark SQL table name."""
        return f"`{self.catalog}`.`{self.keyspace}`.`{self.table}`"

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self.name)

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table in its keyspace if it does not exist, then upsert ``df`` if given."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(SERVED_PIN_SCHEMA)}) "
            f"USING {self.provider} PARTITIONED BY (unique_id)"
        )
        if df is not None:
            with short_lived_scratch():
                incoming = materialize(conform_to_schema(df, SERVED_PIN_SCHEMA))
                self._write(
                    conform_to_target_schema(
                        self._newer(incoming), self.stored_schema(), self.other_names
                    )
                )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert whole rows, at most one per pin, unless the same or a newer version is stored.

        Cassandra resolves write timestamp ties per cell, which could mix two rows, so lineage is
        compared here and only newer rows are written. Without lineage columns, the last write wins.
        """
        self.create(df)
        return df

    def read(self) -> DataFrame:
        """Read the table lazily. The result reflects its contents at evaluation time."""
        mapping = resolve_column_mapping(self.stored_schema(), self.other_names)
        columns = (
            F.col(mapping[name]) if name in mapping else F.lit(None)
            for name in SERVED_PIN_SCHEMA
        )
        return conform_to_schema(
            self._scan().select(*columns).toDF(*SERVED_PIN_SCHEMA), SERVED_PIN_SCHEMA
        )

    def stored_schema(self) -> Schema:
        """Return the schema of the underlying table."""
        return dict(self._scan().dtypes)

    def _newer(self, df: DataFrame) -> DataFrame:
        """Drop rows no newer than the stored version. The connector runs inner joins as key lookups."""
        version = F.struct(*LINEAGE_SCHEMA)
        stored_versions = self.read().select("unique_id", version.alias("stored"))
        stale_rows = df.join(stored_versions, "unique_id").filter(
            version <= F.col("stored")
        )
        return df.join(materialize(stale_rows.select("unique_id")), "unique_id", "anti")

    def _scan(self) -> DataFrame:
        return self.spark.table(self.name)

    def _write(self, df: DataFrame) -> None:
        df.writeTo(self.name).append()


ServingTable = KeyedTable | FixedSchemaTable | CassandraTable


def get_serving_table(
    spark: SparkSession, location: str
) -> KeyedTable | CassandraTable:
    """Return the serving table at a Parquet path or ``cassandra://CATALOG/KEYSPACE/TABLE``."""
    if not location.startswith(_CASSANDRA_SCHEME):
        return serving_folder(spark, location)
    parts = location.removeprefix(_CASSANDRA_SCHEME).split("/")
    if len(parts) != 3 or not all(part.isidentifier() for part in parts):
        raise ValueError(
            f"Expected cassandra://CATALOG/KEYSPACE/TABLE, got {location!r}"
        )
    return CassandraTable(spark, *parts)


def serving_folder(spark: SparkSession, path: str) -> KeyedTable:
    """Return the Parquet-backed serving table at ``path``."""
    return KeyedTable(
        spark,
        path,
        SERVED_PIN_SCHEMA,
        ["unique_id"],
        [F.desc(name) for name in LINEAGE_SCHEMA],
    )


def existing_folder(
    spark: SparkSession, path: str, key: str = "unique_id"
) -> KeyedTable:
    """Return the existing pin table at ``path``, using its stored schema."""
    stored_schema = Table(spark, path, {}).stored_schema()
    if key not in stored_schema:
        raise ValueError(f"The table at {path} has no column {key}")
    precedence = [
        F.desc(name)
        for name in LINEAGE_SCHEMA
        if LINEAGE_SCHEMA.keys() <= stored_schema.keys()
    ]
    return KeyedTable(spark, path, stored_schema, [key], precedence)


def get_existing_table(
    spark: SparkSession, location: str, aliases: Mapping[str, str]
) -> FixedSchemaTable | CassandraTable:
    """Return a serving table with a user-defined schema. It must exist and cover every pin field."""
    target = get_serving_table(spark, location)
    if not target.exists():
        raise FileNotFoundError(f"There is no serving table at {location}")
    mapping = resolve_column_mapping(target.stored_schema(), aliases)
    if isinstance(target, CassandraTable):
        return replace(target, other_names=aliases)
    return FixedSchemaTable(
        existing_folder(spark, location, mapping["unique_id"]), aliases
    )


def rejects_table(spark: SparkSession, path: str) -> ReplaceableDailyTable:
    """Return the table of raw rows with no valid key, including lineage and rejection reason."""
    key = list(LINEAGE_SCHEMA)
    return ReplaceableDailyTable(
        spark, path, REJECTED_PIN_SCHEMA, key, "source_ts", "source_date"
    )
