"""Key and deduplicate pins, by pin key for serving and by object key for the landing zone."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.functions.keys import is_uuid, landing_key
from corkboard.operators.cleaning import clean_for_serving
from corkboard.operators.ranking import latest_per_key
from corkboard.schemas import RECORD_ORDER


def filter_valid_keys(pins: DataFrame) -> DataFrame:
    """Return rows whose ``unique_id`` is a UUID, with the ID lowercased."""
    return pins.filter(is_uuid(F.col("unique_id"))).withColumn(
        "unique_id", F.lower("unique_id")
    )


def filter_invalid_keys(pins: DataFrame) -> DataFrame:
    """Return rows :func:`filter_valid_keys` drops, with a ``reason``: null, empty or malformed."""
    unique_id = F.col("unique_id")
    reason = F.when(unique_id.isNull(), "null").when(unique_id == "", "empty")
    return pins.filter(~is_uuid(unique_id)).withColumn(
        "reason", reason.otherwise("malformed")
    )


def get_latest_clean_pins(
    pins: DataFrame, order_by: Sequence[str] = RECORD_ORDER, is_clean: bool = False
) -> DataFrame:
    """Return the latest record for each pin, cleaned. Nulls are not filled from older records.

    Cleaning runs after deduplication to avoid processing discarded rows. It must not run twice, so
    set ``is_clean`` for rows already processed by :func:`clean_for_serving`.
    """
    latest_pins = latest_per_key(filter_valid_keys(pins), ["unique_id"], order_by)
    return latest_pins if is_clean else clean_for_serving(latest_pins)


def with_landing_keys(pins: DataFrame) -> DataFrame:
    """Add ``object_key`` and ``ingest_date``, dropping rows with a null ``pin_index``."""
    pin_index = F.col("pin_index")
    ingest_ts = F.col("ingest_ts")
    return pins.filter(pin_index.isNotNull()).withColumns(
        {
            "object_key": landing_key(pin_index, ingest_ts),
            "ingest_date": ingest_ts.cast("date"),
        }
    )


def get_latest_writes(pins: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per landing key (index and date), regardless of ``unique_id``."""
    return latest_per_key(with_landing_keys(pins), ["object_key"], order_by)
