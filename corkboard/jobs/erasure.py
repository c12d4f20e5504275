"""Apply takedowns by erasing pins from every store they could be reloaded from."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corkboard.functions.keys import fingerprint, extract_uuid_keys, repair_uuid_key
from corkboard.jobs.maintenance import open_table
from corkboard.operators.barrier import with_columns_once
from corkboard.operators.decoding import decode
from corkboard.operators.narrowing import broadcast_if_small
from corkboard.scratch import materialize_with_metrics, short_lived_scratch
from corkboard.sources.keyed import STATUS_LEFT_TO_OWNER, Table

_log = logging.getLogger(__name__)

_REPORT_SCHEMA = "store_name string, n_erased bigint, folders_to_remove array<string>"


def erase_pins(
    spark: SparkSession,
    takedowns: str,
    table: str,
    bucket: str,
    records: str,
    rejects: str | None = None,
) -> DataFrame:
    """Erase listed pins from the serving table, a keyed bucket, the archive and the rejects.

    ``takedowns`` is a Parquet dataset of any size with a ``unique_id`` column. A row is deleted if
    its ID contains a listed ID, ignoring case; corrupt documents are matched on their raw text.
    Pass ``rejects`` too, or a redrive could restore an erased pin. All stores must be folder-backed
    tables with no concurrent writers. The serving table is processed last, so after an interrupted
    run, pins erased from it cannot be reloaded from upstream stores.

    The report gives the number of rows deleted from each store in this run. Older versions are
    removed immediately if this application wrote them. Others are listed in ``folders_to_remove``:
    no job reads them, but they may contain erased rows until the owner removes them.
    """
    stores = {
        "archive": (open_table(spark, records, "records"), _with_id_mentions),
        "landing": (open_table(spark, bucket, "bucket"), _with_body_mentions),
    }
    if rejects:
        stores["rejects"] = (
            open_table(spark, rejects, "rejects"),
            _with_document_mentions,
        )
    stores["serving"] = open_table(spark, table, "existing"), _with_id_mentions

    report_rows = []
    with short_lived_scratch():
        takedown_keys_df = _get_takedown_keys(spark.read.parquet(takedowns))
        for name, (store, with_mentions) in stores.items():
            n_erased = _erase_matching_rows(store, with_mentions, takedown_keys_df)
            folders_to_remove = [
                path
                for path, status in store.expire().items()
                if status == STATUS_LEFT_TO_OWNER
            ]
            for folder in folders_to_remove:
                _log.warning("The erasure is not complete until you remove %s", folder)
            report_rows.append((name, n_erased, folders_to_remove))
    return spark.createDataFrame(report_rows, _REPORT_SCHEMA)


def _get_takedown_keys(takedowns: DataFrame) -> DataFrame:
    """Return the distinct takedown keys, raising on invalid UUIDs rather than skipping them."""
    keys_df, metrics = materialize_with_metrics(
        takedowns.select(repair_uuid_key(F.col("unique_id")).alias("key")).distinct(),
        n_entries=F.count("*"),
        n_keys=F.count("key"),
    )
    if metrics["n_keys"] < metrics["n_entries"]:
        raise ValueError("The takedown list has entries that are no UUIDs")
    return broadcast_if_small(keys_df, metrics["n_keys"])


def _erase_matching_rows(
    store: Table,
    with_mentions: Callable[[DataFrame], DataFrame],
    takedown_keys_df: DataFrame,
) -> int:
    """Rewrite the store without rows that reference a takedown key and return the number deleted.

    Rows are pre-aggregated by ``mentions`` before the join, so a pin with many rows does not cause
    skew. A store with uncompacted changes is rewritten even if nothing matches, since a superseded
    row version may contain a listed pin.
    """
    df = with_mentions(store.read())
    digest = fingerprint("mentions")
    counts_df = df.groupBy("mentions").count()
    exploded_df = counts_df.withColumn("key", F.explode(F.split("mentions", ",")))
    matches_df, metrics = materialize_with_metrics(
        exploded_df.join(takedown_keys_df, "key", "semi")
        .select(digest.alias("hit"), "count")
        .distinct(),
        n_hits=F.count("*"),
        n_rows=F.sum("count"),
    )
    if metrics["n_hits"] or not store.is_compact():
        matched_digests_df = broadcast_if_small(
            matches_df.select("hit"), metrics["n_hits"]
        )
        store.replace(
            df.join(matched_digests_df, digest == matched_digests_df["hit"], "anti")
        )
    return metrics["n_rows"] or 0


def _with_id_mentions(pins: DataFrame) -> DataFrame:
    return with_columns_once(pins, mentions=extract_uuid_keys(F.col("unique_id")))


def _with_document_mentions(pins: DataFrame) -> DataFrame:
    return with_columns_once(
        pins, mentions=extract_uuid_keys(F.coalesce("corrupt_record", "unique_id"))
    )


def _with_body_mentions(objects: DataFrame) -> DataFrame:
    return _with_document_mentions(decode(objects, F.col("body"), ["unique_id"]))
