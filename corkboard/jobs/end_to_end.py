"""End-to-end pipeline from pin requests to the serving table."""

from pyspark.sql import SparkSession

from corkboard.files import join_path
from corkboard.jobs.landing import start_landing
from corkboard.jobs.publish import publish_requests
from corkboard.jobs.refresh import start_scheduled_refresh
from corkboard.streaming.sinks import await_queries


def run_end_to_end(
    spark: SparkSession,
    requests: str,
    log: str,
    landing: str,
    table: str,
    quarantine: str,
    rejects: str,
    checkpoint: str,
) -> None:
    """Validate posted pins and load them into the serving table via the log and the landing zone.

    Each stage is idempotent and reads the previous stage's persisted output, so the whole job can
    be rerun after an interruption at any point. Downstream stages process only new data.
    """
    stages = "ledger", "landed", "served"
    ledger_path, landing_checkpoint, serving_checkpoint = (
        join_path(checkpoint, stage) for stage in stages
    )
    publish_requests(
        spark, requests, log, join_path(quarantine, "requests"), ledger_path
    )
    await_queries(
        start_landing(
            spark, log, landing, join_path(quarantine, "messages"), landing_checkpoint
        )
    )
    await_queries(
        start_scheduled_refresh(
            spark, landing, table, rejects, serving_checkpoint, "zone", every=None
        )
    )
