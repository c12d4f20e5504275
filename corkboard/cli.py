"""Command-line interface. Each command is a job function whose parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corkboard.jobs import derived
from corkboard.jobs.backfill import backfill, redrive_rejects
from corkboard.jobs.compaction import compact_bucket
from corkboard.jobs.end_to_end import run_end_to_end
from corkboard.jobs.erasure import erase_pins
from corkboard.jobs.landing import replay_log, start_landing
from corkboard.jobs.live_upsert import start_serving_upsert
from corkboard.jobs.loading import create_serving_table
from corkboard.jobs.maintenance import (
    TABLE_KINDS,
    compact_table,
    import_table,
    maintain_table,
)
from corkboard.jobs.publish import publish_requests, start_publishing
from corkboard.jobs.refresh import refresh, refresh_existing, start_scheduled_refresh
from corkboard.plans.catalog import QUERIES
from corkboard.session import get_or_create_session
from corkboard.sources.bucket import read_inferred
from corkboard.streaming import cleaning, totals
from corkboard.streaming.current_totals import start_current_totals
from corkboard.streaming.deduplication import start_deduplication
from corkboard.streaming.heavy_tags import start_heavy_tags
from corkboard.streaming.publish_confirm import start_publish_confirm
from corkboard.streaming.resend_sessions import start_resend_sessions
from corkboard.streaming.serving_lookup import start_serving_lookup
from corkboard.streaming.sinks import await_queries


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run one of the built-in queries against a data directory."""
    return QUERIES[name].run(spark, data_dir)


COMMANDS = {
    "query": run_query,
    "publish": publish_requests,
    "land": start_landing,
    "replay": replay_log,
    "inspect": read_inferred,
    "compact": compact_bucket,
    "create-table": create_serving_table,
    "import-table": import_table,
    "compact-table": compact_table,
    "maintain-table": maintain_table,
    "refresh": refresh,
    "refresh-existing": refresh_existing,
    "scheduled-refresh": start_scheduled_refresh,
    "backfill": backfill,
    "redrive": redrive_rejects,
    "erase": erase_pins,
    "end-to-end": run_end_to_end,
    "export": derived.export_serving_table,
    "build-history": derived.build_history,
    "build-tag-table": derived.build_tag_table,
    "update-sketches": derived.update_pin_sketches,
    "stream-publish": start_publishing,
    "stream-clean": cleaning.start_cleaning,
    "stream-fanout": cleaning.start_fanout,
    "stream-upsert": start_serving_upsert,
    "stream-count": totals.start_category_count,
    "stream-mean": totals.start_category_mean,
    "stream-max": totals.start_largest_following,
    "stream-windows": totals.start_window_metrics,
    "stream-dedup": start_deduplication,
    "stream-totals": start_current_totals,
    "stream-sessions": start_resend_sessions,
    "stream-lookup": start_serving_lookup,
    "stream-confirm": start_publish_confirm,
    "stream-heavy-tags": start_heavy_tags,
}

_ONCE = "once"

# Keyed by the last word of a parameter's name.
_OPTION_HELP = {
    "name": "the query; see the list command",
    "dir": "folder with the five input tables",
    "requests": "Parquet of posted requests",
    "records": "Parquet of archived records or, except for streams, a table of the kind records",
    "source": "Parquet with the table's columns",
    "takedowns": "Parquet with the unique_id of each pin to erase",
    "mapping": "the table's own column names, as FIELD=COLUMN,...",
    "hours": "how long replaced data stays for readers that still use it",
    "export": "Parquet export of the serving table",
    "log": "folder or kafka://HOST:PORT/TOPIC",
    "landing": "folder of the landing zone",
    "bucket": "where the landed objects are",
    "existing": "bucket to start from",
    "archive": "folder for the archive, divided by day",
    "layout": "how the objects are stored: table, files, keyed or zone",
    "table": "folder, or for the serving table also cassandra://CATALOG/KEYSPACE/TABLE",
    "kind": f"what the table holds: {', '.join(TABLE_KINDS)}",
    "ledger": "folder that records where each sending to a Kafka topic began",
    "rejects": "folder for rows without a usable pin id",
    "quarantine": "folder for input that cannot be used",
    "sink": "console, a folder or kafka://HOST:PORT/TOPIC",
    "output": "folder for the results, the state and the checkpoint",
    "checkpoint": "folder in which the stream records its progress",
    "since": "leave out what landed before this UTC time",
    "every": f"interval such as '5 minutes', or '{_ONCE}' to catch up and stop",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command to completion. Show any report, or write it as Parquet with ``--save``."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    save_path = options.pop("save", None)
    if command == "list":
        width = max(map(len, QUERIES))
        for name, query in QUERIES.items():
            print(f"{name:{width}} {_get_doc_summary(query.run)}")
        return
    if options.get("every") == _ONCE:
        options["every"] = None

    logging.basicConfig(format="%(message)s")
    logging.getLogger("corkboard").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_or_create_session(
        f"corkboard {command}"
    )
    match COMMANDS[command](spark, **options):
        case DataFrame() as report_df if save_path:
            report_df.write.parquet(save_path)
        case DataFrame() as report_df:
            report_df.show(truncate=40)
        case StreamingQuery() as query:
            await_queries(query)
        case list() as queries:
            await_queries(*queries)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "corkboard", description="Spark jobs and reports for pins."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=description
        )
        signature = inspect.signature(job)
        for parameter in list(signature.parameters.values())[1:]:
            required = parameter.default is parameter.empty
            default = None if required else parameter.default
            help_text = _OPTION_HELP[parameter.name.rpartition("_")[2]]
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=float if parameter.annotation is float else str,
                required=required,
                default=default,
                choices=QUERIES if parameter.name == "name" else None,
                metavar=parameter.name.upper(),
                help=f"{help_text} (default: {default})" if default else help_text,
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", help="new folder for the whole report, as Parquet"
            )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
