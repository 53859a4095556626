"""Command-line interface: one subcommand per job, with options derived from its parameters."""

import argparse
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from riskloom.commands import add_command, run_command, summary
from riskloom.jobs import (
    accounts,
    backlog,
    cases,
    intake,
    reporting,
    scoring,
    training,
    transfer,
)
from riskloom.jobs.chargebacks import backtest_outcomes
from riskloom.model.training import BoostingSettings
from riskloom.plans.catalog import discover_queries
from riskloom.policy import LIVE_MODEL_VERSION, Policy
from riskloom.streaming import kafka, monitoring
from riskloom.streaming.cases import (
    stream_case_updates,
    stream_cases,
    stream_corrected_cases,
)
from riskloom.streaming.chargebacks import stream_chargebacks
from riskloom.streaming.intake import (
    stream_activity_runs,
    stream_enrichment,
    stream_first_requests,
)
from riskloom.streaming.scoring import stream_scores
from riskloom.streaming.service import run_case_desk, run_live_board, run_service


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data directory and show the first rows or write the full result."""
    result_df = discover_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


JOBS = (
    query,
    intake.ingest,
    intake.enrich,
    scoring.score,
    scoring.backfill_scores,
    scoring.backtest_policy,
    backtest_outcomes,
    scoring.log_decisions,
    scoring.compact_log,
    scoring.publish_events,
    backlog.process_backlog,
    accounts.update_states,
    accounts.update_averages,
    cases.update_cases,
    cases.backfill_cases,
    cases.show_case,
    reporting.update_daily_stats,
    reporting.poll_feed,
    training.train,
    transfer.export,
    transfer.import_database,
    run_service,
    run_live_board,
    run_case_desk,
    stream_enrichment,
    stream_first_requests,
    stream_scores,
    stream_activity_runs,
    stream_cases,
    stream_corrected_cases,
    stream_case_updates,
    stream_chargebacks,
    monitoring.stream_board,
    monitoring.stream_metric,
    monitoring.stream_top_rules,
    monitoring.stream_scoring_delay,
    kafka.relay_from_kafka,
    kafka.relay_to_kafka,
)

# Keyword arguments for ``add_argument``, keyed by parameter type.
_OPTION_KWARGS = {
    date | None: {"metavar": "YYYY-MM-DD", "type": date.fromisoformat},
    Policy: {
        "metavar": "JSON_FILE",
        "type": lambda path: Policy.from_json(Path(path).read_text()),
    },
    BoostingSettings: {"metavar": "JSON", "type": BoostingSettings.from_json},
}

_OPTION_HELP = {
    "brokers": "Kafka bootstrap servers",
    "candidate": "the policy to try",
    "cases": "case table to start from; it is copied, never changed",
    "corrections": "location of a live scorer's decision corrections",
    "data_dir": "folder of tables, or a job's output folder",
    "decisions": "decision log to read, start from or compact; its rows are never changed",
    "events": "location of scored events",
    "every": 'keep running, with a micro-batch at this interval, such as "10 seconds"',
    "messages": "location of JSON messages",
    "model_version": f"version to score with (default: {LIVE_MODEL_VERSION})",
    "models": "model registry folder, or table of model bundles",
    "notices": "location of chargeback notices",
    "output": "folder to write to",
    "policy": "rules and thresholds to use instead of the standard ones",
    "profiles": "location of known account profiles",
    "requests": "location of validated requests",
    "rows": "location of labelled feature rows",
    "settings": 'boosting settings to change, such as {"trees": 100}',
    "skip_backlog": "on the first start, pass over the messages that are already there",
    "states": "account state to start from; it is never changed",
    "target_bytes": "size that merged files should have",
    "updates": "location of analysts' status requests",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job in ``JOBS``."""
    parser = argparse.ArgumentParser(
        "riskloom", description="Payment-fraud jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list-queries", help="List the named queries.").set_defaults(
        job=None
    )
    query_kwargs = {"name": {"metavar": "NAME", "choices": list(discover_queries())}}
    for job in JOBS:
        option_kwargs = _OPTION_KWARGS | (query_kwargs if job is query else {})
        add_command(subparsers, job, _OPTION_HELP, option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    if options["job"] is not None:
        run_command(**options)
        return
    for name, query_func in discover_queries().items():
        sys.stdout.write(f"{name}: {summary(query_func)}\n")
