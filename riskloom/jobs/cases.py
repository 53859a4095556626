"""Jobs that update, backfill and query the case table."""

from pyspark.sql import SparkSession

from riskloom.jobs.stores import CaseStore
from riskloom.operators.case_intake import DELIVERY_ORDER, candidates_from_log
from riskloom.operators.case_review import find_case
from riskloom.sources.inputs import read_input
from riskloom.sources.tables import generate_batch_label


def update_cases(
    spark: SparkSession, updates: str, output: str, cases: str | None = None
) -> CaseStore:
    """Merge analyst status changes and notes into the case table and quarantine invalid updates."""
    store = CaseStore(spark, output, cases)
    for label in store.accepted.labels()[-1:]:
        store.apply_recorded(label)
    store.merge_updates(
        generate_batch_label(), read_input(spark, "case_updates", updates)
    )
    return store


def backfill_cases(
    spark: SparkSession, decisions: str, output: str, cases: str | None = None
) -> CaseStore:
    """Backfill missing cases for flagged decisions in the decision log."""
    store = CaseStore(spark, output, cases)
    candidates_df = candidates_from_log(read_input(spark, "fraud_decisions", decisions))
    store.open_cases(generate_batch_label(), candidates_df, DELIVERY_ORDER)
    return store


def show_case(spark: SparkSession, cases: str, case_id: str) -> None:
    """Show the full details of one case."""
    find_case(read_input(spark, "fraud_cases", cases), case_id).show(
        truncate=False, vertical=True
    )
