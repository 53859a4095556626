"""Output tables shared by several jobs, and their write logic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, lower

from riskloom.operators.case_intake import build_new_cases
from riskloom.operators.case_updates import ACCEPTED, apply_updates, classify_updates
from riskloom.operators.decision_log import (
    LOGGED_DECISIONS,
    new_decisions,
    unstorable_events,
)
from riskloom.operators.keys import filter_new_keys, build_key_filter
from riskloom.schemas import (
    ACCOUNT_STATE_SCHEMA,
    CASE_UPDATE_SCHEMA,
    SCORED_EVENT_SCHEMA,
)
from riskloom.session import cached, run_concurrently
from riskloom.sources.case_table import CaseTable
from riskloom.sources.dated_log import DatePartitionedLog
from riskloom.sources.inputs import read_input
from riskloom.sources.tables import Table


def account_state_table(
    spark: SparkSession, output: str, seed_path: str | None = None
) -> Table:
    """Return the ``account_states`` table in ``output``, seeded from ``seed_path`` on first use."""
    table = Table(
        spark, f"{output}/account_states", ACCOUNT_STATE_SCHEMA, key=["account_id"]
    )
    if not table.labels():
        table.seed(read_input(spark, "account_states", seed_path))
    return table


class DecisionLog:
    """The ``fraud_decisions`` log, seeded from ``seed_path``, and its table of unstorable events.

    Batch jobs scan the log's two id columns once. Streaming jobs avoid a full scan by looking up
    each micro-batch's ids in ``logged_ids``, a narrow, sorted index table whose commit metadata
    stores the maximum decision id.
    """

    def __init__(self, spark: SparkSession, output: str, seed_path: str | None = None):
        log_path = f"{output}/fraud_decisions"
        id_schema = {"transaction_id": "string"}
        self.decisions = DatePartitionedLog(
            spark, log_path, LOGGED_DECISIONS, "created_at"
        )
        self.unstorable = Table(
            spark,
            f"{output}/unstorable_events",
            {**SCORED_EVENT_SCHEMA, "reason": "string"},
        )
        self._ids = Table(
            spark, f"{output}/logged_ids", id_schema, sort_by=list(id_schema)
        )
        if not self.decisions.labels():
            self.decisions.seed(read_input(spark, "fraud_decisions", seed_path))

    def additions(
        self, events_df: DataFrame, is_micro_batch: bool = False
    ) -> DataFrame:
        """Return the rows that appending ``events_df`` would add to the current log."""
        if is_micro_batch:
            last_id = lit(self._update_ids()).cast("bigint")
            return new_decisions(
                events_df,
                self._ids.read(build_key_filter(events_df, "transaction_id")),
                last_id,
            )
        log_df = self.decisions.read()
        return new_decisions(
            events_df,
            log_df,
            log_df.selectExpr("coalesce(max(decision_id), 0)").scalar(),
        )

    def append(
        self, label: str, events_df: DataFrame, is_micro_batch: bool = False
    ) -> None:
        """Append a batch of events, none of which may have appeared in an earlier batch."""
        run_concurrently(
            self.unstorable.spark,
            lambda: self.decisions.append(
                label, self.additions(events_df, is_micro_batch)
            ),
            lambda: self.unstorable.append(label, unstorable_events(events_df)),
        )

    def _update_ids(self) -> int:
        """Add ids from unindexed appends to ``logged_ids`` and return the maximum decision id."""
        metadata = {"appends": 0, "last_decision_id": 0}
        labels = self.decisions.labels()
        for latest_label in self._ids.labels()[-1:]:
            metadata = self._ids.note(latest_label)
        if unindexed_labels := labels[metadata["appends"] :]:
            unindexed_df = self.decisions.appends.written_under(*unindexed_labels)
            max_id = greatest(F.max("decision_id"), lit(metadata["last_decision_id"]))
            metadata = {
                "appends": len(labels),
                "last_decision_id": unindexed_df.agg(max_id).first()[0],
            }
            self._ids.append(
                labels[-1], unindexed_df.orderBy("transaction_id"), metadata
            )
        return metadata["last_decision_id"]


class CaseStore:
    """The ``fraud_cases`` table, seeded from ``seed_path``, and its analyst update tables."""

    def __init__(self, spark: SparkSession, output: str, seed_path: str | None = None):
        sort_cols = ["update_id"]
        rejected_schema = {**CASE_UPDATE_SCHEMA, "reason": "string"}
        self.cases = CaseTable(spark, f"{output}/fraud_cases")
        self.accepted = Table(
            spark, f"{output}/accepted_updates", CASE_UPDATE_SCHEMA, sort_by=sort_cols
        )
        self.rejected = Table(
            spark, f"{output}/rejected_updates", rejected_schema, sort_by=sort_cols
        )
        if not self.cases.labels():
            self.cases.opened.seed(read_input(spark, "fraud_cases", seed_path))

    def open_cases(
        self, label: str, candidates_df: DataFrame, order_by: Sequence[str]
    ) -> None:
        """Open a case for each candidate transaction that doesn't already have one."""
        opened_table = self.cases.opened
        if not opened_table.has(label):
            existing_df = opened_table.read(
                build_key_filter(candidates_df, "transaction_id")
            )
            opened_table.append(
                label, build_new_cases(candidates_df, existing_df, order_by)
            )

    def merge_updates(self, label: str, updates_df: DataFrame) -> None:
        """Record new updates as accepted or rejected, and apply accepted ones to their cases."""
        update_id_filter, case_id_filter = run_concurrently(
            self.accepted.spark,
            lambda: build_key_filter(updates_df, "update_id"),
            lambda: build_key_filter(
                updates_df.selectExpr("lower(case_id) AS case_id"), "case_id"
            ),
        )
        recorded_df = self.accepted.read(update_id_filter).unionByName(
            self.rejected.read(update_id_filter).drop("reason")
        )
        classified_df = classify_updates(
            updates_df, self.cases.opened.read(case_id_filter)
        )
        with cached(
            filter_new_keys(classified_df, recorded_df, "update_id")
        ) as new_updates_df:
            is_accepted = col("outcome") == ACCEPTED
            accepted_df = new_updates_df.filter(is_accepted)
            rejected_df = new_updates_df.filter(~is_accepted).withColumnRenamed(
                "outcome", "reason"
            )
            run_concurrently(
                self.accepted.spark,
                lambda: self.accepted.append(label, accepted_df.hint("rebalance")),
                lambda: self.rejected.append(label, rejected_df.hint("rebalance")),
            )
        self.apply_recorded(label)

    def apply_recorded(self, label: str) -> None:
        """Upsert only the cases affected by the updates accepted under ``label``."""
        if not self.cases.updated.has(label):
            accepted_df = self.accepted.written_under(label)
            case_ids_df = accepted_df.selectExpr("lower(case_id) AS case_id")
            affected_df = self.cases.read(
                build_key_filter(case_ids_df, "case_id"), case_ids_df.distinct()
            )
            self.cases.updated.upsert(label, apply_updates(affected_df, accepted_df))

    def with_update_counts(self) -> DataFrame:
        """Return the current cases with an ``updates_applied`` count for each."""
        counts_df = (
            self.accepted.read().groupBy(lower("case_id").alias("case_id")).count()
        )
        joined_df = self.cases.read().join(counts_df, "case_id", "left")
        return joined_df.withColumn("updates_applied", coalesce("count", lit(0))).drop(
            "count"
        )
