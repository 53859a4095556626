"""Read input tables by name, from plain Parquet or from an upstream job's output."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas
from riskloom.sources.case_table import CaseTable
from riskloom.sources.dated_log import DatePartitionedLog
from riskloom.sources.files import SharedPath
from riskloom.sources.tables import Table, create_empty_df

INPUT_SCHEMAS = {
    "txn_messages": schemas.RAW_MESSAGE_SCHEMA,
    "txn_requests": schemas.REQUEST_SCHEMA,
    "account_states": schemas.ACCOUNT_STATE_SCHEMA,
    "account_profiles": schemas.ACCOUNT_PROFILE_SCHEMA,
    "scored_events": schemas.SCORED_EVENT_SCHEMA,
    "scored_messages": schemas.PUBLISHED_MESSAGE_SCHEMA,
    "fraud_decisions": schemas.DECISION_SCHEMA,
    "fraud_cases": schemas.CASE_SCHEMA,
    "case_updates": schemas.CASE_UPDATE_SCHEMA,
    "chargebacks": schemas.CHARGEBACK_SCHEMA,
    "training_rows": schemas.TRAINING_ROW_SCHEMA,
    "model_bundles": schemas.MODEL_BUNDLE_SCHEMA,
}

_UPSERT_KEYS = {"account_states": ["account_id"], "scored_events": ["event_id"]}


def _open_job_output(
    spark: SparkSession, name: str, location: str
) -> Table | CaseTable | DatePartitionedLog:
    if name == "fraud_cases":
        return CaseTable(spark, location)
    if name == "fraud_decisions":
        return DatePartitionedLog(spark, location, INPUT_SCHEMAS[name], "created_at")
    return Table(spark, location, INPUT_SCHEMAS[name], _UPSERT_KEYS.get(name, ()))


def read_input(spark: SparkSession, name: str, location: str | None) -> DataFrame:
    """Read the table ``name`` from ``location``, or return an empty DataFrame if it is ``None``."""
    schema = INPUT_SCHEMAS[name]
    if location is None:
        return create_empty_df(spark, schema)
    table = _open_job_output(spark, name, location)
    if table.labels():
        return table.read().selectExpr(*schema)
    return (
        spark.read.schema(schemas.to_ddl(schema)).parquet(location).selectExpr(*schema)
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input by its first column to parallelize expensive per-row work.

    A file with one row group is read by a single task. An input with more partitions than cores
    is returned unchanged, so large inputs never incur this shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, df.columns[0])


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet`` if it exists, otherwise the job output directory."""
    parquet_path = f"{data_dir}/{name}.parquet"
    return (
        parquet_path
        if SharedPath(spark, parquet_path).exists()
        else f"{data_dir}/{name}"
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``."""
    return read_input(spark, name, resolve_table_path(spark, data_dir, name))
