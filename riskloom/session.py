"""Utilities for Spark sessions, shared scratch storage and concurrent Spark actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import SharedPath

MAX_CONCURRENT_ACTIONS = 4

# Up to this many keys are pushed down individually, skipping Parquet pages that cannot match.
MAX_PUSHDOWN_KEYS = 1_000

# Config key for the maximum rows per task. Scoring adds shuffle partitions to stay within it.
TASK_ROWS_SETTING = "spark.riskloom.maxTaskRows"
DEFAULT_TASK_ROWS = 100_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_KEYS),
    # Let AQE coalesce small partitions in cached micro-batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording a Python call site for every column expression makes each micro-batch slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A scoring batch compiles a few hundred classes. These two settings allow reuse across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM won't JIT-compile larger methods, which a policy with many rules could generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("riskloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def resolve_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared ``spark.checkpoint.dir`` directory, initializing checkpointing if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = (
        SharedPath(spark, resolve_checkpoint_root(spark))
        / f"riskloom-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing to shared scratch storage and reading it back.

    The copy survives executor loss. It is stored as Parquet, so it can be counted without a full
    scan and sampled with column pruning.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def scale_shuffle_partitions(
    rows: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return ``rows`` bound to a session with enough shuffle partitions for its size.

    If ``row_count`` is omitted, ``rows`` is counted and so should be cheap to scan. If more
    partitions are needed, it is rebound to a cloned session so other queries are unaffected.
    Unlike a repartition, this preserves map-side partial aggregation of hot keys.
    """
    spark = rows.sparkSession
    max_rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_partitions = math.ceil(
        (rows.count() if row_count is None else row_count) / max_rows_per_task
    )
    if num_partitions <= int(spark.conf.get(_PARTITIONS_SETTING)):
        return rows
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # Static configs cannot be set at runtime, but they already apply to the cloned session.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    cloned_session.conf.set(_PARTITIONS_SETTING, num_partitions)
    # A union uses the session of its left input, and the optimizer prunes the empty relation.
    return cloned_session.createDataFrame([], rows.schema).limit(0).union(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
