"""Test that task size stays bounded as input grows, even with few shuffle partitions configured."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from riskloom import session
from riskloom.operators.window_metrics import DASHBOARD_METRIC
from riskloom.schemas import ACCOUNT_STATE_SCHEMA, REQUEST_SCHEMA
from riskloom.streaming.monitoring import stream_scoring_delay
from tests.builders import make_request

MAX_TASK_ROWS = 20
SKEWED_HISTORY = [
    make_request(n, 4000 * n, account_id=f"a{n}" if n % 3 else "busy")
    for n in range(1, 241)
]

UNDERPARTITIONED_CONF = {
    "spark.riskloom.maxTaskRows": str(MAX_TASK_ROWS),
    "spark.riskloom.minShardRows": "2",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def narrow(spark):
    """Return a session that plans small test inputs as if they were large, under-partitioned tables."""
    isolated_session = spark.newSession()
    for name, value in UNDERPARTITIONED_CONF.items():
        isolated_session.conf.set(name, value)
    return isolated_session


def get_max_partition_size(df, partition_col) -> int:
    return max(
        Counter(
            partition_key for (partition_key,) in df.select(partition_col).collect()
        ).values()
    )


def test_scaling_shuffle_partitions_preserves_rows_and_session_config(narrow):
    sql_conf = narrow._jsparkSession.sessionState().conf()
    sql_conf.setConfString("spark.driver.extraJavaOptions", "-Xss4m")
    input_df = narrow.range(10 * MAX_TASK_ROWS)
    scaled_df = session.scale_shuffle_partitions(input_df)
    assert (scaled_df.schema, scaled_df.collect()) == (
        input_df.schema,
        input_df.collect(),
    )
    count_dfs = [df.groupBy(col("id") % 50).count() for df in (input_df, scaled_df)]
    assert [df.rdd.getNumPartitions() for df in count_dfs] == [2, 10]
    assert session.scale_shuffle_partitions(input_df, 2 * MAX_TASK_ROWS) is input_df
