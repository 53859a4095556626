import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.model.bundle import save_model
from riskloom.operators.skew import MIN_SHARD_ROWS_SETTING
from riskloom.session import build_session
from riskloom.sources.files import SharedPath
from tests.builders import make_small_model

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
        # Results must not depend on the session time zone, so tests run in an unusual one.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def topic(tmp_path) -> Path:
    return tmp_path / "topic"


@pytest.fixture
def models(spark, tmp_path) -> str:
    """Create a model registry with the small hand-written model as the live version."""
    registry_path = str(tmp_path / "models")
    save_model(spark, registry_path, make_small_model())
    return registry_path


@pytest.fixture
def tiny_shards(spark):
    """Lower the minimum shard size so that even small test tables cross shard boundaries."""
    spark.conf.set(MIN_SHARD_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_SHARD_ROWS_SETTING)


@pytest.fixture
def stop_before(monkeypatch):
    """Return a function that makes the next write to a table fail just before it commits."""

    def inject_commit_failure(table_name: str) -> None:
        original_publish = SharedPath.publish_as

        def failing_publish(staged: SharedPath, target: SharedPath) -> None:
            if f"/{table_name}/commit=" in str(target) and not str(target).endswith(
                ".seed"
            ):
                monkeypatch.setattr(SharedPath, "publish_as", original_publish)
                raise InterruptedError("stopped by the test")
            original_publish(staged, target)

        monkeypatch.setattr(SharedPath, "publish_as", failing_publish)

    return inject_commit_failure


@pytest.fixture
def interrupt(stop_before):
    """Return a function that runs a stream and fails it just before its next commit to a table."""

    def run_until_failure(table_name: str, start_stream) -> None:
        stop_before(table_name)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_stream()

    return run_until_failure


@pytest.fixture
def catch_up(spark):
    """Yield a function that waits until all active streams, which may feed each other, are idle.

    The streams are stopped on teardown.
    """

    def wait_until_idle() -> None:
        for query in spark.streams.active * 2:
            query.processAllAvailable()

    yield wait_until_idle
    for query in spark.streams.active:
        query.stop()
