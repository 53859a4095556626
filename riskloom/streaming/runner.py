"""Run a streaming query that writes each micro-batch to tables under its own commit label."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.files import SharedPath


def get_checkpoint_path(output: str, stream_name: str) -> str:
    """Return the checkpoint path, kept with the outputs because their labels use its batch IDs."""
    return f"{output}/_checkpoints/{stream_name}"


def _validate_checkpoint(
    spark: SparkSession, output: str, stream_name: str, on_first_start: Callable
) -> None:
    """Initialize the checkpoint on the first start, and raise if it later goes missing.

    Without the checkpoint, batch IDs would restart and new batches would be skipped as
    already committed.
    """
    output_dir = SharedPath(spark, output)
    marker_file = f"_stream-{stream_name}.json"
    checkpoint = SharedPath(spark, get_checkpoint_path(output, stream_name))
    if not (output_dir / marker_file).exists():
        checkpoint.make_folder()
        on_first_start()
        output_dir.write_json(marker_file, {"checkpoint": str(checkpoint)})
    elif not checkpoint.exists():
        raise FileNotFoundError(
            f"{checkpoint} is gone; restore it or use a new output folder"
        )


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_stream(
    stream_df: DataFrame,
    stream_name: str,
    output: str,
    write_batch: Callable[[str, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
    skip_backlog: bool = False,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and a commit label that is stable across replays.

    With a ``trigger_interval``, such as "10 seconds", the stream keeps running in the
    background. Without one, this blocks until all currently available input is processed.
    ``settings`` apply only to this stream, which copies the session config when it starts.

    With ``skip_backlog``, files that exist at the first start are marked as read. All later
    files are processed regardless of the IDs they contain, and restarts skip nothing further.
    """
    writer = stream_df.writeStream.outputMode(output_mode)
    writer = writer.option(
        "checkpointLocation", get_checkpoint_path(output, stream_name)
    )

    def skip_backlog_if_requested() -> None:
        if skip_backlog:
            noop_writer = writer.trigger(availableNow=True).foreachBatch(
                lambda _batch_df, _batch_id: None
            )
            noop_writer.start().awaitTermination()

    _validate_checkpoint(
        stream_df.sparkSession, output, stream_name, skip_backlog_if_requested
    )
    writer = writer.trigger(
        **(
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
    )
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(f"{stream_name}-{batch_id}", batch_df)
    )
    with _override_session_settings(stream_df.sparkSession, settings or {}):
        query = writer.start()
    if not trigger_interval:
        query.awaitTermination()
    return query
