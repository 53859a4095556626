"""Replay a stored table through a streaming job to backfill its outputs or do a dry run."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import zip_longest
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from riskloom.session import create_scratch_dir
from riskloom.sources.files import SharedPath

Outputs = TypeVar("Outputs")


class Replay:
    """Publishes a table to a new file-based topic in batches, assigning rows by ``batch_number``.

    ``topic`` is the topic directory and ``output`` a new output directory. Both are temporary.
    """

    def __init__(self, rows: DataFrame, batch_number: Column):
        self._spark = rows.sparkSession
        scratch_dir = SharedPath(self._spark, create_scratch_dir(self._spark))
        self.topic = str(scratch_dir / "topic")
        self.output = str(scratch_dir / "output")
        self._waiting = scratch_dir / "waiting"
        self._rows = rows.withColumn("instalment", batch_number)

    @classmethod
    def in_order(
        cls, rows: DataFrame, order_column: str, num_batches: int = 3
    ) -> "Replay":
        """Create a replay with similarly sized batches, ordered by ``order_column``."""
        probabilities = [i / num_batches for i in range(1, num_batches)]
        boundaries = rows.approxQuantile(order_column, probabilities, 0.01)
        return cls(
            rows,
            sum(
                ((col(order_column) > boundary).cast("int") for boundary in boundaries),
                lit(0),
            ),
        )

    def through(
        self, job: Callable[..., Outputs], *other_replays: "Replay", **options
    ) -> Outputs:
        """Run a streaming job on this topic and those of ``other_replays``, and return its outputs.

        The job stops after each batch and resumes from its checkpoint for the next.
        """
        replays = (self, *other_replays)
        topics = (replay.topic for replay in replays)
        run_job = partial(job, self._spark, *topics, output=self.output, **options)
        results = [
            run_job()
            for _ in zip_longest(*(replay._deliveries() for replay in replays))
        ]
        return results[-1] if results else run_job()

    def _deliveries(self) -> Iterator[int]:
        topic_dir = SharedPath(self._spark, self.topic)
        topic_dir.make_folder()
        self._rows.write.partitionBy("instalment").parquet(str(self._waiting))
        partition_dirs = self._waiting.names("instalment=*")
        for batch_number in sorted(int(name.split("=")[1]) for name in partition_dirs):
            batch_dir = self._waiting / f"instalment={batch_number}"
            # File modification time is used as the arrival time, so reset it when publishing.
            for name in batch_dir.names("*.parquet"):
                (batch_dir / name).touch()
            batch_dir.publish_as(topic_dir / f"part-{batch_number}")
            yield batch_number
