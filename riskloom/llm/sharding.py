"""Uniform random sharding of a corpus using a two-pass external shuffle.

The first pass uses a seeded hash to partition the documents into buckets that fit in memory. The
second applies a Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniform
permutation of the corpus, which is then split into shards. The texts cross the network only once,
and only built-in SQL functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from riskloom.llm.corpus import Corpus, releasing_shuffles, hash_bucket

BUCKET_BYTES = 64 << 20


def swap_index(seed: int) -> Column:
    """Return the index in [0, ``step``] to swap with at this step of a ``bucket``'s shuffle."""
    return pmod(xxhash64(lit(seed), "bucket", "step"), col("step") + 1).cast("int")


def fisher_yates(bucket_keys: DataFrame, seed: int) -> DataFrame:
    """Return each ``key``'s index (``place``) after a Fisher-Yates shuffle of its ``bucket``.

    Keys start in sorted order. Step ``k`` puts the ``k``-th key at a random index up to ``k`` and
    moves the displaced key to index ``k``. SQL cannot swap in place, so the moves are modelled as
    pointer chains: a key stays at an index until a later step draws that index, then moves to that
    step's index. Pointer doubling resolves all chains at once.
    """
    step = row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    swaps = bucket_keys.withColumn("step", step).withColumn("drawn", swap_index(seed))
    placements = swaps.selectExpr(
        "bucket", "key", "step", "stack(2, drawn, true, step, false) AS (place, is_new)"
    )
    later_steps_window = Window.partitionBy("bucket", "place").orderBy(desc("step"))
    later_steps_window = later_steps_window.rangeBetween(Window.unboundedPreceding, -1)
    chains = (
        placements.withColumn("moved_to", F.min("step").over(later_steps_window))
        .groupBy("bucket")
        .agg(
            expr(
                "collect_list(struct(key, place, moved_to)) FILTER (WHERE is_new) AS entries"
            ),
            expr(
                """sort_array(collect_list(struct(place, coalesce(moved_to, place) AS next))
                    FILTER (WHERE NOT is_new)).next AS moves"""
            ),
        )
    )
    return chains.selectExpr(
        "bucket",
        """inline(aggregate(
            sequence(0, int(log2(size(moves)))), moves,
            (ends, doubling) -> transform(ends, place -> ends[place]),
            ends -> transform(entries, own ->
                struct(own.key AS key, coalesce(ends[own.moved_to], own.place) AS place))))""",
    )


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each document a ``shard`` and a contiguous ``slot`` index within that shard.

    Shard row counts differ by at most one. The result has one partition per bucket, in shuffled
    order. It depends on the ids, the seed and the number of buckets, but not on the cluster or the
    input partitioning. Every row is assigned exactly once, including rows with a null or duplicate
    id or a null text, and duplicates are distributed like any other rows. Empty input returns no
    rows. Other columns pass through, except ``shard`` and ``slot``.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    corpus = Corpus(documents)
    num_buckets = max(shards, corpus.buckets(bucket_bytes))
    bucketed = corpus.keyed.withColumn("bucket", hash_bucket(num_buckets, seed))

    bucket_keys = bucketed.select("bucket", "key")
    cumulative_window = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start_offset = (F.sum("count").over(cumulative_window) - col("count")).alias(
        "opening"
    )
    bucket_offsets = (
        bucket_keys.groupBy("bucket").count().select("bucket", start_offset)
    )
    positions = fisher_yates(bucket_keys, seed).join(bucket_offsets, "bucket")

    # Attach positions with a union and a window in each bucket; a join would shuffle the texts again.
    with_positions = (
        bucketed.withColumn("is_document", lit(True))
        .unionByName(
            positions.selectExpr("bucket", "key", "opening + place AS position"),
            allowMissingColumns=True,
        )
        .repartitionById(num_buckets, "bucket")
        .withColumn(
            "position", F.max("position").over(Window.partitionBy("bucket", "key"))
        )
        .filter("is_document")
    )
    num_rows = max(corpus.size, 1)
    sharded = with_positions.withColumn(
        "shard", expr(f"int(position * {shards} DIV {num_rows}L)")
    )
    slot = expr(f"position - (shard * {num_rows}L + {shards - 1}) DIV {shards}")
    return corpus.result(sharded, shard="shard", slot=slot).sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(
    documents: DataFrame,
    output: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the ``shuffle_into_shards`` result to the new directory ``output`` and read it back.

    Each shard is a Parquet partition directory ``shard=<number>``. Reading its files in name order
    yields the rows in slot order.
    """
    shuffled = shuffle_into_shards(documents, shards, seed, bucket_bytes)
    with releasing_shuffles(documents.sparkSession):
        shuffled.write.parquet(output, partitionBy="shard")
    return documents.sparkSession.read.schema(shuffled.schema).parquet(output)
