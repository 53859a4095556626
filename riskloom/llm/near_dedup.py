"""Near-duplicate detection using a Chosen Path similarity join on MinHash tokens.

Identical shingle sets are deduplicated first. Spark then expands the trees using only signatures
until each node fits in a task. The task receives the node's texts, continues branching and verifies
links against the full sets. It emits one link per document rather than all pairs, and connected
components merges the links into clusters.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from riskloom.llm.arrays import to_list_array, lengths_to_offsets
from riskloom.llm.chosen_path import (
    LINK_SCHEMA,
    SIGNATURE_TOKENS,
    SKETCH_SCHEMA,
    ChosenPath,
)
from riskloom.llm.corpus import Corpus, checkpoint_phase, with_arrow_result
from riskloom.operators.components import connected_components
from riskloom.operators.skew import lookup

# A document's path depends only on its own tokens, so the first tree levels need no shuffle.
_LEVELS_WITHOUT_SHUFFLE = 3

# Cost of one set, in shingles. The fixed overhead also caps the number of tiny sets per task.
_ROW_WEIGHT_SQL = "size + 32"

# Prune a cluster only if it is at least this fraction of its dense group, which keeps the number
# of iterations logarithmic.
_PRUNE_FRACTION = 1 / 8

_DENSE_GROUP_COLUMNS = ("crowd", "key", "size", "nodes", "text")


def _expand_nodes(members: DataFrame, settings: ChosenPath) -> DataFrame:
    """Assign each set to one child of its ``node`` per token position that the node samples."""
    branches_sql = (
        f"sequence(1, int({settings.branching}D + pmod(xxhash64(node), 1024) / 1024))"
    )
    token_sql = f"signature[int(pmod(xxhash64(node, pick), {SIGNATURE_TOKENS}))]"
    exploded = members.withColumn("pick", explode(expr(branches_sql)))
    return exploded.withColumn("node", expr(f"xxhash64(node, pick, {token_sql})")).drop(
        "pick"
    )


def _build_trees(shingle_sets: DataFrame, settings: ChosenPath) -> DataFrame:
    """Return the members of all leaf nodes, which either fit in a task (``fits``) or are dense.

    Nodes with the same minimum key mostly contain the same sets, so they share one ``group``.
    """
    tree_ids = sequence(lit(1), lit(settings.trees))
    roots = explode(
        transform(tree_ids, lambda tree_id: xxhash64(lit(settings.seed), tree_id))
    )
    members = shingle_sets.select("key", "size", "signature", roots.alias("node"))
    members = members.withColumn("parent_weight", lit(float("inf")))
    for _ in range(_LEVELS_WITHOUT_SHUFFLE):
        members = _expand_nodes(members, settings)
    leaf_dfs = []
    while True:
        weight = expr(f"sum({_ROW_WEIGHT_SQL})")
        node_stats = members.groupBy("node").agg(
            count("*").alias("sets"),
            F.min("key").alias("group"),
            weight.alias("node_weight"),
            (weight <= settings.task_shingles).alias("fits"),
            settings.is_dense(weight, F.max("parent_weight")).alias("is_dense"),
        )
        joined = lookup(
            members.select("node", "key"), node_stats.filter("sets > 1"), "node", "key"
        )
        candidates = checkpoint_phase(joined.filter("sets > 1"))
        leaf_dfs.append(candidates.filter("fits OR is_dense"))
        oversized = candidates.filter("NOT (fits OR is_dense)")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, leaf_dfs)
        parents = oversized.selectExpr("key", "node", "node_weight AS parent_weight")
        members = _expand_nodes(
            parents.join(shingle_sets.select("key", "size", "signature"), "key"),
            settings,
        )


def _search_groups(
    documents: DataFrame, settings: ChosenPath, *order: Column
) -> DataFrame:
    """Find the links within each ``group`` of documents. Each group must fit in one task."""
    partitioned = documents.repartition("group").sortWithinPartitions(
        "group", *order, "key"
    )
    return partitioned.select("group", "key", "nodes", "text").mapInArrow(
        settings.link_groups, LINK_SCHEMA
    )


def _slice_count(settings: ChosenPath) -> Column:
    """Return an aggregate expression for the number of task-sized slices the sets need."""
    return expr(f"ceil(sum({_ROW_WEIGHT_SQL}) / {settings.task_shingles})")


def _explode_shingles(members: DataFrame, settings: ChosenPath) -> DataFrame:
    """Explode each member into one row per distinct ``shingle``."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = settings.shingle_sets(texts)
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    with_shingles = with_arrow_result(
        members, compute_shingles, ["text"], "array<bigint>"
    )
    return with_shingles.withColumn("shingle", explode("computed"))


def _filter_by_min_overlap(members: DataFrame, settings: ChosenPath) -> DataFrame:
    """Keep the members whose ``shared`` shingle count could meet the similarity threshold."""
    size, shared = col("size"), col("shared")
    members = checkpoint_phase(members.filter(settings.is_link(shared, size + shared)))
    min_sizes = members.groupBy("crowd").agg(F.min("size").alias("smallest"))
    members = lookup(members, min_sizes, "crowd", "key")
    return checkpoint_phase(
        members.filter(settings.is_link(shared, size + col("smallest")))
    )


def _candidate_members(dense_groups: DataFrame, settings: ChosenPath) -> DataFrame:
    """Keep the members that share enough shingles with their dense group to possibly match."""
    unique_shingle_counts = (
        _explode_shingles(dense_groups, settings)
        .groupBy("crowd", "shingle")
        .agg(count("*").alias("holders"), F.min("key").alias("key"))
        .filter("holders = 1")
        .groupBy("crowd", "key")
        .agg(count("*").alias("private"))
    )
    members = dense_groups.join(unique_shingle_counts, ["crowd", "key"], "left").fillna(
        {"private": 0}
    )
    return _filter_by_min_overlap(
        members.withColumn("shared", expr("size - private")), settings
    )


def _boundary_candidates(members: DataFrame, settings: ChosenPath) -> DataFrame:
    """Keep the matched and unmatched members that overlap the other side enough to link to it."""
    shingles = _explode_shingles(members, settings).select(
        "crowd", "shingle", "key", "follows"
    )
    shingle_flags = shingles.groupBy("crowd", "shingle").agg(
        expr("min(follows) != max(follows) AS crosses")
    )
    # Nothing downstream needs partitioning by shingle, so AQE can split skewed shingles.
    boundary_shingles = shingles.join(
        shingle_flags.filter("crosses"), ["crowd", "shingle"], "left_semi"
    )
    shared_counts = boundary_shingles.groupBy("crowd", "key").agg(
        count("*").alias("shared")
    )
    return _filter_by_min_overlap(
        members.join(shared_counts, ["crowd", "key"]), settings
    )


def _link_to_representative(
    members: DataFrame, settings: ChosenPath
) -> tuple[DataFrame, DataFrame]:
    """Search each slice of a dense group together with the group's representative (``typical``).

    Returns the links and the remaining members, where ``follows`` flags those that matched the
    representative.
    """
    slice_plans = members.groupBy("crowd").agg(
        _slice_count(settings).alias("slices"),
        expr("max_by(key, struct(size(nodes), -private, key)) AS typical"),
    )
    slice_ids_sql = "if(key = typical, sequence(0L, slices - 1), array(pmod(xxhash64(key), slices)))"
    sliced = checkpoint_phase(
        lookup(members, slice_plans, "crowd", "key")
        .withColumns(
            {
                "seat": explode(expr(slice_ids_sql)),
                "nodes": lit(None).cast("array<bigint>"),
            }
        )
        .withColumn("group", xxhash64("crowd", "seat"))
    )
    links = checkpoint_phase(_search_groups(sliced, settings, expr("key != typical")))
    matched = links.selectExpr("`group`", "key", "hub AS typical", "true AS follows")
    remaining = sliced.filter("key != typical").join(
        matched, ["group", "key", "typical"], "left"
    )
    return links, checkpoint_phase(
        remaining.select(*_DENSE_GROUP_COLUMNS, "follows").fillna({"follows": False})
    )


def _link_unmatched_members(
    members: DataFrame, targets: DataFrame, settings: ChosenPath
) -> DataFrame:
    """Search each slice of a dense group's unmatched members with each slice of its ``targets``."""
    unmatched = members.filter("NOT follows")
    unmatched_slices = unmatched.groupBy("crowd").agg(
        _slice_count(settings).alias("parties")
    )
    slice_plans = unmatched_slices.join(
        targets.groupBy("crowd").agg(_slice_count(settings).alias("slices")), "crowd"
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        replica_ids = explode(expr(f"sequence(0L, {replica_col} - 1)"))
        tile_columns = {
            salt_col: pmod(xxhash64("key"), salt_col),
            replica_col: replica_ids,
        }
        return lookup(df, slice_plans, "crowd", "key").withColumns(tile_columns)

    tiles = assign_tiles(unmatched, "parties", "slices").unionByName(
        assign_tiles(targets, "slices", "parties")
    )
    tiles = tiles.withColumn("group", xxhash64("crowd", "slices", "parties"))
    return _search_groups(tiles, settings)


def _link_dense_groups(
    dense_groups: DataFrame, settings: ChosenPath
) -> Iterator[DataFrame]:
    """Yield the links within dense groups, which are identified by the ``crowd`` column.

    A dense group is a set of near duplicates that branching cannot split and one task cannot hold.
    Members that match its representative form one component and need no further comparison with
    each other. Unmatched members are compared with every slice, unless they span several tasks and
    the matched cluster is also large. In that case only boundary candidates are compared, the
    cluster is pruned, and the unmatched members form the next iteration's dense group.
    """
    total_weight = expr(f"sum({_ROW_WEIGHT_SQL})")
    matched_weight = expr(f"sum(if(follows, {_ROW_WEIGHT_SQL}, 0))")
    should_prune = (total_weight - matched_weight > settings.task_shingles) & (
        matched_weight >= total_weight * _PRUNE_FRACTION
    )
    while True:
        links, members = _link_to_representative(
            _candidate_members(dense_groups, settings), settings
        )
        yield links
        groups_to_prune = checkpoint_phase(
            members.groupBy("crowd").agg(should_prune.alias("peels")).filter("peels")
        )
        unpruned, prunable = (
            members.join(groups_to_prune, "crowd", how)
            for how in ("left_anti", "left_semi")
        )
        yield _link_unmatched_members(unpruned, unpruned, settings)
        if groups_to_prune.isEmpty():
            return
        boundary = _boundary_candidates(prunable, settings)
        yield _link_unmatched_members(boundary, boundary.filter("follows"), settings)
        dense_groups = prunable.filter("NOT follows").select(*_DENSE_GROUP_COLUMNS)


def _find_links(
    corpus: Corpus, shingle_sets: DataFrame, settings: ChosenPath
) -> DataFrame:
    """Return verified (``key``, ``hub``) edges with the same connectivity as the full link set."""
    members = _build_trees(shingle_sets, settings)

    def with_texts(node_members: DataFrame) -> DataFrame:
        node_lists = node_members.groupBy("group", "key").agg(
            collect_list("node").alias("nodes")
        )
        return node_lists.join(corpus.texts, "key")

    link_dfs = [_search_groups(with_texts(members.filter("fits")), settings)]
    if not (dense_members := members.filter("NOT fits")).isEmpty():
        dense_groups = with_texts(dense_members).join(
            shingle_sets.select("key", "size"), "key"
        )
        link_dfs += _link_dense_groups(
            checkpoint_phase(dense_groups.withColumnRenamed("group", "crowd")), settings
        )
    return checkpoint_phase(
        reduce(DataFrame.unionByName, link_dfs).select("key", "hub").distinct()
    )


def find_near_duplicates(
    documents: DataFrame, settings: ChosenPath = ChosenPath()
) -> DataFrame:
    """Cluster near-duplicate documents and flag the first document of each cluster as ``kept``.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. A document's set is its
    distinct shingles, or its whole word sequence if that is shorter than a shingle. ``n_shingles``
    is the size of that set, and ``component_id`` is the smallest id in the document's cluster.

    Every row is returned. A null or blank text has an empty set, matches nothing and is kept. Among
    duplicate rows with non-blank text, one is kept. Null ids sort last, and a cluster with only
    null ids has a null ``component_id``. Empty input returns no rows. Other columns pass through
    unless their name collides with a result column.
    """
    corpus = Corpus(documents)
    keyed_texts = corpus.keyed.select("key", "doc_id", "text")
    sketches = checkpoint_phase(keyed_texts.mapInArrow(settings.sketch, SKETCH_SCHEMA))
    min_aggs = (
        F.min(name).alias(name) for name in ("key", "doc_id", "size", "signature")
    )
    shingle_sets = checkpoint_phase(sketches.groupBy("digest").agg(*min_aggs))

    components = connected_components(_find_links(corpus, shingle_sets, settings))
    labels = checkpoint_phase(components.withColumnRenamed("node", "key"))
    labelled = shingle_sets.drop("signature").join(labels, "key", "left")
    labelled = labelled.withColumn("component", coalesce("component", "key"))
    canonical_docs = labelled.groupBy("component").agg(
        F.min("key").alias("head"), F.min("doc_id").alias("head_id")
    )
    with_canonical = lookup(
        labelled, canonical_docs, "component", "key", key_source=labels
    )
    with_canonical = with_canonical.select("digest", "size", "head", "head_id")
    assignments = lookup(
        sketches.select("key", "digest"), with_canonical, "digest", "key"
    )
    return corpus.result(
        corpus.keyed.join(assignments, "key", "left"),
        n_shingles=coalesce("size", lit(0)),
        component_id=coalesce("head_id", "doc_id"),
        kept=col("key") == coalesce("head", "key"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, with only the input columns."""
    corpus = Corpus(documents)
    return corpus.result(find_near_duplicates(corpus.rows, settings).filter("kept"))
