"""Connected components by randomised contraction.

In each iteration every node merges into the member of its neighbourhood with the smallest hash.
This shrinks any graph by a constant factor on average, including long chains, so the number of
iterations is logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, xxhash64

from riskloom.operators.skew import HotKeys
from riskloom.session import materialize


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_keys: HotKeys, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, if it has one."""
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined = hot_keys.lookup(df, label_lookup, column, spread_by)
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _orient_edges_by_hash(edges: DataFrame, iteration: int) -> DataFrame:
    should_swap = f"struct(xxhash64({iteration}, a), a) < struct(xxhash64({iteration}, b), b AS a)"
    return edges.selectExpr(
        f"if({should_swap}, b, a) AS a", f"if({should_swap}, a, b) AS b"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label the nodes of a two-column edge list so connected nodes share a ``component``.

    The label is one of the component's nodes. Nodes with only self-loops are omitted. The first
    iteration merges towards the second column, so a star graph with its hub in that column
    converges in one iteration.
    """
    edges = materialize(edge_list.toDF("a", "b").filter("a != b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        candidates = edges.selectExpr("explode(array(a, b)) AS node", "b AS component")
        representative = expr(
            f"min_by(component, xxhash64({len(mappings)}, component)) AS component"
        )
        mappings.append(materialize(candidates.groupBy("node").agg(representative)))
        hot_keys = HotKeys.find(candidates, "node")
        relabelled = edges.withColumn("_edge", xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            relabelled = _relabel(
                relabelled, endpoint, mappings[-1], hot_keys, spread_by="_edge"
            )
        edges = materialize(
            _orient_edges_by_hash(relabelled.filter("a != b"), len(mappings)).distinct()
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(
            mapping, "component", labels, HotKeys.find(mapping, "component"), "node"
        )
    return labels.select("node", "component")
