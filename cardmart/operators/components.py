"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.joins import salted_join
from cardmart.sources.scratch import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node with an edge (``a``, ``b``) to another.

    The component id is one of its nodes, not necessarily the lowest.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the lowest-hash node among itself and
    its neighbours. The graph shrinks by a constant factor each time, so even long chains take
    O(log n) iterations. Joins are salted by node degree to spread a hub's edges across tasks.
    """
    edges = stage(edges.filter(F.col("a") != F.col("b")).select("a", "b"))
    merges = []
    while not edges.isEmpty():
        merges.append(stage(_choose_merge_targets(edges, seed=len(merges))))
        edges = stage(_contract_edges(edges, merges[-1]))
    if not merges:
        return edges.toDF("node", "component")

    components = merges.pop().select("node", F.col("target").alias("component"))
    for merge_targets in reversed(merges):
        components = stage(
            _relabel(merge_targets, "target", components).select("node", "component")
        )
    return components


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. An isolated node is its own component."""
    return _relabel(df, node_col, connected_components(edges))


def _relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    labelled = salted_join(
        df, components.toDF(node_col, "component"), [node_col], df.columns, "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its merge ``target`` and its degree ``n``."""
    hash_a, hash_b = (F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("target"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    target = F.min_by("target", "hash").alias("target")
    return candidates.groupBy("node").agg(target, F.count("*").alias("n"))


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    remapped = edges
    for endpoint in ("a", "b"):
        targets = merge_targets.toDF(endpoint, f"new_{endpoint}", "n")
        remapped = salted_join(
            remapped, targets.drop("n"), [endpoint], ["a", "b"], counts=targets
        )
    return (
        remapped.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
