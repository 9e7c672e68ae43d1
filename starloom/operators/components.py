"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Assign a `component` label to each `node` connected to another node by an edge `(a, b)`.

    Nodes are integers, and each component is labelled with one of its nodes. Each iteration maps
    every node to the lowest-hash node among itself and its neighbours, which shrinks the graph by a
    constant factor. Long chains converge in a logarithmic number of iterations, and the edges of
    high-degree nodes are aggregated map-side before the shuffle.
    """
    levels = []
    while True:
        normalised_edges = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = scratch.save_measured(
            normalised_edges.distinct(), edges=count("*")
        )
        if not metrics["edges"]:
            break
        representatives = scratch.save(_find_representatives(edges, seed=len(levels)))
        levels.append(representatives)
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, representatives)

    labels = edges.selectExpr("a AS node", "b AS leader").limit(0)
    for representatives in reversed(levels):
        labels = _relabel_nodes(representatives, "leader", labels)
    return labels.withColumnRenamed("leader", "component")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("leader")
    )
    return candidates.groupBy("node").agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    joined_df = lookup(
        df, representatives.withColumnRenamed("leader", "_label"), {column: "node"}
    )
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")
