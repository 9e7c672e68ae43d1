"""Traverse parent-child hierarchies of any depth, allowing for missing parents and cycles.

Both traversals use pointer jumping, which doubles the distance covered in each iteration, so a
chain of length n takes about log2(n) iterations. Neither materializes the transitive closure. The
input has one row per node, with the columns `node` and `parent`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    struct,
    when,
)

from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace


def find_roots(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Find each node's topmost ancestor (`top`), its `depth` below it, and the chain's `status`.

    A chain is 'rooted' if it ends at a node without a parent and 'orphaned' if it ends at one
    whose parent is unknown. If it runs into a cycle it is a 'loop', with null `top` and `depth`.
    """
    known_nodes_df = nodes.select("node", lit(True).alias("has_parent"))
    has_parent = col("has_parent").isNotNull()
    terminal_status = when(col("parent").isNull(), "rooted").when(
        ~has_parent, "orphaned"
    )
    state_df = lookup(nodes, known_nodes_df, {"parent": "node"}).select(
        "node",
        terminal_status.alias("status"),
        when(has_parent, col("parent")).otherwise(col("node")).alias("top"),
        has_parent.cast("bigint").alias("depth"),
    )

    # Depths are contiguous, so once an iteration resolves no new nodes, the rest lead into cycles.
    is_unresolved = col("status").isNull()
    prev_unresolved_count = None
    while True:
        state_df, metrics = scratch.save_measured(
            state_df, open=count_if(is_unresolved)
        )
        if metrics["open"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["open"]
        ancestors_df = state_df.select(
            "node", struct("status", "top", "depth").alias("above")
        )
        advanced_df = lookup(
            state_df.filter(is_unresolved), ancestors_df, {"top": "node"}
        ).select(
            "node", "above.status", "above.top", expr("depth + above.depth AS depth")
        )
        state_df = state_df.filter(~is_unresolved).unionByName(advanced_df)

    return state_df.select(
        "node",
        coalesce("status", lit("loop")).alias("status"),
        when(~is_unresolved, col("top")).alias("top"),
        when(~is_unresolved, col("depth")).cast("int").alias("depth"),
    )


def subtree_totals(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each node's `amount` with the `size` and `total` amount of its subtree.

    A subtree includes its root. All nodes in a cycle share one subtree, in which each counts once.
    """
    state_df = scratch.save(
        nodes.select(
            "node",
            "amount",
            col("parent").alias("jump"),
            col("node").alias("lowest"),
            lit(1).cast("bigint").alias("size"),
            col("amount").alias("total"),
        )
    )

    # The set of reached nodes shrinks as the jump distance doubles, until only cycle nodes remain.
    prev_reached_count = None
    while True:
        state_df, metrics = scratch.save_measured(
            _pointer_jump(state_df),
            reached=count_if("reached"),
            relabelled=count_if(col("reached") & col("relabelled")),
        )
        if metrics["reached"] in (0, prev_reached_count) and not metrics["relabelled"]:
            break
        prev_reached_count = metrics["reached"]

    # Repeated traversal overcounts the totals of cycle nodes. Recompute them from all nodes whose
    # `jump` points into that cycle, identifying each cycle by its minimum node id.
    on_cycle = col("reached")
    cycle_totals_df = (
        lookup(
            state_df.select("jump", "amount"),
            state_df.filter(on_cycle).select("node", "lowest"),
            {"jump": "node"},
            "inner",
        )
        .groupBy("lowest")
        .agg(count("*").alias("cycle_size"), F.sum("amount").alias("cycle_total"))
    )
    cycle_nodes_df = lookup(
        state_df.filter(on_cycle), cycle_totals_df, "lowest"
    ).selectExpr("node", "amount", "cycle_size AS size", "cycle_total AS total")
    return (
        state_df.filter(~on_cycle)
        .select(cycle_nodes_df.columns)
        .unionByName(cycle_nodes_df)
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, extending each node's subtree totals from n to 2n levels.

    `jump` is the ancestor n steps up, and `lowest` is the minimum node id on the path to it.
    """
    descendant_totals_df = state.groupBy(col("jump").alias("node")).agg(
        F.sum("size").alias("size_below"), F.sum("total").alias("total_below")
    )
    ancestors_df = state.select("node", struct("jump", "lowest").alias("above"))
    joined_df = lookup(
        state.join(descendant_totals_df, "node", "left"), ancestors_df, {"jump": "node"}
    )
    return joined_df.select(
        "node",
        "amount",
        "above.jump",
        least("lowest", "above.lowest").alias("lowest"),
        (col("size") + coalesce("size_below", lit(0))).alias("size"),
        (col("total") + coalesce("total_below", lit(0))).alias("total"),
        col("size_below").isNotNull().alias("reached"),
        (col("above.lowest") < col("lowest")).alias("relabelled"),
    )
