"""Resolve parent-child hierarchies of any depth, handling missing parents and cycles.

Uses pointer jumping: each iteration doubles the distance traversed, so a depth of d takes about
log2(d) iterations over one row per node. The transitive closure is never built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.functions.columns import alias_columns
from changeledger.operators.joins import lookup_join
from changeledger.runtime import materialize


def resolve_hierarchy(
    nodes: DataFrame, node_col: str, parent_col: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Follow `parent_col` from each node to its root. `nodes` must be unique on `node_col`.

    Keeps all columns and adds:

    - `outcome`: 'top' if the path ends at a node with a null parent, 'missing' if it ends at a node
      whose parent does not exist, and 'cycle' if it never ends;
    - `root_id` and `depth`: the path's last node and the distance to it, both null for 'cycle';
    - `on_cycle`: whether the node itself is part of a cycle;
    - `total_<measure>` for each of the non-null `measures`: its sum over the node and all of its
      descendants, each counted once.
    """
    total_cols = [f"total_{measure}" for measure in measures]
    state = materialize(_init_traversal(nodes, node_col, parent_col, measures))
    target_count = None

    # The set of jump targets shrinks until only nodes on cycles remain.
    while True:
        state = materialize(_jump_pointers(state, node_col, total_cols))
        previous_count = target_count
        target_count, relabelled_count = state.agg(
            F.count_if("on_cycle"), F.count_if(F.col("on_cycle") & F.col("_relabelled"))
        ).first()
        if target_count in (0, previous_count) and not relabelled_count:
            break

    if total_cols and target_count:
        state = _aggregate_cycles(state, measures)
    return state.select(
        *nodes.columns,
        *alias_columns(
            outcome=F.coalesce("_end.outcome", F.lit("cycle")),
            root_id="_end.root_id",
            depth=F.when(F.isnotnull("_end"), F.col("_depth").cast("int")),
        ),
        "on_cycle",
        *total_cols,
    )


def _init_traversal(
    nodes: DataFrame, node_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    parent_lookup = nodes.select(
        *alias_columns(**{parent_col: node_col}, _ancestor=node_col)
    )
    is_root = F.isnull("_ancestor")
    outcome = F.when(F.isnull(parent_col), "top").otherwise("missing")
    return lookup_join(nodes, parent_lookup, parent_col).withColumns(
        {
            "_end": F.when(
                is_root, F.struct(*alias_columns(root_id=node_col, outcome=outcome))
            ),
            "_depth": (~is_root).cast("long"),
            "_label": F.col(node_col),
            **{f"total_{measure}": F.col(measure) for measure in measures},
        }
    )


def _jump_pointers(state: DataFrame, node_col: str, total_cols: list[str]) -> DataFrame:
    """Advance each pointer to its ancestor's ancestor, and roll totals up to the ancestor."""
    ancestors = state.select(
        *alias_columns(
            _ancestor=node_col, _above=F.struct("_ancestor", "_end", "_depth", "_label")
        )
    )
    # Tolerate overflow: totals on a cycle grow with every iteration and are replaced afterwards.
    rollup = F.struct(
        F.count("*"), *(F.try_sum(total).alias(total) for total in total_cols)
    )
    descendant_totals = state.groupBy(F.col("_ancestor").alias(node_col)).agg(
        rollup.alias("_below")
    )
    updated_totals = {
        total: F.try_add(total, F.coalesce(f"_below.{total}", F.lit(0)))
        for total in total_cols
    }
    return (
        lookup_join(
            lookup_join(state, descendant_totals, node_col), ancestors, "_ancestor"
        )
        .withColumns(
            {
                "_ancestor": F.col("_above._ancestor"),
                "_end": F.coalesce("_end", "_above._end"),
                "_depth": F.col("_depth") + F.coalesce("_above._depth", F.lit(0)),
                # Minimum node ID on the path so far; used to identify the cycle at convergence.
                "_label": F.least("_label", "_above._label"),
                "_relabelled": F.col("_above._label") < F.col("_label"),
                "_cycle": F.col("_above._label"),
                "on_cycle": F.isnotnull("_below"),
                **updated_totals,
            }
        )
        .drop("_above", "_below")
    )


def _aggregate_cycles(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Set each cycle node's totals to the sum over its cycle and all of the cycle's descendants."""
    sums = F.struct(*(F.sum(measure).alias(measure) for measure in measures))
    cycle_totals = (
        state.filter(F.isnull("_end")).groupBy("_cycle").agg(sums.alias("_sums"))
    )
    return lookup_join(
        state, cycle_totals, "_cycle", where=F.col("on_cycle")
    ).withColumns(
        {
            f"total_{name}": F.coalesce(f"_sums.{name}", f"total_{name}")
            for name in measures
        }
    )
