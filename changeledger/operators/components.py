"""Find connected components of records linked by shared values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The edge count never grows, and even a long path converges in a
number of iterations that is roughly logarithmic in its length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeledger.functions.columns import alias_columns
from changeledger.operators.joins import lookup_join
from changeledger.runtime import materialize


def find_connected_components(df: DataFrame, member: str, shared: str) -> DataFrame:
    """Group members that are connected by a shared value, directly or transitively.

    Returns `member`, `group_id` (the component's smallest member) and `group_size` for members
    connected to at least one other. Nulls do not create edges.
    """
    stars = contract_to_stars(_build_edges_to_min_member(df, member, shared))
    leaves = stars.select(*alias_columns(**{member: "high"}, group_id="low"))
    component_sizes = leaves.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = component_sizes.withColumn(member, F.col("group_id"))
    return lookup_join(leaves, component_sizes, "group_id").unionByName(roots)


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges from `high` to a smaller `low` into one star per connected component.

    Returns one row per non-root node, with the node as `high` and its component's minimum as `low`.
    """
    edges = materialize(
        edges.select("high", "low", F.lit(True).alias("moved")).distinct()
    )
    while not edges.filter("moved").isEmpty():
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select("high", "low")


def _build_edges_to_min_member(df: DataFrame, member: str, shared: str) -> DataFrame:
    # Linking to one member per value yields the same components as linking all pairs.
    member_values = (
        df.select(*alias_columns(high=member, value=shared)).dropna().distinct()
    )
    shared_values = (
        member_values.groupBy("value")
        .agg(*alias_columns(low=F.min("high"), highest=F.max("high")))
        .filter("low < highest")
    )
    return lookup_join(member_values, shared_values, "value", "inner").filter(
        "high > low"
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").select(
        "high",
        *alias_columns(low=F.coalesce("lowest", "low"), moved=F.isnotnull("lowest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_rewired = F.col("low") != F.col("lowest")
    return (
        lookup_join(edges, _find_min_neighbours(edges), "high")
        .select(
            *alias_columns(
                high=F.when(is_rewired, F.col("low")).otherwise(F.col("high")),
                low="lowest",
                moved=F.col("moved") | is_rewired,
            )
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
