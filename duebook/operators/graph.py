"""Exact connected components of members (customers) linked through hubs (devices).

The input is a bipartite graph of distinct (member, hub) pairs. Member-to-member pairs are never enumerated, so the
row count stays linear even for a hub with millions of members. Each step is checkpointed to shared storage, which
truncates the lineage and limits recomputation after an executor failure to the current step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from duebook.operators.joins import find_hot_keys_from_counts, join_skewed
from duebook.sources.scratch import ScratchTable


def filter_shared_links(links_df: DataFrame, hub_col: str) -> DataFrame:
    """Return the links whose hub has multiple members. Most hubs have only one and add no connections."""
    shared_hubs_df = links_df.groupBy(hub_col).count().filter(col("count") > 1)
    return join_skewed(
        links_df,
        shared_hubs_df.select(hub_col),
        [hub_col],
        "left_semi",
        find_hot_keys_from_counts(shared_hubs_df, [hub_col], "count"),
    )


def find_connected_components(
    links_df: DataFrame, member_col: str, hub_col: str
) -> DataFrame:
    """Return one row per member who shares a hub, with ``group_id`` set to the smallest member of their component.

    Edges point from a ``high`` member to a ``low`` one. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), are repeated until every component is a star rooted at its
    smallest member. They shorten paths geometrically and never increase the edge count.
    """
    hub_stats_df = links_df.groupBy(hub_col).agg(
        F.min(member_col).alias("low"), count("*").alias("members")
    )
    shared_hubs_df = hub_stats_df.filter(col("members") > 1).drop("members")
    initial_edges_df = join_skewed(links_df, shared_hubs_df, [hub_col]).select(
        col(member_col).alias("high"), "low"
    )
    edges = ScratchTable(initial_edges_df.filter(col("high") != col("low")))

    converged = False
    while not converged:
        large_star_edges = ScratchTable(_large_star(edges.rows))
        edges.discard()
        edges = ScratchTable(_small_star(large_star_edges.rows))
        converged = (
            large_star_edges.rows.unionByName(edges.rows).filter("moved").isEmpty()
        )
        large_star_edges.discard()

    leaves_df = edges.rows.select(
        col("high").alias(member_col), col("low").alias("group_id")
    )
    roots_df = (
        leaves_df.select("group_id").distinct().withColumn(member_col, col("group_id"))
    )
    return leaves_df.unionByName(roots_df)


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace the ``low`` vertex of each edge with that vertex's minimum neighbour, if it has a lower one."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return join_skewed(
        edges_df.select("high", "low"), min_neighbours_df, ["low"], "left"
    ).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each member's edge to its minimum neighbour and reconnect its other lower neighbours to that minimum."""
    is_moved = col("low") != col("lowest")
    rewired_df = join_skewed(
        edges_df.select("high", "low"), _get_min_neighbours(edges_df), ["high"]
    ).select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        is_moved.alias("moved"),
    )
    return rewired_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
