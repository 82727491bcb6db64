"""Exact shortest-path distances in a bipartite graph of members (customers) and hubs (devices).

A breadth-first search needs as many iterations as the longest chain has members. Chains are therefore first contracted
into single weighted edges by pointer doubling, in a number of iterations logarithmic in their length. The search then
runs only over *junctions*: the origins, and the members at which the graph branches or ends. Members inside a chain
derive their distance from its two endpoints.

Large hubs are never expanded into member pairs. Each iteration is materialized with one write to shared storage, which
truncates the lineage and limits recomputation after an executor loss to the current iteration.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from duebook.operators.joins import (
    get_broadcast_threshold,
    find_hot_keys_from_counts,
    find_hot_keys,
    join_skewed,
    union_by_name,
)
from duebook.sources.scratch import ScratchTable, materialize

# Estimated size of a broadcast row: a hub name, an id and a distance.
_ROW_BYTES = 150


def find_nearest_origins(
    edges: DataFrame, origins: DataFrame, member_col: str, hub_col: str
) -> DataFrame:
    """Return each member reachable from ``origins`` with its nearest ``origin`` and the number of ``hops`` to it.

    Ties resolve to the smallest origin. ``edges`` must contain distinct (member, hub) pairs and ``origins`` distinct
    members, which are returned with 0 hops. There is no limit on the number of hops.
    """
    edges = edges.select(col(member_col).alias("member"), col(hub_col).alias("hub"))
    initial_routes = materialize(
        origins.select(member_col, lit(0), member_col).toDF("member", "hops", "origin")
    )
    hub_aggs = [
        count("*").alias("members"),
        F.min("member").alias("low"),
        F.max("member").alias("high"),
    ]
    shared_hubs = materialize(
        edges.groupBy("hub").agg(*hub_aggs).filter(col("members") > 1)
    )
    pairs = shared_hubs.filter(col("members") == 2).select("low", "high")
    large_hubs = shared_hubs.filter(col("members") > 2)
    large_hub_edges = join_skewed(
        edges,
        large_hubs.select("hub"),
        ["hub"],
        "left_semi",
        find_hot_keys_from_counts(large_hubs, ["hub"], "members"),
    )
    large_hub_edges = materialize(large_hub_edges)

    walks = _walk_to_junctions(
        pairs, stops=union_by_name([initial_routes, large_hub_edges]).select("member")
    )
    junction_routes = materialize(
        _select_shortest_routes(
            union_by_name(
                [
                    initial_routes,
                    _search_shortest_paths(
                        _build_junction_links(walks, large_hub_edges), initial_routes
                    ),
                ]
            )
        )
    )
    reachable_walks = join_skewed(
        walks, junction_routes.withColumnRenamed("member", "end"), ["end"]
    )
    chain_routes = reachable_walks.select(
        col("start").alias("member"), _increment_hops(), "origin"
    )
    return _select_shortest_routes(
        union_by_name([junction_routes, chain_routes])
    ).withColumnRenamed("member", member_col)


def _increment_hops() -> Column:
    return (col("hops") + col("length")).alias("hops")


def _select_shortest_routes(
    routes: DataFrame, key: str = "member", *extra_cols: str
) -> DataFrame:
    return (
        routes.groupBy(key)
        .agg(F.min(struct("hops", "origin", *extra_cols)).alias("best"))
        .select(key, "best.*")
    )


def _walk_to_junctions(pairs: DataFrame, stops: DataFrame) -> DataFrame:
    """Follow each pair in both directions to the next junction, returning the ``start``, ``end`` and ``length``.

    A walk passes through members that have exactly two neighbours and are not in ``stops``. While a walk is active,
    ``onward`` is the next member after its ``end``, and each iteration appends the walk that continues in that
    direction (pointer doubling).
    """
    directed_edges = union_by_name(
        [pairs.toDF("start", "first"), pairs.toDF("first", "start")]
    ).distinct()
    neighbour_aggs = [F.min("start").alias("one"), F.max("start").alias("other")]
    is_interior = ((count("*") == 2) & (count("start") == 2)).alias("passable")
    interior_members = (
        union_by_name([directed_edges, stops.toDF("first")])
        .groupBy("first")
        .agg(*neighbour_aggs, is_interior)
        .filter("passable")
    )
    next_member = when(col("one") == col("start"), col("other")).otherwise(col("one"))
    initial_walks = join_skewed(
        directed_edges, interior_members, ["first"], "left"
    ).select(
        "start",
        "first",
        col("first").alias("end"),
        next_member.alias("onward"),
        lit(1).alias("length"),
    )

    walks = ScratchTable(initial_walks)
    active_walks = walks.rows.filter(isnotnull("onward"))
    active_count = active_walks.count()
    previous_count = None
    # The count only stalls when all remaining walks are on cycles without a junction, which no origin can reach.
    while active_count and active_count != previous_count:
        continuations = union_by_name(
            [active_walks, walks.with_appended().filter(isnull("onward"))]
        )
        joined = active_walks.join(
            continuations.toDF("end", "onward", "far_end", "far_onward", "rest"),
            ["end", "onward"],
        )
        extended_walks = joined.select(
            "start", "first", "far_end", "far_onward", col("length") + col("rest")
        )
        observation = Observation()
        appended = walks.append(
            extended_walks.toDF(*initial_walks.columns).observe(
                observation, count("onward").alias("left")
            )
        )
        active_walks, active_count, previous_count = (
            appended.filter(isnotnull("onward")),
            observation.get["left"],
            active_count,
        )
    return (
        walks.with_appended().filter(isnull("onward")).select("start", "end", "length")
    )


def _build_junction_links(walks: DataFrame, large_hub_edges: DataFrame) -> DataFrame:
    """Return the contracted graph's edges as ``member``, ``hub`` and ``length``, the cost of crossing the hub.

    The shortest chain between two junctions is represented as a synthetic hub.
    """
    walks_by_endpoints = walks.groupBy(
        least("start", "end").alias("low"), greatest("start", "end").alias("high")
    )
    # Walks end only at junctions, so if they exist in both directions, both endpoints are junctions.
    chains = walks_by_endpoints.agg(
        F.min("length").alias("length"),
        (F.min("end") != F.max("end")).alias("both_ways"),
    )
    chain_edges = chains.filter("both_ways").withColumn(
        "member", explode(array("low", "high"))
    )
    all_edges = union_by_name(
        [large_hub_edges.withColumn("length", lit(1)), chain_edges]
    )
    return all_edges.select(
        "member", struct("hub", "low", "high").alias("hub"), "length"
    )


def _search_shortest_paths(edges: DataFrame, initial_routes: DataFrame) -> DataFrame:
    """Run frontier-based Bellman-Ford, returning candidate routes that include the shortest to each reachable member.

    Each iteration expands the frontier: the members whose route is ``fresh``. A member closer than the entire frontier
    is settled, and the edges of settled members are pruned whenever over half of the remaining edges have been visited.
    """
    edges = ScratchTable(edges)
    hot_keys = {
        key: broadcast(materialize(find_hot_keys(edges.rows, [key])))
        for key in ("member", "hub")
    }
    degrees = edges.rows.groupBy("member").agg(count("*").alias("degree"))
    active_edges = ScratchTable(
        join_skewed(edges.rows, degrees, ["member"], hot=hot_keys["member"])
    )
    routes = ScratchTable(
        initial_routes.withColumn("fresh", lit(True)).join(degrees, "member")
    )
    edges.discard()

    def join_active_edges(df: DataFrame, key: str, max_rows: int) -> DataFrame:
        if max_rows * _ROW_BYTES <= get_broadcast_threshold(df.sparkSession):
            return active_edges.rows.join(broadcast(df), key)
        return join_skewed(active_edges.rows, df, [key], hot=hot_keys[key])

    in_frontier = col("fresh")
    frontier_aggs = [
        F.sum(when(in_frontier, col("degree"))).alias("links"),
        F.min(when(in_frontier, col("hops"))).alias("hops"),
    ]
    active_edge_count, max_edge_length = active_edges.rows.agg(
        count("*"), F.max("length")
    ).first()
    latest_routes = routes.rows
    frontier_edge_count = routes.rows.agg(F.sum("degree")).first()[0]
    visited_edge_count = min_hops = 0
    while frontier_edge_count:
        frontier_edges = join_active_edges(
            latest_routes.filter(in_frontier).select("member", "hops", "origin"),
            "member",
            frontier_edge_count,
        )
        hub_routes = _select_shortest_routes(
            frontier_edges.select("hub", _increment_hops(), "origin"), "hub"
        )
        candidate_routes = join_active_edges(
            hub_routes, "hub", frontier_edge_count
        ).withColumn("fresh", lit(True))
        existing_routes = latest_routes.filter(col("hops") >= min_hops).withColumn(
            "fresh", lit(False)
        )
        frontier_stats = Observation()
        best_routes = _select_shortest_routes(
            union_by_name([candidate_routes, existing_routes]),
            "member",
            "fresh",
            "degree",
        )
        latest_routes = routes.append(
            best_routes.observe(frontier_stats, *frontier_aggs)
        )
        visited_edge_count = visited_edge_count + frontier_edge_count
        frontier_edge_count = frontier_stats.get["links"]

        # Members closer than min_hops cannot be revisited: their edges are pruned, or too short to reach the frontier.
        if frontier_edge_count and 2 * visited_edge_count > active_edge_count:
            min_hops = frontier_stats.get["hops"]
            stale_edges = active_edges
            settled_members = (
                routes.with_appended().filter(col("hops") < min_hops).select("member")
            )
            active_edges = ScratchTable(
                join_skewed(
                    active_edges.rows,
                    settled_members,
                    ["member"],
                    "left_anti",
                    hot_keys["member"],
                )
            )
            stale_edges.discard()
            active_edge_count = active_edges.rows.count()
            visited_edge_count = 0
        elif frontier_edge_count:
            min_hops = max(min_hops, frontier_stats.get["hops"] - max_edge_length)
    active_edges.discard()
    return routes.with_appended().filter(in_frontier).select("member", "hops", "origin")
