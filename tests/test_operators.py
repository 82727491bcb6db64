"""Compare the generic operators' large-table code paths with plain Spark or brute-force implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import count, islice, pairwise
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    isnotnull,
    row_number,
    spark_partition_id,
    when,
)

from duebook.operators.distances import find_nearest_origins
from duebook.operators.graph import find_connected_components
from duebook.operators.joins import (
    can_broadcast,
    find_hot_keys,
    join_many_to_many,
    join_skewed,
)
from duebook.operators.ranking import top_n_per_group, rank_within_groups, sort_salted
from duebook.operators.running import join_as_of, with_preceding_aggregates
from duebook.session import session_settings
from duebook.sources.scratch import ScratchTable
from tests.support import collect_rows


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: a third with key 0, a third with a null key, and the rest with unique keys."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(3_000).select(
        key.alias("key"), "id", (col("id") * 7_919 % 400 - 200).alias("position")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, large_scale, skewed, how):
    lookup_rows = [(0, "a"), (0, "a"), (0, "b"), (4, "c"), (5, "d"), (None, "e")]
    lookup = spark.createDataFrame(lookup_rows, "key long, v string")
    assert collect_rows(join_skewed(skewed, lookup, ["key"], how)) == collect_rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, large_scale, skewed
):
    lookup = spark.range(3_000).select(col("id").alias("key"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        row_counts = Counter(
            collect_rows(
                join_skewed(skewed, lookup, ["key"], "left").select(
                    spark_partition_id()
                )
            )
        )
    assert max(row_counts.values()) < 450


@pytest.mark.parametrize("hot_side", [0, 1])
def test_many_to_many_join_distributes_hot_key_on_either_side(
    spark, large_scale, skewed, hot_side
):
    small_df = spark.createDataFrame(
        [(0, "a"), (0, "a"), (4, "c"), (5, "d"), (None, "e")], "key long, v string"
    )
    left, right = (small_df, skewed) if hot_side else (skewed, small_df)
    joined = join_many_to_many(left, right, ["key"])
    assert collect_rows(joined) == collect_rows(left.join(right, "key"))
    assert (
        max(Counter(collect_rows(joined.select(spark_partition_id()))).values()) < 900
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, large_scale):
    duplicates = spark.range(3_000, numPartitions=30).select(
        (col("id") * 0).alias("key")
    )
    joined = join_skewed(
        duplicates, spark.range(5).withColumnRenamed("id", "key"), ["key"]
    )
    row_counts = Counter(collect_rows(joined.select(spark_partition_id())))
    assert (len(row_counts), row_counts.total()) == (3, 3_000)


def simulate_executor_loss(spark):
    """Unregister the executor's shuffle output, as the scheduler does, so that unfinished work must recompute it."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("operator", ["join", "sort"])
def test_salting_does_not_drop_or_duplicate_rows_after_executor_loss(
    spark, large_scale, skewed, operator
):
    df = skewed.repartition(4, "id").select("key", "position")
    lookup = spark.range(3_000).select(col("id").alias("key"))
    result = (
        join_skewed(df, lookup, ["key"], "left")
        if operator == "join"
        else sort_salted(df, "key")
    )
    row_iterator = result.toLocalIterator()  # Fetches one partition at a time
    rows_before_loss = list(islice(row_iterator, 10))
    simulate_executor_loss(spark)
    assert Counter([*rows_before_loss, *row_iterator]) == Counter(df.collect())


def test_only_keys_above_size_threshold_are_hot(large_scale, skewed):
    assert collect_rows(find_hot_keys(skewed, ["key"])) == [(None, 200), (0, 200)]


def test_broadcast_requires_small_size_estimate(spark):
    assert can_broadcast(spark.range(1_000))
    assert not can_broadcast(spark.range(10**9))


def test_blockwise_running_aggregates_match_single_window(large_scale, skewed):
    df = skewed.withColumn("amount", when(col("id") % 5 > 0, col("id")))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumns(
        {
            "amount_before": F.sum("amount").over(preceding_window),
            "id_before": F.max("id").over(preceding_window),
        }
    )
    result = with_preceding_aggregates(
        df, ["key"], "position", {"amount": F.sum, "id": F.max}, block_size=7
    )
    assert collect_rows(result, *expected.columns) == collect_rows(expected)


def test_as_of_join_includes_equal_timestamps_and_excludes_later_ones(
    spark, large_scale
):
    noon = datetime(2018, 1, 1, 12)
    just_after = noon.replace(microsecond=1)
    next_year = noon.replace(year=2019)
    history_rows = [
        (1, noon, 1),
        (1, noon, 2),
        (1, just_after, 3),
        (1, None, 4),
        (None, noon, 5),
    ]
    history = spark.createDataFrame(history_rows, "k int, at timestamp_ntz, v int")
    probes = [
        (1, noon.replace(hour=11)),
        (1, noon),
        (1, next_year),
        (1, None),
        (None, next_year),
        (2, next_year),
    ]
    df = spark.createDataFrame(
        [(n, *probe) for n, probe in enumerate(probes)], "n int, k int, t timestamp_ntz"
    )
    joined = join_as_of(df, history, "k", "t", "at")
    assert [v for _, v in collect_rows(joined, "n", "v")] == [
        None,
        2,
        3,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_rank_within_groups_matches_single_window(large_scale, skewed, keys):
    df = skewed.filter(isnotnull("key"))
    order_by = [desc("position"), asc("id")]
    window = Window.partitionBy(*keys)
    expected = df.select(
        "*", row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert collect_rows(rank_within_groups(df, keys, order_by)) == collect_rows(
        expected
    )


def test_top_n_per_group(skewed):
    result = top_n_per_group(skewed.filter(col("key") <= 1), ["key"], [desc("id")], 2)
    assert collect_rows(result, "key", "id") == [(0, 2_994), (0, 2_997), (1, 1)]


def build_adjacency(edges):
    nodes_by_hub = defaultdict(set)
    neighbours = defaultdict(set)
    for node, hub in edges:
        nodes_by_hub[hub].add(node)
    for node, hub in edges:
        neighbours[node] |= nodes_by_hub[hub] - {node}
    return neighbours


def compute_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def generate_skewed_edges(chain_length):
    """Generate random edges, a hub with 200 nodes, and a chain with node IDs in random order."""
    rng = random.Random(5)
    chain = rng.sample(range(1_000, 9_000), chain_length)
    edges = {(rng.randrange(-50, 100), f"r{rng.randrange(110)}") for _ in range(150)}
    edges |= {(node, "kiosk") for node in range(95, 295)}
    edges |= {
        (node, f"c{index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    }
    return sorted(edges), chain


def test_connected_components_match_bfs(spark):
    edges, _ = generate_skewed_edges(chain_length=300)
    neighbours = build_adjacency(edges)
    connected_nodes = sorted(node for node, adjacent in neighbours.items() if adjacent)
    expected = [
        (node, min(compute_distances(node, neighbours))) for node in connected_nodes
    ]
    assert (
        collect_rows(
            find_connected_components(
                spark.createDataFrame(edges, "m long, h string"), "m", "h"
            )
        )
        == expected
    )


def assert_nearest_origins(spark, edges, origins):
    neighbours, expected = build_adjacency(edges), {}
    for origin in origins:
        for node, hops in compute_distances(origin, neighbours).items():
            expected[node] = min(expected.get(node, (hops, origin)), (hops, origin))
    result = find_nearest_origins(
        spark.createDataFrame(edges, "m long, h string"),
        spark.createDataFrame(zip(origins), "m long"),
        "m",
        "h",
    )
    assert collect_rows(result, "m", "hops", "origin") == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def make_chain_edges(*chains):
    """For each (start, end, hops), build the edges that connect the endpoints through new intermediate nodes."""
    new_node_ids, edges = count(10_000), []
    for start, end, hops in chains:
        for pair in pairwise([start, *islice(new_node_ids, hops - 1), end]):
            edges += [(node, f"c{len(edges)}") for node in pair]
    return edges


def test_nearest_origins_match_bfs(spark):
    edges, chain = generate_skewed_edges(chain_length=25)
    assert_nearest_origins(spark, edges, [chain[0], -7, 3, 40, 200, 201, 99_999])


def test_chain_contraction_preserves_distances_and_tie_breaking(spark, large_scale):
    shortcut_paths = [
        (1, 4, 7),
        (1, 2, 1),
        (2, 3, 1),
        (3, 4, 1),
        (2, 5, 1),
        (3, 6, 1),
        (4, 7, 2),
    ]
    tied_paths = [(21, 22, 4), (20, 23, 2), (23, 22, 2), (23, 24, 1), (22, 25, 3)]
    parallel_paths_and_loop = [
        (30, 31, 5),
        (30, 31, 2),
        (31, 31, 6),
        (31, 32, 1),
        (31, 32, 1),
    ]
    cycles = [(40, 40, 7), (50, 50, 8), (60, 60, 3)]
    edges = make_chain_edges(
        *shortcut_paths, *tied_paths, *parallel_paths_and_loop, *cycles
    )
    assert_nearest_origins(
        spark, edges + [(node, "kiosk") for node in range(32, 39)], [1, 20, 21, 30, 40]
    )


def test_150_hop_chain_converges_in_few_iterations(spark):
    with patch.object(
        ScratchTable, "append", autospec=True, side_effect=ScratchTable.append
    ) as mock_append:
        assert_nearest_origins(spark, make_chain_edges((1, 2, 150)), [1])
    assert mock_append.call_count < 25
