"""Link analysis of customers and the devices they applied from."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from duebook.functions.payload import extract_device_key
from duebook.operators.balances import get_defaulters
from duebook.operators.decisions import extract_device_links
from duebook.operators.distances import find_nearest_origins
from duebook.operators.graph import find_connected_components
from duebook.operators.joins import join_skewed
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Source, Warehouse


def shared_device_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers in rings (connected components of the shared-device graph) with ring size and default count."""
    tables = Warehouse(spark, source)
    edges = materialize(extract_device_links(tables["decision_log"]))
    ring_members = find_connected_components(
        edges, "user_id", "device_key"
    ).withColumnRenamed("group_id", "ring_id")
    # All users of a device are in the same ring, so attributing it to the lowest user_id counts it once per ring.
    device_counts = (
        edges.groupBy("device_key")
        .agg(F.min("user_id").alias("user_id"))
        .groupBy("user_id")
        .count()
    )
    ring_stats = (
        ring_members.join(device_counts, "user_id", "left")
        .join(get_defaulters(tables["repayments"]), "user_id", "left")
        .groupBy("ring_id")
        .agg(
            count("*").alias("ring_users"),
            F.sum("count").alias("ring_devices"),
            count("in_default").alias("ring_dpd30_users"),
        )
    )
    return join_skewed(ring_members, ring_stats, ["ring_id"]).select(
        "user_id", *ring_stats.columns
    )


def default_proximity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest defaulter and the distance in shared-device hops for customers not in default."""
    tables = Warehouse(spark, source)
    edges = materialize(extract_device_links(tables["decision_log"]))
    distances = find_nearest_origins(
        edges, get_defaulters(tables["repayments"]), "user_id", "device_key"
    )
    return distances.filter(col("hops") > 0).select(
        "user_id", "hops", col("origin").alias("nearest_defaulter")
    )


def approx_frequent_devices(
    spark: SparkSession, source: Source, *, min_share: float = 0.002
) -> DataFrame:
    """Return devices used in at least ``min_share`` of decisions with a device key, e.g. kiosks and application farms.

    An approximation would suffice, but the counts are exact. The cost is dominated by parsing the payloads, which
    happens once; only a short key and a count per device are shuffled.
    """
    device_counts = (
        Warehouse(spark, source)["decision_log"]
        .groupBy(extract_device_key().alias("device_key"))
        .agg(count("*").alias("log_rows"))
        # Null out the empty key's count: a filter would be pushed down to the scan and parse each payload twice.
        .withColumn("log_rows", when(col("device_key") != "", col("log_rows")))
    )
    with_total = device_counts.withColumn(
        "total_rows", device_counts.agg(F.sum("log_rows")).scalar()
    )
    return with_total.filter(col("log_rows") / col("total_rows") >= min_share)
