"""Behavioural segmentation of borrowers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_pop,
)

from duebook.functions.delinquency import is_active, lateness
from duebook.functions.numbers import safe_divide, to_units
from duebook.sources.scratch import materialize
from duebook.sources.warehouse import Source, Warehouse

FEATURES = ("log_orders", "log_principal", "open_share", "late_share")


def borrower_clusters(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 5,
    starts: int = 1,
    seed: int = 0
) -> DataFrame:
    """Cluster borrowers by borrowing frequency, amount borrowed and repayment behaviour.

    Runs k-means on the standardized features ``starts`` times and keeps the model with the lowest training cost.
    Clusters are numbered in ascending order of their centroid's ``late_share``.
    """
    borrower_features = (
        Warehouse(spark, source)["repayments"]
        .filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            log(count_distinct("order_id")).alias("log_orders"),
            log1p(greatest(to_units(F.sum("principal_cents")), lit(0.0))).alias(
                "log_principal"
            ),
            safe_divide(count_if(is_active()), count("*")).alias("open_share"),
            safe_divide(count_if(lateness() >= 1), count("*")).alias("late_share"),
        )
    )
    borrowers = materialize(borrower_features)
    feature_stats = borrowers.agg(
        *[array(avg(name), stddev_pop(name)).alias(name) for name in FEATURES]
    ).first()
    if borrowers.isEmpty():
        return borrowers.withColumn("cluster_id", lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = feature_stats[name]
        return (col(name) - mean) / (stddev or 1.0)

    vectorized = borrowers.withColumn(
        "features", array_to_vector(array(*map(standardize, FEATURES)))
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(k=clusters, maxIter=100, tol=1e-2, solver="row")
    models = [kmeans.setSeed(seed + run).fit(vectorized) for run in range(starts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = best_model.clusterCenters()
    cluster_order = sorted(
        range(len(centroids)),
        key=lambda index: centroids[index][FEATURES.index("late_share")],
    )
    cluster_id = array_position(lit(cluster_order), col("prediction")) - 1
    return best_model.transform(vectorized).select(
        "user_id", *FEATURES, cluster_id.cast("int").alias("cluster_id")
    )
