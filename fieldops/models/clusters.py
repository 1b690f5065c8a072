"""Cluster exchanges by fault type distribution for maintenance planning."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from fieldops.domain import FAULT_TYPES
from fieldops.functions.draws import DEFAULT_SEED
from fieldops.sources.scratch import materialize
from fieldops.sources.tables import Tables

# k-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3

_SHARE_COLUMNS = [f"share_{i}" for i in range(len(FAULT_TYPES))]


def _compute_fault_shares(tables: Tables) -> DataFrame:
    fault_type = col("fault_type")
    shares = (count_if(fault_type == value) / F.count("*") for value in FAULT_TYPES)
    return (
        tables.read_once("fact_fault_tickets", "exchange_id", "fault_type")
        .filter(fault_type.isin(*FAULT_TYPES))
        .groupBy("exchange_id")
        .agg(F.count("*"), *shares)
        .toDF("exchange_id", "tickets", *_SHARE_COLUMNS)
        .join(tables.read("dim_exchanges"), "exchange_id", "semi")
    )


def _best_model(points: DataFrame, clusters: int, seed: int) -> KMeansModel:
    estimators = (
        KMeans(k=clusters, seed=seed + i, maxIter=100, weightCol="exchanges")
        for i in range(NUM_INITIALIZATIONS)
    )
    return min(
        (kmeans.fit(points) for kmeans in estimators),
        key=lambda m: m.summary.trainingCost,
    )


def _find_outliers(
    points: DataFrame, model: KMeansModel, count: int
) -> list[list[float]]:
    """Return the fault shares of the ``count`` points farthest from their centroids.

    The point nearest each centroid is excluded, so reassigning outliers never empties a cluster.
    """
    centroid = lit([center.tolist() for center in model.clusterCenters()])[
        col("prediction")
    ]
    squared_dist = sum(
        (col(share) - centroid[i]) ** 2 for i, share in enumerate(_SHARE_COLUMNS)
    )
    point = struct(squared_dist.alias("squared"), array(_SHARE_COLUMNS).alias("shares"))
    assignments = model.transform(points).select("prediction", point.alias("point"))
    nearest = assignments.groupBy("prediction").agg(F.min("point").alias("point"))
    farthest = assignments.join(nearest, ["prediction", "point"], "anti").orderBy(
        desc("point")
    )
    return [row.point.shares for row in farthest.take(count)]


def _with_cluster(df: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add each row's cluster as ``prediction``, filling empty clusters with the farthest points."""
    features = array_to_vector(array(_SHARE_COLUMNS))
    points = materialize(
        df.groupBy(_SHARE_COLUMNS).agg(F.count("*").alias("exchanges"))
    )
    if points.count() <= clusters:
        return df.withColumn("prediction", array(_SHARE_COLUMNS))
    points = points.withColumn("features", features)
    model = _best_model(points, clusters, seed)
    cluster = col("prediction")
    if num_empty := clusters - sum(map(bool, model.summary.clusterSizes)):
        for new_id, shares in enumerate(
            _find_outliers(points, model, num_empty), start=clusters
        ):
            cluster = when(array(_SHARE_COLUMNS) == lit(shares), new_id).otherwise(
                cluster
            )
    return model.transform(df.withColumn("features", features)).withColumn(
        "prediction", cluster
    )


def cluster_exchanges_by_fault_mix(
    spark: SparkSession, location: str, clusters: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster exchanges by fault type shares and compute each one's distance to its centroid.

    Clusters are numbered in order of their lowest exchange id.
    """
    clustered_df = _with_cluster(
        materialize(_compute_fault_shares(Tables(spark, location))), clusters, seed
    )
    centroids = (
        clustered_df.groupBy("prediction")
        .agg(
            F.min("exchange_id").alias("lowest"),
            *(avg(s).alias(f"mean_{s}") for s in _SHARE_COLUMNS),
        )
        .withColumn(
            "cluster_id", row_number().over(Window.orderBy("lowest")).cast("bigint")
        )
    )
    squared_dist = sum(
        (col(share) - col(f"mean_{share}")) ** 2 for share in _SHARE_COLUMNS
    )
    return clustered_df.join(broadcast(centroids), "prediction").select(
        "exchange_id", "tickets", "cluster_id", sqrt(squared_dist).alias("distance")
    )
