"""Cluster series by weekly demand profile, so that they can share models and capacity rules."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    zip_with,
)

from demandloom.operators.daily import daily_demand
from demandloom.schema import DAY, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, stage
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_history

MIN_DAYS_PER_WEEKDAY = 4


def compute_weekly_shapes(daily_df: DataFrame) -> DataFrame:
    """Compute each series' ``shape``: its Monday-to-Sunday medians, normalized by their mean.

    Series are excluded unless every weekday has enough observations and a positive median.
    """
    weekday_df = (
        daily_df.repartition(*KEYS)
        .groupBy(*KEYS, F.weekday(DAY).alias("day_of_week"))
        .agg(count("*").alias("n"), F.median(DEMAND).alias("typical"))
        .filter((col("n") >= MIN_DAYS_PER_WEEKDAY) & (col("typical") > 0))
    )
    weekday_medians = sort_array(collect_list(struct("day_of_week", "typical")))[
        "typical"
    ]
    return (
        weekday_df.groupBy(*KEYS)
        .agg(weekday_medians.alias("week"), avg("typical").alias("mean"))
        .filter(size("week") == 7)
        .select(
            *KEYS, transform("week", lambda median: median / col("mean")).alias("shape")
        )
    )


def fit_centroids(
    shapes_df: DataFrame, n_clusters: int = 4, n_init: int = 3
) -> list[list[float]]:
    """Fit k-means with ``n_init`` seeds and return the centroids of the lowest-cost model."""
    distinct_shapes = shapes_df.select("shape").distinct().take(n_clusters + 1)
    if len(distinct_shapes) <= n_clusters:
        return sorted(row.shape for row in distinct_shapes)
    features_df = shapes_df.select(array_to_vector(col("shape")).alias("features"))
    models: list[KMeansModel] = [
        KMeans(k=n_clusters, maxIter=200, tol=1e-6, seed=seed).fit(features_df)
        for seed in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def assign_clusters(shapes_df: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centroid to training or unseen series."""
    distances = transform(
        lit(centroids).cast("array<array<double>>"),
        lambda centroid: aggregate(
            zip_with(centroid, "shape", lambda c, s: (c - s) * (c - s)),
            lit(0.0),
            try_add,
        ),
    )
    cluster_id = array_position(distances, array_min(distances)).cast("int") - 1
    return shapes_df.withColumn("cluster_id", cluster_id)


def load_centroids(spark: SparkSession, output: str) -> list[list[float]]:
    """Load the centroids saved by ``cluster_weekly_shapes``, ordered by cluster id."""
    rows = StoredTable(spark, f"{output}/centres").read().collect()
    return [row.centres for row in sorted(rows)]


def cluster_weekly_shapes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit up to four clusters; return the shape, cluster id and centroid per series and weekday."""
    shapes_df = stage(
        compute_weekly_shapes(daily_demand(read_history(spark, data_dir)))
    )
    clustered_df = assign_clusters(shapes_df, fit_centroids(shapes_df))
    mean_shape = array(*[avg(get("shape", weekday)) for weekday in range(7)])
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output, 'cluster_weekly_shapes')}/centres",
    )
    centroids_df = table.replace(
        clustered_df.groupBy("cluster_id").agg(mean_shape.alias("centres"))
    )
    return (
        clustered_df.join(centroids_df, "cluster_id", "left")
        .select(
            *KEYS,
            posexplode("shape").alias("day_of_week", "shape"),
            "cluster_id",
            "centres",
        )
        .withColumn("centre", get("centres", "day_of_week"))
        .drop("centres")
    )
