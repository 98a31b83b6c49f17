"""Reproducible k-means over feature vectors in long format, with one row per ID and dimension."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_array
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

_POINTS_PER_TASK = 50_000
_RESTARTS = 6


def _score_model(model: KMeansModel) -> tuple[int, float]:
    return sum(size > 0 for size in model.summary.clusterSizes), -round(
        model.summary.trainingCost, 9
    )


def _fit_best_model(points_df: DataFrame, num_clusters: int) -> KMeansModel:
    # Use the row solver because the block solver fails if there are fewer distinct points than clusters.
    make_estimator = partial(
        KMeans,
        k=num_clusters,
        initSteps=num_clusters,
        maxIter=300,
        tol=1e-9,
        solver="row",
    )
    points_df = points_df.persist()
    try:
        fit_jobs = [
            partial(make_estimator(seed=seed).fit, points_df)
            for seed in range(_RESTARTS)
        ]
        return max(
            run_concurrently(points_df.sparkSession, *fit_jobs), key=_score_model
        )
    finally:
        points_df.unpersist()


def k_means(
    profiles_df: DataFrame, id_column: str, num_dimensions: int, num_clusters: int
) -> DataFrame:
    """Return each ID's ``cluster`` and its Euclidean ``distance`` from the cluster centroid.

    ``profiles_df`` has a ``value`` per ID and 1-based ``dimension``; missing values default to 0.
    The best of several seeded restarts is kept. The points are partitioned and sorted by ID
    first, because a seeded run is only reproducible if the row order is the same.
    """
    value_map = F.map_from_entries(F.collect_list(F.struct("dimension", "value")))
    indices = F.sequence(F.lit(1), F.lit(num_dimensions))
    dense_array = F.transform(
        indices, lambda index: F.coalesce(F.col("entries")[index], F.lit(0.0))
    )
    points_df = materialize(
        profiles_df.groupBy(id_column)
        .agg(value_map.alias("entries"))
        .select(id_column, dense_array.alias("point"))
    )
    point_count = points_df.count()
    if point_count == 0:
        return points_df.select(
            id_column, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    points_df = points_df.withColumn("features", array_to_vector("point"))
    model = _fit_best_model(
        points_df.repartition(
            point_count // _POINTS_PER_TASK + 2, id_column
        ).sortWithinPartitions(id_column),
        num_clusters,
    )
    centroid = literal_array(
        [centre.tolist() for centre in model.clusterCenters()], "array<double>"
    )[F.col("cluster")]
    squared_diffs = F.zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        model.setPredictionCol("cluster")
        .transform(points_df)
        .select(id_column, "cluster", distance.alias("distance"))
    )
