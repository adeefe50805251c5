"""Cluster countries by the shape of their recent trend, independent of scale."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from casetide.operators.trends import SPARKLINE_POINTS, build_sparklines
from casetide.storage.scratch import cached

# K-means has converged once the centroids move by less than this many percentage points.
_CONVERGENCE_TOLERANCE = 0.1
_MAX_INIT_ATTEMPTS = 5


def build_trend_shapes(features_df: DataFrame) -> DataFrame:
    """Collect each country's sparkline heights into a ``shape`` array, dropping incomplete sparklines."""
    shapes_df = (
        build_sparklines(features_df)
        .filter(col("height_pct").isNotNull())
        .groupBy("country")
        .agg(
            sort_array(collect_list(struct("position", "height_pct")))[
                "height_pct"
            ].alias("shape")
        )
    )
    return shapes_df.filter(size("shape") == SPARKLINE_POINTS)


def with_cluster(
    shapes_df: DataFrame, num_clusters: int = 6, seed: int = 42
) -> DataFrame:
    """Add each shape's k-means ``cluster``, numbered from 0."""
    vector = array_to_vector(col("shape"))
    with cached(
        shapes_df.groupBy("shape").count().select(vector.alias("features"), "count")
    ) as distinct_df:
        k = min(num_clusters, distinct_df.count())
        if k < 2:
            return shapes_df.withColumn("cluster", lit(0))
        model = _fit_without_empty_clusters(distinct_df, k, seed)
    return model.transform(shapes_df.withColumn("features", vector)).drop("features")


def mean_shapes(clustered_df: DataFrame) -> DataFrame:
    """Return the size and centroid (mean shape) of each cluster."""
    centroid = array(
        *(avg(col("shape")[position]) for position in range(SPARKLINE_POINTS))
    )
    return clustered_df.groupBy("cluster").agg(
        count("*").alias("cluster_size"), centroid.alias("mean_shape")
    )


def compute_centroid_distances(
    clustered_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Compute each country's Euclidean distance to its centroid, broadcasting the small `mean_shapes` table."""
    diffs = zip_with("shape", "mean_shape", lambda value, mean: value - mean)
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    joined_df = clustered_df.join(broadcast(centroids_df), "cluster")
    return joined_df.select(
        "country", "cluster", "cluster_size", distance.alias("distance")
    )


def _fit_without_empty_clusters(
    points_df: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with a different seed if Lloyd's algorithm leaves a cluster empty."""
    for attempt in range(_MAX_INIT_ATTEMPTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE,
            weightCol="count",
            predictionCol="cluster",
        )
        model = kmeans.fit(points_df)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"K-means left a cluster empty in {_MAX_INIT_ATTEMPTS} starts; ask for fewer than {num_clusters}"
    )
