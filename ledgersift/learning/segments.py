"""Clusters users into peer groups with similar activity, as a basis for per-group thresholds."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import named_exprs
from ledgersift.learning.behaviour import SIZE_FEATURES, Scaling, steady
from ledgersift.learning.storage import load_json, save_json
from ledgersift.operators.lineage import checkpoint, keep_and_measure
from ledgersift.session import run_concurrently, get_shuffle_partitions

# K-means can converge to a poor local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2, 3, 4)
ORDERING_FEATURE = "outflow_usd"
# Below this many points per task, startup overhead exceeds compute time.
POINTS_PER_TASK = 10_000

Point = list[float]


@dataclass(frozen=True)
class PeerGroups:
    """K-means clusters over the standardized ``SIZE_FEATURES``, numbered by ascending outflow.

    ``centres`` are the centroids used for cluster assignment. ``means`` are the averages of each
    cluster's members at fit time. The two can differ if k-means stops before fully converging.
    """

    scaling: Scaling
    centres: list[Point]
    means: list[Point]

    @classmethod
    def fit(cls, features_df: DataFrame, n_clusters: int = 3) -> "PeerGroups":
        """Fit ``n_clusters`` clusters on the output of ``build_size_features``.

        If there are at most ``n_clusters`` distinct points, each becomes its own cluster.
        """
        scaling = Scaling.fit(features_df, list(SIZE_FEATURES))
        points = features_df.select(*named_exprs(point=scaling.as_array()))
        centroids = _fit_centroids(points, n_clusters)
        avg_exprs = ", ".join(f"avg(point[{i}])" for i in range(len(SIZE_FEATURES)))
        clusters = (
            points.groupBy(*named_exprs(centre=_nearest_centroid_expr(centroids)))
            .agg(*named_exprs(mean=f"array({avg_exprs})"))
            .collect()
        )
        sort_index = list(SIZE_FEATURES).index(ORDERING_FEATURE)
        clusters.sort(key=lambda row: (row.mean[sort_index], row.mean))
        means = [list(map(steady, row.mean)) for row in clusters]
        return cls(scaling, [centroids[row.centre] for row in clusters], means)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PeerGroups":
        """Load a saved model."""
        params = load_json(spark, path)
        return cls(Scaling(**params["scaling"]), params["centres"], params["means"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaling parameters, centroids and means so that new users can be assigned."""
        save_json(spark, asdict(self), path)

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Return each user's ``peer_group`` and Euclidean ``distance`` to that group's mean."""
        cluster_mean = f"{_points_to_sql(self.means)}[peer_group]"
        return (
            features_df.select("user_id", *named_exprs(point=self.scaling.as_array()))
            .select("*", *named_exprs(peer_group=_nearest_centroid_expr(self.centres)))
            .select(
                "user_id",
                "peer_group",
                *named_exprs(distance=_distance_expr(cluster_mean)),
            )
        )


def _fit_centroids(points: DataFrame, n_clusters: int) -> list[Point]:
    """Fit k-means on the distinct points, weighted by count.

    Partitioning and sort order are deterministic, which makes seeded initialization reproducible.
    """
    spark = points.sparkSession
    n_partitions = min(
        get_shuffle_partitions(spark), 1 + points.count() // POINTS_PER_TASK
    )
    weighted_points, n_points = keep_and_measure(
        points.groupBy("point")
        .count()
        .repartition(n_partitions, "point")
        .sortWithinPartitions("point"),
        keep=checkpoint,
    )
    if n_points <= n_clusters:
        return [row.point for row in weighted_points.collect()]
    kmeans = KMeans(
        featuresCol="point", weightCol="count", k=n_clusters, maxIter=100, tol=0.005
    )
    vectors = weighted_points.withColumn("point", array_to_vector("point"))
    fit_jobs = (partial(kmeans.fit, vectors, {kmeans.seed: seed}) for seed in SEEDS)
    best_model = min(
        run_concurrently(spark, *fit_jobs),
        key=lambda model: steady(model.summary.trainingCost),
    )
    return [list(map(steady, centroid)) for centroid in best_model.clusterCenters()]


def _points_to_sql(points: Sequence[Point]) -> str:
    arrays = (f"array({', '.join(f'{x}D' for x in point)})" for point in points)
    return f"CAST(array({', '.join(arrays)}) AS ARRAY<ARRAY<DOUBLE>>)"


def _distance_expr(other: str) -> str:
    squared_diffs = (
        f"pow(point[{i}] - {other}[{i}], 2)" for i in range(len(SIZE_FEATURES))
    )
    return f"sqrt({' + '.join(squared_diffs)})"


def _nearest_centroid_expr(centroids: Sequence[Point]) -> str:
    distance_lambda = (
        f"(centre, number) -> struct({_distance_expr('centre')}, number AS number)"
    )
    return (
        f"array_min(transform({_points_to_sql(centroids)}, {distance_lambda})).number"
    )
