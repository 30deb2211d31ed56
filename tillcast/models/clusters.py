"""Cluster time series by seasonal profile using Spark ML's k-means."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    avg,
    col,
    collect_list,
    desc,
    expr,
    from_json,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tillcast.columns import WEEKS_PER_YEAR
from tillcast.errors import TrainingFailedError
from tillcast.functions.calendar import week_number
from tillcast.session import run_concurrently

Centers = list[list[float]]

# Seasonal components with an L2 norm below this are too flat to normalize meaningfully.
MIN_NORM = 0.01
# Normalized profiles within this distance of each other are treated as identical.
PROFILE_TOLERANCE = 1e-9
NUM_INITS = 3
INIT_ITERATIONS = 20
MAX_ITERATIONS = 300
# Convergence threshold: the maximum fraction of profiles closer to another cluster's centroid.
MAX_MISASSIGNED_FRACTION = 0.01


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def seasonal_profiles(
    components: DataFrame, keys: Sequence[str], period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Return each series' `profile`: its calendar-aligned, L2-normalized seasonal component."""
    seasonal_by_week = struct(pmod(week_number("week_end"), period), "seasonal")
    return (
        components.filter(col("seasonal").isNotNull() & (col("t") < period))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(seasonal_by_week))["seasonal"].alias("season"),
            sqrt(F.sum(col("seasonal") ** 2)).alias("length"),
        )
        .filter((col("length") >= MIN_NORM) & (col("length") < float("inf")))
        .select(
            *keys, transform("season", lambda x: x / col("length")).alias("profile")
        )
    )


def _distances(centers: Centers) -> Column:
    centers_array = from_json(lit(repr(centers)), "array<array<double>>")
    return transform(
        centers_array,
        lambda center: _l2_norm(zip_with("profile", center, lambda a, b: a - b)),
    )


def _assign_clusters(
    profiles: DataFrame, keys: Sequence[str], centers: Centers
) -> tuple[DataFrame, Centers]:
    """Assign each profile to its nearest center, then recompute the centroids and distances.

    Clusters are numbered by their smallest key. `nearest` is the distance to the closest centroid.
    """
    nearest_center = expr("array_position(distances, array_min(distances))")
    assigned = profiles.withColumn("distances", _distances(centers)).withColumn(
        "group", nearest_center
    )
    centroid = vector_to_array(Summarizer.mean(array_to_vector("profile")))
    cluster_stats = assigned.groupBy("group").agg(
        F.min(struct(*keys)).alias("first"), centroid.alias("mean")
    )
    cluster_stats = sorted(cluster_stats.collect(), key=lambda row: row.first)
    group_ids = [row.group for row in cluster_stats]
    centroids = [row.mean for row in cluster_stats]
    cluster_id = array_position(lit(group_ids).cast("array<bigint>"), col("group")) - 1
    assignments = (
        assigned.withColumns(
            {"cluster_id": cluster_id.cast("int"), "distances": _distances(centroids)}
        )
        .selectExpr(
            "*", "distances[cluster_id] AS distance", "array_min(distances) AS nearest"
        )
        .drop("group", "distances")
    )
    return assignments, centroids


def cluster_profiles(
    profiles: DataFrame, keys: Sequence[str], n_clusters: int
) -> tuple[DataFrame, Centers]:
    """Add each profile's `cluster_id` and `distance` to its centroid; also return the centroids.

    The best of several short k-means runs is refined until at least 99% of the profiles are
    assigned to their nearest centroid. Empty clusters are reseeded with the farthest profile, as
    long as distinct profiles remain.
    """
    if profiles.isEmpty():
        return profiles.selectExpr("*", "0 AS cluster_id", "0D AS distance"), []
    points = profiles.select(array_to_vector("profile").alias("features"))
    estimators = (
        KMeans(k=n_clusters, seed=seed, initSteps=5, maxIter=INIT_ITERATIONS)
        for seed in range(NUM_INITS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centers = [center.tolist() for center in best_model.clusterCenters()]

    misassigned_fraction = avg((col("distance") > col("nearest")).cast("int"))
    for _ in range(MAX_ITERATIONS):
        assignments, centers = _assign_clusters(profiles, keys, centers)
        if len(centers) < n_clusters:
            farthest = assignments.orderBy(desc("nearest"), *keys).first()
            if farthest.nearest > PROFILE_TOLERANCE:
                centers.append(farthest.profile)
                continue
        if assignments.agg(misassigned_fraction).first()[0] <= MAX_MISASSIGNED_FRACTION:
            return assignments.drop("nearest"), centers
    raise TrainingFailedError(f"the clusters did not settle in {MAX_ITERATIONS} steps")
