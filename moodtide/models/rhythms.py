"""Cluster terms by the hours of the day at which they are discussed."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.clock import utc_hour
from moodtide.sources.workspace import materialize

HOURS = range(24)

_MAX_ITERATIONS = 200
_NUM_RESTARTS = 4


def hourly_profiles(tagged: DataFrame, min_matches: int) -> DataFrame:
    """Return the ``profile`` (fraction of posts per UTC hour) of each term with at least ``min_matches`` matches."""
    hourly_counts = tagged.groupBy(
        "term", utc_hour(F.col("post_timestamp")).alias("hour")
    ).count()
    term_counts = hourly_counts.groupBy("term").agg(
        F.sum("count").alias("matches"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    profile = F.transform(
        F.sequence(F.lit(HOURS[0]), F.lit(HOURS[-1])),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("matches"),
    )
    return term_counts.filter(F.col("matches") >= min_matches).select(
        "term", "matches", profile.alias("profile")
    )


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a ``cluster`` label using k-means. With too few distinct profiles, each gets its own cluster."""
    distinct_profiles = [
        profile
        for (profile,) in profiles.select("profile").distinct().take(clusters + 1)
    ]
    if clusters == 1 or not distinct_profiles:
        return profiles.withColumn("cluster", F.lit(0))
    if len(distinct_profiles) <= clusters:
        return profiles.withColumn(
            "cluster",
            F.array_position(F.lit(distinct_profiles), F.col("profile")).cast("int"),
        )
    features_df = profiles.sortWithinPartitions("term").withColumn(
        "features", array_to_vector("profile")
    )
    return (
        _fit_best_model(features_df, clusters).transform(features_df).drop("features")
    )


def _fit_best_model(features_df: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means with several restarts and return the model with the fewest empty clusters, then the lowest cost.

    A single run often wastes clusters on outliers.
    """

    @inheritable_thread_target(features_df.sparkSession)
    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        init_mode = "random" if seed % 2 else "k-means||"
        k_means = KMeans(
            k=clusters, seed=seed, initMode=init_mode, maxIter=_MAX_ITERATIONS, tol=1e-9
        )
        model = k_means.setPredictionCol("cluster").fit(features_df)
        num_empty_clusters = clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost, seed, model

    with ThreadPoolExecutor(_NUM_RESTARTS) as executor:
        return min(executor.map(fit, range(_NUM_RESTARTS)))[-1]


def cluster_hourly_profiles(
    tagged: DataFrame, clusters: int, min_matches: int
) -> DataFrame:
    """Return each term's ``cluster_id`` and ``distance`` to the centroid. IDs follow each cluster's minimum term."""
    assigned = _assign_clusters(
        materialize(hourly_profiles(tagged, min_matches)), clusters
    )
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS))
    summaries = sorted(
        assigned.groupBy("cluster").agg(F.min("term"), centroid).collect(),
        key=lambda row: row[1],
    )
    ordered_labels = F.lit([row[0] for row in summaries]).cast("array<int>")
    centroids = F.lit([row[2] for row in summaries]).cast("array<array<double>>")

    squared_diffs = F.zip_with(
        "profile",
        F.element_at(centroids, F.col("cluster_id")),
        lambda x, mean: (x - mean) ** 2,
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    relabeled = assigned.withColumn(
        "cluster_id", F.array_position(ordered_labels, F.col("cluster")).cast("int")
    )
    return relabeled.select("term", "matches", "cluster_id", distance.alias("distance"))
