"""K-means clustering of stations by daily occupancy profile."""

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.functions import clock
from dockpulse.functions.clock import LOCAL_ZONE
from dockpulse.functions.conditions import occupancy
from dockpulse.storage.workspace import materialize

HOURS_PER_DAY = 24
MAX_ITERATIONS = 500
# K-means has converged when no centroid moves further than this.
TOLERANCE = 1e-4
# A run that leaves a cluster empty is retried, using at most this many seeds in total.
MAX_SEEDS = 50


def daily_profiles(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return an array of mean occupancy by local hour for each station with all 24 hours."""
    hourly_occupancy = (
        readings.groupBy(
            "station_id", clock.hour_of("time_bin", zone).alias("local_hour")
        )
        # Round to 12 decimals so identical profiles compare equal regardless of summation order.
        .agg(F.round(F.avg(occupancy()), 12).alias("fill")).filter("fill IS NOT NULL")
    )
    profile = F.sort_array(F.collect_list(F.struct("local_hour", "fill")))["fill"]
    profiles = hourly_occupancy.groupBy("station_id").agg(profile.alias("profile"))
    return profiles.filter(F.size("profile") == HOURS_PER_DAY)


def _assign_cluster_labels(profiles: DataFrame, k: int, restarts: int) -> DataFrame:
    """Add a cluster ``label`` from the lowest-cost k-means run that has no empty clusters."""
    if profiles.select("profile").distinct().count() <= k:
        return profiles.withColumn("label", F.col("profile"))
    points = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=k, predictionCol="label", initSteps=k, tol=TOLERANCE, maxIter=MAX_ITERATIONS
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in range(MAX_SEEDS))
    valid_models = islice(
        (model for model in models if all(model.summary.clusterSizes)), restarts
    )
    return min(valid_models, key=lambda model: model.summary.trainingCost).transform(
        points
    )


def station_usage_clusters(
    readings: DataFrame, k: int = 4, restarts: int = 2, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each station's cluster id (its lowest station id) and distance to the centroid."""
    members = _assign_cluster_labels(
        materialize(daily_profiles(readings, zone)), k, restarts
    )
    clusters = members.groupBy("label").agg(
        F.min("station_id").alias("cluster_id"),
        F.array(
            *[F.expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY)]
        ).alias("centre"),
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most k clusters.
    return members.join(F.broadcast(clusters), "label").select(
        "station_id", "cluster_id", distance.alias("distance")
    )
