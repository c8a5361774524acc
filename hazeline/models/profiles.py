"""Cluster sites by the shape of their diurnal PM2.5 profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.values import is_valid_amount
from hazeline.lineage import checkpoint
from hazeline.operators.series import valid_values
from hazeline.operators.skew import join_lookup
from hazeline.schema import SITE
from hazeline.sources.files import run_concurrently

# K-means can converge to a poor local optimum, so keep the best of several runs.
NUM_INITIALIZATIONS = 3

_HOURS = 24


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute mean PM2.5 and the hourly profile relative to it, for sites covering all 24 hours."""
    hourly_means = (
        valid_values(readings, "pm25_ugm3")
        .groupBy(*SITE, F.hour("ts_local").alias("hour"))
        .agg(F.avg("value").alias("value"))
    )
    sites = hourly_means.groupBy(*SITE).agg(
        F.avg("value").alias("level_pm25"),
        F.sort_array(F.collect_list(F.struct("hour", "value"))).alias("hours"),
    )
    site_mean = F.col("level_pm25")
    profile = F.transform("hours.value", lambda value: value / site_mean).alias(
        "profile"
    )
    is_valid = (
        (F.size("hours") == _HOURS) & (site_mean > 0) & is_valid_amount("level_pm25")
    )
    return sites.filter(is_valid).select(*SITE, site_mean, profile)


def cluster_profiles(readings: DataFrame, kinds: int = 4) -> DataFrame:
    """Assign each site to one of ``kinds`` clusters and compute its distance to the centroid."""
    profiles = checkpoint(daily_profiles(readings))
    profiles = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=kinds, seed=seed, maxIter=50, predictionCol="cluster_no").fit(
            profiles
        )

    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_no", F.lit(0))
    else:
        models = run_concurrently(
            readings.sparkSession, fit, range(NUM_INITIALIZATIONS)
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )

    mean_profile = F.array(*[F.avg(F.col("profile")[hour]) for hour in range(_HOURS)])
    centroids = clustered.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    sq_distance = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in range(_HOURS)
    )
    return join_lookup(clustered, centroids, ["cluster_no"], "lat").select(
        *SITE, "level_pm25", "cluster_no", F.sqrt(F.expr(sq_distance)).alias("distance")
    )
