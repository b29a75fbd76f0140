"""K-means clustering of sites by screen downtime and outage frequency."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.functions.columns import not_null
from screenledger.operators.day_masks import previous_day_mask, total_days
from screenledger.reports.screen_days import reported_days, screens_by_site
from screenledger.sources.workspace import materialize

SEGMENTS = 4

_FEATURES = ("down_share", "onset_share")
# Grid resolution, in steps per standard deviation, for aggregating sites before clustering.
_GRID_STEPS = 100
_SEEDS = (1, 2, 3)


def segment_sites(
    history: DataFrame, feed: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Return `site_profile` with a k-means `segment`, numbered by ascending mean `down_share`.

    Both features are scaled to unit variance. Similar sites are aggregated into weighted points,
    so the size of the training data depends on the grid rather than on the fleet size.
    """
    sites = materialize(site_profile(history, feed))
    stddevs = sites.agg(*map(F.stddev_pop, _FEATURES)).first()
    scaled = [F.col(name) / (stddev or 1.0) for name, stddev in zip(_FEATURES, stddevs)]
    clustered = sites.withColumn(
        "cluster",
        _nearest_centroid(scaled, _fit_centroids(sites, scaled, num_segments)),
    )
    cluster_means = clustered.groupBy("cluster").agg(*map(F.avg, _FEATURES)).collect()
    cluster_order = [
        row.cluster for row in sorted(cluster_means, key=lambda row: row[1:])
    ]
    segment = (
        F.array_position(F.lit(cluster_order).cast("array<bigint>"), F.col("cluster"))
        - 1
    )
    return clustered.select(*sites.columns, segment.cast("int").alias("segment"))


def site_profile(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the fractions of each site's screen-days that are down and that start an outage."""
    reported = reported_days(feed).withColumn(
        "ongoing", previous_day_mask("reported", "ams_id")
    )
    return (
        screens_by_site(history.filter(not_null("cmh_id")))
        .join(reported, ["ams_id", "block"], "left")
        .fillna(0, ["reported", "ongoing"])
        .groupBy("cmh_id")
        .agg(
            (total_days("days & reported") / total_days("days")).alias("down_share"),
            (total_days("days & reported & ~ongoing") / total_days("days")).alias(
                "onset_share"
            ),
        )
    )


def _fit_centroids(
    sites: DataFrame, features: list[Column], num_clusters: int
) -> list[np.ndarray]:
    """Run k-means once per seed and return the centroids with the lowest training cost."""
    points = materialize(
        sites.groupBy(
            F.array(*(F.floor(col * _GRID_STEPS) for col in features)).alias("cell")
        )
        .agg(F.array(*map(F.avg, features)).alias("point"), F.count("*").alias("sites"))
        .orderBy("cell")
    )
    if points.isEmpty():
        return [np.zeros(len(features))]
    vectors = points.withColumn("features", array_to_vector("point"))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, weightCol="sites", solver="row", maxIter=100, tol=2e-3
    )
    models = (kmeans.setSeed(seed).fit(vectors) for seed in _SEEDS)
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _nearest_centroid(features: list[Column], centroids: list[np.ndarray]) -> Column:
    """Return the one-based index of the centroid nearest to the row."""
    distances = F.array(
        *(
            sum((col - float(coord)) ** 2 for col, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return F.array_position(distances, F.array_min(distances))
