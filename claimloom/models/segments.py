"""Cluster providers into peer segments for fairer benchmarks than a single ranking."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
)

from claimloom.functions.claims import processing_days
from claimloom.functions.measures import alias_columns, row_count, status_count
from claimloom.policy import DENIED
from claimloom.session import checkpoint, concurrently
from claimloom.sources.tables import Table

MEASURES = ("avg_tat_days", "denial_rate", "avg_log_amount")

# K-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
_PROVIDERS_PER_TASK = 50_000

# A standard deviation below this is treated as floating-point noise.
_ZERO_VARIANCE_TOLERANCE = 1e-9


def provider_profiles(claims: DataFrame, min_claims: int) -> DataFrame:
    """Aggregate turnaround time, denial rate and log claim amount per provider.

    Only valid, decided claims count. Providers with fewer than ``min_claims`` are excluded.
    """
    is_valid = (
        isnotnull("provider_id") & (col("claim_amount") > 0) & (processing_days() >= 0)
    )
    return (
        claims.filter(is_valid)
        .groupBy("provider_id")
        .agg(
            *alias_columns(
                total_claims=row_count(),
                avg_tat_days=avg(processing_days()),
                denial_rate=status_count(DENIED) / row_count(),
                avg_log_amount=avg(log("claim_amount")),
            )
        )
        .filter(col("total_claims") >= min_claims)
    )


def _with_segment(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Run k-means on the standardised measures. Segments are numbered by ascending turnaround."""
    num_providers, *stats = profiles.agg(
        row_count(), *(struct(avg(name), stddev_pop(name)) for name in MEASURES)
    ).first()
    if num_providers == 0:
        return profiles.withColumn("segment", lit(1))
    scaled = (
        (col(name) - mean) / stddev if stddev > _ZERO_VARIANCE_TOLERANCE else lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, stats)
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    # K-means initialisation depends on row order, so partition and sort for reproducible results.
    num_partitions = math.ceil(num_providers / _PROVIDERS_PER_TASK)
    sorted_df = features_df.repartition(
        num_partitions, "provider_id"
    ).sortWithinPartitions("provider_id")
    sorted_df = checkpoint(sorted_df)
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=200, tol=1e-3) for seed in _SEEDS
    )
    models = concurrently(
        profiles.sparkSession, [partial(kmeans.fit, sorted_df) for kmeans in estimators]
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_providers, 9)
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    segment = segment_ids[col("prediction")].alias("segment")
    return best_model.transform(sorted_df).select(*profiles.columns, segment)


def provider_segments(
    claims: DataFrame, location: str, num_segments: int = 4, min_claims: int = 10
) -> DataFrame:
    """Write segment assignments to ``members``, and centroids and sizes to ``segment_centres``."""
    profiles = checkpoint(provider_profiles(claims, min_claims))
    table = Table(claims.sparkSession, f"{location}/members")
    members = table.replace(_with_segment(profiles, num_segments))
    centroids = members.groupBy("segment").agg(
        row_count().alias("providers"), *(avg(name).alias(name) for name in MEASURES)
    )
    Table(claims.sparkSession, f"{location}/segment_centres").replace(centroids)
    return members
