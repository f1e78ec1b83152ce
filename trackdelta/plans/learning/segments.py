"""Segment accounts by how their playlists change."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from trackdelta.plans.learning.classifier import save_report
from trackdelta.sources.scratch import materialise_with_metrics

FEATURES = ("n_playlists", "active_days", "songs_added", "songs_deleted")

_SEED = 1

# Fixed because seeded k-means initialisation depends on the partition count. Each account takes about 100 bytes.
NUM_PARTITIONS = 32

# Distributed floating-point sums vary slightly between runs. Round the model parameters to keep them reproducible.
_DECIMALS = 9


def _log_transform(feature: str) -> Column:
    return log1p(greatest(feature, lit(0)))


def _compute_scaling_stats(accounts: DataFrame) -> dict[str, dict[str, float]]:
    """Compute the mean and population standard deviation of each log-transformed feature."""
    columns = [
        struct(
            avg(_log_transform(name)).alias("mean"),
            stddev_pop(_log_transform(name)).alias("deviation"),
        ).alias(name)
        for name in FEATURES
    ]
    stats = accounts.agg(*columns).first()
    return {
        name: {
            stat: round(value or 0.0, _DECIMALS)
            for stat, value in stats[name].asDict().items()
        }
        for name in FEATURES
    }


def segment_accounts(
    playlist_log: DataFrame,
    model_dir: str,
    k: int = 5,
    num_partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Return each account's activity features and k-means ``segment``, numbered from least to most active."""
    accounts, metrics = materialise_with_metrics(
        playlist_log.groupBy("account_id").agg(
            count_distinct("pid").alias("n_playlists"),
            count_distinct("change_date").alias("active_days"),
            F.sum("songs_added").alias("songs_added"),
            F.sum("songs_deleted").alias("songs_deleted"),
        ),
        accounts=count("*"),
    )
    if not metrics["accounts"]:
        return accounts.withColumn("segment", lit(0))
    scaling = _compute_scaling_stats(accounts)
    scaled_features = [
        (
            (_log_transform(name) - stats["mean"]) / stats["deviation"]
            if stats["deviation"]
            else lit(0.0)
        )
        for name, stats in scaling.items()
    ]
    # Seeded initialisation samples rows by position, so make the partitioning and row order deterministic.
    sorted_accounts = accounts.repartition(
        num_partitions, "account_id"
    ).sortWithinPartitions("account_id")
    model = KMeans(k=k, seed=_SEED, tol=1e-3).fit(
        sorted_accounts.select(
            array_to_vector(array(*scaled_features)).alias("features")
        )
    )
    centroids = sorted(
        (centroid.round(_DECIMALS).tolist() for centroid in model.clusterCenters()),
        key=sum,
    )
    save_report(
        accounts.sparkSession,
        model_dir,
        "model",
        {"scaling": scaling, "centres": centroids},
    )

    distances = array(
        *(
            sum((x - c) ** 2 for x, c in zip(scaled_features, centroid))
            for centroid in centroids
        )
    )
    return accounts.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
