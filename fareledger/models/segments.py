"""Cluster senders by their distribution of transaction types."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.concurrency import run_concurrently
from fareledger.functions.columns import alias_columns, all_not_null
from fareledger.schemas import TRANSACTION_TYPES
from fareledger.sources.parquet import write_parquet
from fareledger.workspace import checkpoint, stage

SHARE_COLUMNS = {f"{name.lower()}_share": name for name in TRANSACTION_TYPES}

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITIALIZATIONS = 3


def compute_type_shares(transactions: DataFrame) -> DataFrame:
    """Count each sender's transactions of known types and compute the share of each type."""
    total = F.count("*")
    return (
        transactions.filter(
            all_not_null("nameOrig") & F.col("type").isin(*TRANSACTION_TYPES)
        )
        .groupBy("nameOrig")
        .agg(
            total.alias("transactions"),
            *(
                (F.count_if(F.col("type") == name) / total).alias(share)
                for share, name in SHARE_COLUMNS.items()
            ),
        )
    )


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Fit up to `k` centroids to distinct points weighted by the `senders` column."""
    first_points = points.select(*SHARE_COLUMNS).take(k + 1)
    if len(first_points) <= k:
        return sorted(map(list, first_points)) or [[0.0] * len(SHARE_COLUMNS)]
    vectors = points.select(
        array_to_vector(F.array(*SHARE_COLUMNS)).alias("features"), "senders"
    )
    params = {
        "k": k,
        "initSteps": k - 1,
        "weightCol": "senders",
        "tol": 1e-9,
        "maxIter": 200,
    }
    fit_tasks = {
        seed: partial(KMeans(seed=seed, **params).fit, vectors)
        for seed in range(_NUM_INITIALIZATIONS)
    }
    models = run_concurrently(points.sparkSession, fit_tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((F.col(share) - x) ** 2 for share, x in zip(SHARE_COLUMNS, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def segment_senders(transactions: DataFrame, folder: str, k: int = 4) -> DataFrame:
    """Return the output of `compute_type_shares` with each sender's k-means `segment`.

    Many senders have identical type shares, so k-means iterates over the distinct share vectors.
    Each segment's centroid and size are saved in `folder`.
    """
    senders = stage(compute_type_shares(transactions), "senders")
    points = checkpoint(
        senders.groupBy(*SHARE_COLUMNS)
        .agg(F.count("*").alias("senders"))
        .sortWithinPartitions(*SHARE_COLUMNS)
    )
    segment = _nearest_centroid(_fit_centroids(points, k)).alias("segment")
    segment_size = F.sum("senders")
    means = {
        share: F.sum(F.col(share) * F.col("senders")) / segment_size
        for share in SHARE_COLUMNS
    }
    centroids = points.groupBy(segment).agg(
        segment_size.alias("senders"), *alias_columns(means)
    )
    write_parquet(centroids, f"{folder}/segment_centres")
    return senders.select("*", segment)
