"""Segment loans with k-means on their cancelled, undisbursed and outstanding shares."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, expr

from loanscape.ledger import Snapshot
from loanscape.models.shared import publish_estimates
from loanscape.runtime import Scratch, run_concurrently
from loanscape.sources.store import TableStore

_SHARES = {
    "cancelled_share": "cancelled_amount",
    "undisbursed_share": "undisbursed_amount",
    "due_share": "borrowers_obligation",
}
# k-means can converge to a poor local optimum, so keep the best of several initializations.
_N_INITIALIZATIONS = 4


def loan_segments(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 5,
) -> DataFrame:
    """Cluster the latest period's loans into segments.

    ``loan_segments_report`` contains each segment's size and mean shares.
    """
    store = TableStore.for_job(spark, output_dir, "models")
    with Scratch(spark) as scratch:
        loans = segment_loans(Snapshot.open(spark, tables_dir), segments, scratch)
        return publish_estimates(store, "loan_segments", loans, segment_profiles)


def segment_loans(snapshot: Snapshot, segments: int, scratch: Scratch) -> DataFrame:
    """Return each loan's three shares of principal and the index of its nearest centroid."""
    share_exprs = [
        f"least(greatest(double({amount_col}) / double(original_principal_amount), 0D), 1D) AS {name}"
        for name, amount_col in _SHARES.items()
    ]
    loans = scratch.table(
        snapshot.rows("loan_money", "loans")
        .filter("original_principal_amount > 0")
        .dropna(subset=list(_SHARES.values()))
        .selectExpr("loan_number", *share_exprs)
    )
    distance_exprs = ", ".join(
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(_SHARES, centroid)
        )
        for centroid in _fit_centroids(loans, segments, scratch)
    )
    segment_expr = "int(array_position(distances, array_min(distances))) - 1 AS segment"
    with_distances = loans.selectExpr("*", f"array({distance_exprs}) AS distances")
    return with_distances.selectExpr("loan_number", *_SHARES, segment_expr)


def segment_profiles(loans: DataFrame) -> DataFrame:
    """Return each segment's size, mean shares and within-cluster sum of squares."""
    total_variance = " + ".join(f"var_pop({name})" for name in _SHARES)
    return loans.groupBy("segment").agg(
        expr("count(*) AS n_loans"),
        *(avg(name).alias(name) for name in _SHARES),
        expr(f"count(*) * ({total_variance}) AS squared_distance"),
    )


def _fit_centroids(
    loans: DataFrame, segments: int, scratch: Scratch
) -> list[list[float]]:
    """Fit the centroids and sort them so that segment IDs do not depend on initialization."""
    points = scratch.table(
        loans.select(array(*_SHARES).alias("shares")).orderBy("shares")
    )
    distinct_points = points.distinct().take(segments + 1)
    if len(distinct_points) <= segments:
        # With no more distinct points than segments, each point is its own centroid.
        return sorted(point.shares for point in distinct_points) or [
            [0.0] * len(_SHARES)
        ]

    # Duplicates are not collapsed into weighted points: centroid initialization ignores weights.
    features = points.select(array_to_vector("shares").alias("features"))
    # The block solver fails when initialization finds fewer than k centroids.
    k_means = partial(KMeans, k=segments, tol=1e-3, solver="row")
    fit_tasks = {
        seed: partial(k_means(seed=seed).fit, features)
        for seed in range(_N_INITIALIZATIONS)
    }
    models = run_concurrently(loans.sparkSession, fit_tasks).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
