"""Segment the loan book by k-means on standardised FICO score, debt-to-income ratio, income and loan amount."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from lendmart.functions.sql import aliased_exprs
from lendmart.operators.credit import COMPLETE_APPLICATION

FEATURES = {
    "score": "double(fico_score)",
    "debt_ratio": "double(debt_to_income_ratio)",
    "log_income": "ln(annual_income_usd)",
    "log_amount": "ln(loan_amount_usd)",
}
# Stop iterating once at most this fraction of the loans would be reassigned.
CONVERGENCE_THRESHOLD = 0.015
MAX_ITERATIONS = 100


def segment_loans(loans: DataFrame, num_segments: int = 6) -> DataFrame:
    """Assign each loan a ``segment``, or null if any of its features is missing or out of range.

    The result is deterministic: every step aggregates over all loans, with no random sampling.
    """
    points = _standardize(
        loans.select(
            "loan_key", *aliased_exprs(usable=COMPLETE_APPLICATION, **FEATURES)
        )
    )
    valid_points = points.filter("usable")
    if valid_points.isEmpty():
        return loans.selectExpr("loan_key", "int(NULL) AS segment")
    centroids = _refine_centroids(
        valid_points, _init_centroids(valid_points, num_segments)
    )
    return _assign_clusters(points, centroids, "nearest").selectExpr(
        "loan_key", "if(usable, nearest, NULL) AS segment"
    )


def _standardize(points: DataFrame) -> DataFrame:
    # Round the moments, like the centroids, so that floating-point summation order cannot change an assignment.
    moments = {
        name: f"array(round(avg({name}), 9), round(stddev_pop({name}), 9))"
        for name in FEATURES
    }
    stats = points.filter("usable").agg(*aliased_exprs(**moments)).first().asDict()
    scaled = {
        name: f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in stats.items()
    }
    return points.select("loan_key", "usable", *aliased_exprs(**scaled))


def _assign_clusters(
    points: DataFrame, centroids: np.ndarray, column: str
) -> DataFrame:
    """Add the index of the nearest centroid as ``column``, and the squared distance to it as ``<column>_distance``."""
    distances = {
        f"to_{index}": " + ".join(
            f"({name} - {x!r}D) * ({name} - {x!r}D)"
            for name, x in zip(FEATURES, centroid)
        )
        for index, centroid in enumerate(centroids.tolist())
    }
    min_distance = f"least({', '.join(distances)}, double('inf'))"
    when_clauses = " ".join(
        f"WHEN {distance} THEN {index}" for index, distance in enumerate(distances)
    )
    with_distances = points.select("*", *aliased_exprs(**distances))
    return with_distances.selectExpr(
        *points.columns,
        f"CASE {min_distance} {when_clauses} END AS {column}",
        f"{min_distance} AS {column}_distance",
    )


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm, with one aggregation per iteration, and return the converged centroids."""
    previous = None
    for _ in range(MAX_ITERATIONS):
        assigned = _assign_clusters(
            _assign_clusters(points, centroids, "segment"),
            centroids if previous is None else previous,
            "before",
        )
        aggregates = aliased_exprs(
            loans="count(*)",
            moved="count_if(segment <> before)",
            mean=_aggregate_features_sql("avg"),
            reach="max(segment_distance)",
        )
        clusters = assigned.groupBy("segment").agg(*aggregates).collect()
        means = centroids.copy()
        for cluster in clusters:
            means[cluster.segment] = cluster.mean

        empty_clusters = set(range(len(centroids))) - {
            cluster.segment for cluster in clusters
        }
        if empty_clusters and max(cluster.reach for cluster in clusters) > 1e-12:
            farthest = (
                assigned.orderBy("segment_distance", "loan_key", ascending=False)
                .select(*FEATURES)
                .first()
            )
            means[min(empty_clusters)] = farthest
            previous, centroids = None, means
            continue
        reassigned_count, loan_count = (
            sum(cluster[field] for cluster in clusters) for field in ("moved", "loans")
        )
        if (
            previous is not None
            and reassigned_count <= CONVERGENCE_THRESHOLD * loan_count
        ):
            return previous
        previous, centroids = centroids, means
    raise RuntimeError(f"The segments have not settled after {MAX_ITERATIONS} passes.")


def _init_centroids(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Start with one cluster and repeatedly bisect along the cluster and feature with the largest squared error."""
    centroids = np.zeros((1, len(FEATURES)))
    aggregates = aliased_exprs(
        loans="count(*)",
        mean=_aggregate_features_sql("avg"),
        variances=_aggregate_features_sql("var_pop"),
    )
    while len(centroids) < num_clusters:
        clusters = sorted(
            _assign_clusters(points, centroids, "segment")
            .groupBy("segment")
            .agg(*aggregates)
            .collect()
        )
        for cluster in clusters:
            centroids[cluster.segment] = cluster.mean
        to_split = max(
            clusters,
            key=lambda cluster: round(cluster.loans * max(cluster.variances), 3),
        )
        offset = np.eye(len(FEATURES))[np.argmax(to_split.variances)] * np.sqrt(
            2 / np.pi * max(to_split.variances)
        )
        centroids = np.vstack([centroids, centroids[to_split.segment] + offset])
        centroids[to_split.segment] -= offset
    return centroids.round(9)


def _aggregate_features_sql(aggregate: str) -> str:
    return (
        "array("
        + ", ".join(f"round({aggregate}({name}), 9)" for name in FEATURES)
        + ")"
    )
