"""K-means clustering into eight workforce segments by experience, pay, productivity and hours."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    ln,
    stddev_pop,
    struct,
    when,
)

from staffmart.errors import ConvergenceError
from staffmart.functions.numbers import is_finite, is_positive
from staffmart.runtime import pin

_MEASURES = (
    "years_experience",
    "salary_after_ai",
    "productivity_change_pct",
    "work_hours_per_week",
)
_FEATURES = tuple(f"scaled_{name}" for name in _MEASURES)
_SEGMENTS = 8
# Squared distances below this are floating-point error: the point coincides with its centroid.
_DISTANCE_EPSILON = 1e-20

Centroids = Mapping[int, Sequence[float]]


def segment_workforce(
    records: DataFrame, max_reassigned_fraction: float = 0.03, max_passes: int = 100
) -> DataFrame:
    """Assign a ``segment`` from 0 to 7 to each record with valid values for all four measures.

    Lloyd's algorithm is initialized by splitting experience, pay and productivity at their means,
    so it needs no random seed and can only improve on that baseline. Each pass is one aggregation.
    It converges when at most ``max_reassigned_fraction`` of the records are closer to another
    centroid than to their own. Raises ``ConvergenceError`` if not converged after ``max_passes``.
    """
    points = _standardise_features(records)
    segment = sum(
        (col(name) > 0).cast("int") * 2**bit for bit, name in enumerate(_FEATURES[:3])
    )
    centroids, _ = _update_centroids(points, segment, segment)
    for _ in range(max_passes):
        reseeded = _reseed_empty_clusters(points, centroids)
        next_segment = _nearest_centroid(reseeded)["segment"]
        next_centroids, reassigned_fraction = _update_centroids(
            points, next_segment, segment
        )
        if reassigned_fraction <= max_reassigned_fraction and len(reseeded) == len(
            centroids
        ):
            break
        segment, centroids = next_segment, next_centroids
    else:
        raise ConvergenceError(
            f"the segments had not settled after {max_passes} passes"
        )
    return points.select("employee_id", *_MEASURES, segment.alias("segment"))


def _standardise_features(records: DataFrame) -> DataFrame:
    """Filter to valid records and scale each feature to mean 0 and standard deviation 1."""
    experience, salary, productivity, hours = map(col, _MEASURES)
    features = (experience.cast("double"), ln(salary), productivity, hours)
    points = pin(
        records.filter(experience.isNotNull() & is_positive(salary))
        .filter(is_finite(productivity) & is_finite(hours))
        .select("employee_id", *_MEASURES)
        .withColumns(dict(zip(_FEATURES, features)))
    )

    def stddev_or_null(name: str) -> Column:
        return when(F.min(name) < F.max(name), stddev_pop(name))

    moments = points.agg(
        *(struct(avg(name), stddev_or_null(name)) for name in _FEATURES)
    ).first()
    return points.withColumns(
        {
            name: (
                (col(name) - mean) / stddev
                if stddev and math.isfinite(stddev)
                else lit(0.0)
            )
            for name, (mean, stddev) in zip(_FEATURES, moments)
        }
    )


def _update_centroids(
    points: DataFrame, segment: Column, prev_segment: Column
) -> tuple[Centroids, float]:
    """Return the centroids and the fraction of points reassigned from ``prev_segment``."""
    segment_stats = (
        points.withColumns({"segment": segment, "before": prev_segment})
        .groupBy("segment")
        .agg(
            array(*map(avg, _FEATURES)).alias("centre"),
            count("*").alias("points"),
            count_if(col("segment") != col("before")).alias("moved"),
        )
        .collect()
    )
    reassigned, total = (
        sum(row[name] for row in segment_stats) for name in ("moved", "points")
    )
    return {row.segment: row.centre for row in segment_stats}, reassigned / max(
        total, 1
    )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and its ``segment``."""

    def distance_sql(segment: int) -> str:
        if segment not in centroids:
            return "double('inf')"
        diffs = (
            f"({name} - {value!r}D)"
            for name, value in zip(_FEATURES, centroids[segment])
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    candidates = (
        f"struct({distance_sql(s)} AS distance, {s} AS segment)"
        for s in range(_SEGMENTS)
    )
    return expr(f"least({', '.join(candidates)})")


def _reseed_empty_clusters(points: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster at the point farthest from its nearest centroid, if any."""
    reseeded = dict(centroids)
    for segment in sorted(set(range(_SEGMENTS)) - set(centroids)):
        farthest = points.agg(
            F.max(array(_nearest_centroid(reseeded)["distance"], *_FEATURES))
        ).first()[0]
        if farthest is None or farthest[0] < _DISTANCE_EPSILON:
            break
        reseeded[segment] = farthest[1:]
    return reseeded
