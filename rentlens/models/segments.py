"""Market segmentation with k-means on log area and log rent per square metre.

Initial centroids come from many cheap restarts on a fixed grid of counts. Lloyd's algorithm then
runs over all points, with one aggregation per iteration. Sums use decimals, so the result is
deterministic for the same rows, which it would not be with Spark ML's sampled initialization.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rentlens.sources.scratch import materialize
from rentlens.sources.small import collect_at_most, create_small_dataframe
from rentlens.sources.tables import Table

# Round so that equal ratios map to the same point despite floating-point error in the division.
_LOG_FEATURE_SQL = {
    "x": "rint(1e12 * ln(area_m2)) / 1e12",
    "y": "rint(1e12 * ln(double(price) / area_m2)) / 1e12",
}
_CELLS_PER_DEVIATION = 12
_GRID_RADIUS = 8 * _CELLS_PER_DEVIATION
_N_RESTARTS = 12
_MAX_PASSES = 100
_CONVERGENCE_THRESHOLD = 0.002


class _AxisScale(NamedTuple):
    mean: float
    deviation: float


def _weighted_mean_sql(expr: str) -> str:
    return f"double(sum(CAST({expr} * listings AS DECIMAL(38, 20)))) / sum(listings)"


def _with_log_features(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{expr} AS {axis}" for axis, expr in _LOG_FEATURE_SQL.items())
    )


def _compute_scales(points: DataFrame) -> dict[str, _AxisScale]:
    """Compute the mean and standard deviation of each axis.

    Values are shifted by their minimum so that a constant axis has a deviation of exactly 0.
    """
    minima = points.selectExpr(
        *(f"coalesce(min({axis}), 0) AS {axis}" for axis in _LOG_FEATURE_SQL)
    ).first()
    offsets = {axis: f"({axis} - {minima[axis]!r}D)" for axis in _LOG_FEATURE_SQL}
    moments = points.selectExpr(
        *(
            f"array({_weighted_mean_sql(v)}, {_weighted_mean_sql(f'{v} * {v}')}) AS {axis}"
            for axis, v in offsets.items()
        )
    ).first()
    scales = {}
    for axis in _LOG_FEATURE_SQL:
        mean, mean_sq = (moment or 0.0 for moment in moments[axis])
        scales[axis] = _AxisScale(
            minima[axis] + mean, math.sqrt(max(mean_sq - mean**2, 0))
        )
    return scales


def _standardize_features(df: DataFrame, scales: dict[str, _AxisScale]) -> DataFrame:
    return df.withColumns(
        {
            axis: (F.col(axis) - mean) / (stddev or 1)
            for axis, (mean, stddev) in scales.items()
        }
    )


def _grid_k_means(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the grid cells and return the inertia and centroids."""

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return (coords[:, :1] - centroids[:, 0]) ** 2 + (
            coords[:, 1:] - centroids[:, 1]
        ) ** 2

    centroids = rng.choice(coords, 1, p=weights / weights.sum())
    while len(centroids) < k:
        costs = weights * sq_distances(centroids).min(axis=1)
        centroids = np.vstack([centroids, rng.choice(coords, p=costs / costs.sum())])
    for _ in range(_MAX_PASSES):
        members = np.eye(k)[sq_distances(centroids).argmin(axis=1)].T * weights
        sizes = members.sum(axis=1, keepdims=True)
        previous, centroids = centroids, np.where(
            sizes, members @ coords / sizes.clip(1), centroids
        )
        if np.array_equal(previous, centroids):
            break
    return sq_distances(centroids).min(axis=1) @ weights, centroids


def _init_centroids(points: DataFrame, k: int, seed: int) -> np.ndarray:
    bins = (f"floor({axis} * {_CELLS_PER_DEVIATION})" for axis in _LOG_FEATURE_SQL)
    cell = (
        F.expr(f"greatest(least({expr}, {_GRID_RADIUS}), -{_GRID_RADIUS})")
        for expr in bins
    )
    centroid = F.expr(
        f"array({_weighted_mean_sql('x')}, {_weighted_mean_sql('y')}, sum(listings)) AS centroid"
    )
    grid = collect_at_most(
        points.groupBy(*cell).agg(centroid), (2 * _GRID_RADIUS + 1) ** 2, "grid"
    )
    cells = np.array(sorted(row.centroid for row in grid)).reshape(-1, 3)
    coords, weights = cells[:, :2], cells[:, 2]
    if len(cells) <= k:
        return coords
    rng = np.random.default_rng(seed)
    runs = (_grid_k_means(coords, weights, k, rng) for _ in range(_N_RESTARTS))
    _, centroids = min(runs, key=lambda run: run[0])
    return centroids


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `index`."""
    candidates = ", ".join(
        f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2) AS distance, {index} AS index)"
        for index, (x, y) in enumerate(centroids.tolist() or [(0, 0)])
    )
    return F.expr(f"array_min(array({candidates}))")


def _compute_segment_stats(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> list[Row]:
    """Compute each non-empty segment's mean, size, reassigned count and farthest point in one pass."""
    summary = (
        points.withColumns(
            {
                "new": _nearest_centroid(centroids),
                "old": _nearest_centroid(prev_centroids),
            }
        )
        .groupBy(F.col("new.index").alias("centre"))
        .agg(
            F.expr(
                f"array({_weighted_mean_sql('x')}, {_weighted_mean_sql('y')}) AS mean"
            ),
            F.expr("sum(listings) AS listings"),
            F.expr("sum(if(new.index = old.index, 0, listings)) AS moved"),
            F.expr("min(x) < max(x) OR min(y) < max(y) AS divisible"),
            F.expr("max(array(new.distance, x, y)) AS farthest"),
        )
    )
    return sorted(collect_at_most(summary, len(centroids), "segments"))


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, list[Row]]:
    """Run Lloyd's algorithm until assignments converge, and return the centroids and segments.

    While there are fewer than `k` segments, the farthest point of a splittable one seeds another.
    """
    segments, prev_centroids = [], centroids
    for _ in range(_MAX_PASSES):
        stats = _compute_segment_stats(points, centroids, prev_centroids)
        outliers = [row.farthest for row in stats if row.divisible]
        complete = len(stats) == k or not outliers
        reassigned, total = (
            sum(row[name] for row in stats) for name in ("moved", "listings")
        )
        if (
            complete
            and len(segments) == len(stats)
            and reassigned <= _CONVERGENCE_THRESHOLD * total
        ):
            return prev_centroids, segments
        segments, prev_centroids = stats, centroids
        centroids = np.array(
            [row.mean for row in stats] + ([] if complete else [max(outliers)[1:]])
        )
    raise RuntimeError(
        f"the segments did not settle in {_MAX_PASSES} passes; try another seed"
    )


def build_segments(
    listings: DataFrame, output: str, k: int = 6, min_price: int = 100, seed: int = 0
) -> DataFrame:
    """Assign a `segment_no` to each listing with a positive area and a price of `min_price` or more.

    Up to `k` segments are numbered by ascending flat area. Their sizes and centroids, as geometric
    means, are written to the `segments` table.
    """
    spark = listings.sparkSession
    valid_df = listings.filter(f"area_m2 > 0 AND price >= {min_price}").select(
        "id", "area_m2", "price"
    )
    counts = valid_df.groupBy("area_m2", "price").agg(F.count("*").alias("listings"))
    log_features = materialize(_with_log_features(counts))
    scales = _compute_scales(log_features)
    points = _standardize_features(log_features, scales)
    centroids, segments = _refine_centroids(points, _init_centroids(points, k, seed), k)

    segment_numbers, summary = [0] * k, []
    for number, segment in enumerate(sorted(segments, key=lambda row: row.mean), 1):
        segment_numbers[segment.centre] = number
        axes = zip(scales.values(), segment.mean, strict=True)
        centroid = (
            math.exp(scale.mean + scale.deviation * z_score) for scale, z_score in axes
        )
        summary.append((number, segment.listings, *centroid))
    schema = "segment_no int, listings bigint, area_m2 double, price_per_m2 double"
    Table(spark, f"{output}/segments").replace(
        create_small_dataframe(spark, summary, schema)
    )
    segment_no = F.get(
        F.lit(segment_numbers), _nearest_centroid(centroids)["index"]
    ).alias("segment_no")
    return _standardize_features(_with_log_features(valid_df), scales).select(
        *valid_df.columns, segment_no
    )
