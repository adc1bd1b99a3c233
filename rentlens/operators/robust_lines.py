"""Regressions of rent on area that are robust to placeholder prices and luxury outliers.

Both fits make several passes over each state's distinct (area, price) points. Each pass is a single
aggregation into exact decimal sums, so results do not depend on row order or partitioning, and
the driver holds only the sums and the fitted lines.
"""

import math
from collections import defaultdict
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rentlens.functions.literals import typed_literal
from rentlens.operators.regression import with_points
from rentlens.sources.scratch import materialize
from rentlens.sources.small import collect_at_most, create_small_dataframe

_MAX_STATES = 1_000
_MAX_CELLS = 1_000_000
_MEDIAN_LINES_SCHEMA = (
    "state string, pairs bigint, slope double, intercept double, mean_abs_error double"
)
_RESIDUAL = "(y - line.intercept - line.slope * x)"
_SUMS = ("sum(copies) AS n", "sum(area_m2 * copies) AS x", "sum(price * copies) AS y")
_PRODUCTS = ("area_m2 * area_m2", "area_m2 * price", "price * price")
# Sum products as high and low parts so that placeholder values cannot overflow 38-digit decimals.
_SPLIT = 10**16


def _materialize_points(listings: DataFrame) -> DataFrame:
    listings_with_area = listings.filter("area_m2 IS NOT NULL")
    counts = listings_with_area.groupBy("state", "area_m2", "price").agg(
        F.count("*").alias("copies")
    )
    return materialize(with_points(counts))


def _join_lines(
    points: DataFrame, lines: dict[str, list[dict]], extra_field: str
) -> DataFrame:
    """Attach each state's `lines` to its points. Drop unmatched states unless `lines` is empty."""
    map_type = f"map<string, array<struct<slope: double, intercept: double, {extra_field}: double>>>"
    state_lines = F.try_element_at(typed_literal(lines, map_type), F.col("state"))
    with_lines = points.withColumn("lines", state_lines)
    return with_lines.filter("lines IS NOT NULL") if lines else with_lines


class _Fit(NamedTuple):
    slope: float | None = None
    intercept: float | None = None
    r2: float | None = None
    rms: float = 0.0


def _moments(points: DataFrame) -> dict[str, np.ndarray]:
    """Collect the count and the exact sums of x, y and their products for each state."""
    high_exprs = (
        f"sum(CAST({product} DIV {_SPLIT} AS DECIMAL(18)) * copies)"
        for product in _PRODUCTS
    )
    low_exprs = (f"sum({product} % {_SPLIT} * copies)" for product in _PRODUCTS)
    sums = points.groupBy("state").agg(*map(F.expr, (*_SUMS, *high_exprs, *low_exprs)))
    moments = {}
    for state, *totals in collect_at_most(sums, _MAX_STATES, "states"):
        linear_sums, high_sums, low_sums = np.reshape([*map(Fraction, totals)], (3, 3))
        moments[state] = np.concatenate([linear_sums, high_sums * _SPLIT + low_sums])
    return moments


def _least_squares(moments: np.ndarray) -> _Fit:
    n, x, y, xx, xy, yy = moments
    sxx = xx - x * x / n
    sxy = xy - x * y / n
    syy = yy - y * y / n
    if not sxx:
        return _Fit()
    slope = sxy / sxx
    r2 = float(slope * sxy / syy) if syy else None
    return _Fit(
        float(slope), float((y - slope * x) / n), r2, math.sqrt((syy - slope * sxy) / n)
    )


def trimmed_price_lines(
    listings: DataFrame,
    max_deviations: float = 4.0,
    min_residual: float = 1.0,
    max_passes: int = 20,
) -> DataFrame:
    """Fit a least-squares line per state, permanently dropping outliers until the fit converges.

    An outlier's absolute residual exceeds both `min_residual` and `max_deviations` times the RMSE.
    """
    points = _materialize_points(listings)
    totals = _moments(points)
    inlier_moments = dict(totals)
    bands = {state: [] for state in totals}
    unconverged = list(totals)
    for _ in range(max_passes):
        candidate_bands = {}
        for state in unconverged:
            slope, intercept, _, rmse = _least_squares(inlier_moments[state])
            if slope is not None:
                cutoff = max(min_residual, max_deviations * rmse)
                candidate_bands[state] = [
                    *bands[state],
                    dict(slope=slope, intercept=intercept, reach=cutoff),
                ]
        if not candidate_bands:
            break
        # The sums are exact, so aggregate only the few outliers and subtract them from the totals.
        is_outlier = f"exists(lines, line -> abs({_RESIDUAL}) > line.reach)"
        outlier_moments = _moments(
            _join_lines(points, candidate_bands, "reach").filter(is_outlier)
        )
        unconverged = [
            s
            for s in outlier_moments
            if totals[s][0] - outlier_moments[s][0] < inlier_moments[s][0]
        ]
        for state in unconverged:
            inlier_moments[state], bands[state] = (
                totals[state] - outlier_moments[state],
                candidate_bands[state],
            )
    results = [
        (
            state,
            len(bands[state]),
            int(m[0]),
            int(totals[state][0] - m[0]),
            *_least_squares(m)[:3],
        )
        for state, m in inlier_moments.items()
    ]
    return create_small_dataframe(
        listings.sparkSession,
        results,
        "state string, rounds int, rows_kept bigint, rows_dropped bigint,"
        " slope double, intercept double, r2 double",
    )


class _GridCells:
    """Grid cells of points, each represented by its centroid and weighted by its row count."""

    def __init__(self, cell_sums: list[Row]):
        centroids = sorted(
            (float(row.x / row.n), float(row.y / row.n), row.n) for row in cell_sums
        )
        self.x, self.y, self.weight = np.array(centroids).T
        self.rows = sum(cell.n for cell in cell_sums)

    def error(self, slope: float, intercept: float) -> float:
        return float(
            np.abs(self.y - intercept - slope * self.x) @ self.weight / self.rows
        )

    def median(self, values: np.ndarray) -> float:
        order = np.argsort(values)
        return float(
            values[order[np.searchsorted(np.cumsum(self.weight[order]), self.rows / 2)]]
        )

    def _line(self, slope: float) -> dict[str, float]:
        return {
            "slope": float(slope),
            "intercept": self.median(self.y - slope * self.x),
        }

    def best_line(self) -> dict[str, float]:
        """Fit by ternary search; with the optimal intercept, the error is convex in the slope."""
        max_slope = np.ptp(self.y) / np.diff(np.unique(self.x)).min(initial=np.inf)
        low, high = -max_slope, max_slope
        while high - low > 1e-12 * max(abs(low), abs(high), 1e-12):
            left, right = (2 * low + high) / 3, (low + 2 * high) / 3
            left_error, right_error = (
                self.error(**self._line(slope)) for slope in (left, right)
            )
            low = left if left_error >= right_error else low
            high = right if left_error <= right_error else high
        return self._line((low + high) / 2)


def _aggregate_grid_cells(
    points: DataFrame, lines: dict[str, list[dict]]
) -> dict[str, list[Row]]:
    """Aggregate each state's points into grid cells that widen with distance from its line.

    Both axes are logarithmic, so 18-digit amounts give fewer than 400 by 400 cells per state.
    """
    line = F.coalesce(
        F.expr("lines[0]"), F.expr("struct(0D AS slope, 0D AS intercept, 0D AS at)")
    )
    cell_keys = [
        F.expr(f"floor(asinh(100 * {offset}) * 4)")
        for offset in ("(x - line.at)", _RESIDUAL)
    ]
    cell_sums = (
        _join_lines(points, lines, "at")
        .withColumn("line", line)
        .groupBy("state", *cell_keys)
        .agg(*map(F.expr, (*_SUMS, "array(min(x), max(x)) AS areas")))
    )
    cells_by_state = defaultdict(list)
    for row in collect_at_most(cell_sums, _MAX_CELLS, "grid cells"):
        cells_by_state[row.state].append(row)
    return cells_by_state


def median_price_lines(
    listings: DataFrame, tolerance: float = 2e-4, max_passes: int = 30
) -> DataFrame:
    """Fit a least absolute deviations line per state, provably within `tolerance` of the optimum.

    Points are aggregated into grid cells. The best fit to the centroids gives a lower bound on the
    optimal error. A new grid along that line gives its true error, and a better line if the gap is
    still too large (based on Park and Klabjan, "An aggregate and iterative disaggregate algorithm
    with proven optimality in machine learning", 2016). The grid size is bounded regardless of the
    number of rows or passes. Raises `RuntimeError` if the fit does not converge in `max_passes`.
    """
    points = _materialize_points(listings)
    candidate_lines = {}
    lower_bounds = defaultdict(float)
    results = []
    for _ in range(max_passes):
        for state, cell_sums in _aggregate_grid_cells(points, candidate_lines).items():
            cells = _GridCells(cell_sums)
            if state in candidate_lines:
                slope, intercept, _ = candidate_lines.pop(state)[0].values()
                error = cells.error(slope, intercept)
                lower_bound = lower_bounds[state]
                if error - lower_bound <= tolerance * max(lower_bound, 1):
                    results.append((state, cells.rows, slope, intercept, error))
                    continue
            if len({area for row in cell_sums for area in row.areas}) > 1:
                line = cells.best_line()
                candidate_lines[state] = [{**line, "at": cells.median(cells.x)}]
                lower_bounds[state] = max(lower_bounds[state], cells.error(**line))
        if not candidate_lines:
            return create_small_dataframe(
                listings.sparkSession, results, _MEDIAN_LINES_SCHEMA
            )
    raise RuntimeError(
        f"no line within the tolerance after {max_passes} passes for {[*candidate_lines]}"
    )
