import numpy as np
import pytest

from rentlens import schemas
from rentlens.operators.robust_lines import median_price_lines, trimmed_price_lines
from tests.support import as_tuples, assert_same_rows, create_df, read_table_rows

EDGE_CASE_POINTS_BY_STATE = {
    "one area": [(40, 100), (40, 900)],
    "one price": [(30, 500), (60, 500), (90, 500)],
    "two close points": [(40, 500), (40.01, 501)],
    "close areas": [
        (40 + n % 5 / 100, 500 + n % 5 * 90 + n * n % 13) for n in range(99)
    ],
    "exact line": [(area, 7 * area + 3) for area in range(20, 60)],
    "outlier holds the only other area": [(40, 500)] * 60 + [(80, 0), (80, 9000)],
    "endless tail": [(30 + n % 7, 400) for n in range(200)]
    + [(33, 3**n) for n in range(7, 33)],
}


@pytest.fixture(params=["sample", "awkward", "empty", "odd states"])
def listings(request) -> list[dict]:
    if request.param == "odd states":
        points = [
            (state, *point)
            for state, points in EDGE_CASE_POINTS_BY_STATE.items()
            for point in points
        ]
        return [
            dict(zip(("state", "area_m2", "price"), point, strict=True))
            for point in points
        ]
    return read_table_rows(
        request.getfixturevalue(f"{request.param}_dir"), "published_listings"
    )


def group_points_by_state(listings) -> dict[str, np.ndarray]:
    rows_with_area = [row for row in listings if row["area_m2"] is not None]
    return {
        state: np.array(
            [(r["area_m2"], r["price"]) for r in rows_with_area if r["state"] == state],
            float,
        ).T
        for state in {row["state"] for row in rows_with_area}
    }


def fit_trimmed_line(x, y) -> tuple:
    n_points, passes = len(x), 0
    while len(set(x)) > 1 and passes < 20:
        residuals = abs(y - np.polyval(np.polyfit(x, y, 1), x))
        inlier_mask = residuals <= max(1, 4 * np.sqrt(np.mean(residuals**2)))
        if inlier_mask.all():
            break
        x = x[inlier_mask]
        y = y[inlier_mask]
        passes = passes + 1
    coefficients = np.polyfit(x, y, 1) if len(set(x)) > 1 else (None, None)
    r2 = np.corrcoef(x, y)[0, 1] ** 2 if len(set(x)) > 1 and len(set(y)) > 1 else None
    return passes, len(x), n_points - len(x), *coefficients, r2


def compute_least_absolute_error(x, y) -> float:
    """Return the minimum mean absolute error of any linear fit.

    An optimal line passes through a data point, and its slope is a weighted median of the
    slopes from that point to the others.
    """
    errors = []
    for pivot_x, pivot_y in set(zip(x, y, strict=True)):
        dx, dy = x - pivot_x, y - pivot_y
        slopes = dy[dx != 0] / dx[dx != 0]
        weights = abs(dx[dx != 0])
        slope = np.quantile(slopes, 0.5, weights=weights, method="inverted_cdf")
        errors.append(abs(dy - slope * dx).mean())
    return min(errors)


def test_trimmed_lines_match_numpy(spark, listings):
    expected = [
        (state, *fit_trimmed_line(*points))
        for state, points in group_points_by_state(listings).items()
    ]
    assert_same_rows(
        trimmed_price_lines(create_df(spark, listings, schemas.CLEAN_LISTINGS)),
        expected,
    )


def test_max_placeholder_prices_are_trimmed_without_overflow(spark):
    valid_rows = [
        {"state": "x", "area_m2": area, "price": 7 * area + 3} for area in range(20, 60)
    ] * 200
    placeholder_rows = [
        {"state": "x", "area_m2": 40, "price": "9999999999999999.99"}
    ] * 200
    lines_df = trimmed_price_lines(
        create_df(spark, valid_rows + placeholder_rows, schemas.CLEAN_LISTINGS)
    )
    assert_same_rows(
        lines_df, [("x", 1, len(valid_rows), len(placeholder_rows), 7.0, 3.0, 1.0)]
    )


def test_median_lines_are_near_optimal_and_independent_of_row_order(spark, listings):
    lines = median_price_lines(
        create_df(spark, listings, schemas.CLEAN_LISTINGS)
    ).collect()
    fittable_points = {
        state: p
        for state, p in group_points_by_state(listings).items()
        if len(set(p[0])) > 1
    }
    assert sorted(line.state for line in lines) == sorted(fittable_points)
    for line in lines:
        x, y = fittable_points[line.state]
        mae = abs(y - line.intercept - line.slope * x).mean()
        min_mae = compute_least_absolute_error(x, y)
        assert line.pairs == len(x) and line.mean_abs_error == pytest.approx(
            mae, abs=1e-8
        )
        assert mae <= max(1.001 * min_mae, min_mae + 0.001)
    shuffled_df = create_df(spark, listings[::-1], schemas.CLEAN_LISTINGS).repartition(
        3
    )
    assert sorted(as_tuples(median_price_lines(shuffled_df))) == sorted(
        as_tuples(lines)
    )


def test_median_lines_raise_if_not_converged_within_max_passes(spark):
    rows = [
        {"state": "x", "area_m2": 20 + n % 37, "price": 300 + n * n % 501}
        for n in range(400)
    ]
    with pytest.raises(RuntimeError, match="after 1 passes"):
        median_price_lines(create_df(spark, rows, schemas.CLEAN_LISTINGS), max_passes=1)
