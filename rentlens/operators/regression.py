"""Ordinary least squares regression of rent on area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.joins import lookup_join
from rentlens.sources.scratch import materialize

# Detect constant columns by comparing min and max, since variance is subject to rounding error.
_SLOPE = "if(min(x) < max(x), try_divide(covar_pop(x, y), var_pop(x)), NULL)"
_R = f"if(min(y) < max(y), {_SLOPE} * sqrt(try_divide(var_pop(x), var_pop(y))), NULL)"
_STATISTICS = {
    "pairs": "count(x)",
    "slope": _SLOPE,
    "intercept": f"avg(y) - {_SLOPE} * avg(x)",
    "r": _R,
    "r2": f"pow({_R}, 2)",
}


def with_points(listings: DataFrame) -> DataFrame:
    """Add area and rent as double columns `x` and `y`; both are null if either input is null."""
    both_present = "area_m2 IS NOT NULL AND price IS NOT NULL"
    return listings.selectExpr(
        "*",
        f"if({both_present}, double(area_m2), NULL) AS x",
        f"if({both_present}, double(price), NULL) AS y",
    )


def regression_statistics(*names: str) -> list[Column]:
    """Return aggregates over `with_points` rows: any of `pairs`, `slope`, `intercept`, `r`, `r2`.

    The coefficients are null with fewer than two distinct areas; `r` and `r2` also require two
    distinct prices. All use fixed-size state, so they support any group size and streaming.
    """
    return [F.expr(f"{_STATISTICS[name]} AS {name}") for name in names or _STATISTICS]


def price_size_regression(listings: DataFrame, group_key: str = "state") -> DataFrame:
    """Compute coefficients, R and R-squared per group, and overall under a null group key."""
    # A sentinel row ensures the overall result row exists even when there are no listings.
    sentinel = listings.sparkSession.sql("SELECT true AS is_anchor")
    points = with_points(listings).unionByName(sentinel, allowMissingColumns=True)
    fits = points.groupingSets(
        [[group_key, "is_anchor"], []], group_key, "is_anchor"
    ).agg(*regression_statistics())
    return fits.filter("is_anchor IS NULL").drop("is_anchor")


def fitted_points(
    listings: DataFrame, fits: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Predict the rent of each listing with an area from its group's `slope` and `intercept`."""
    points = listings.filter("area_m2 IS NOT NULL").select(
        "id", *group_keys, "area_m2", "price"
    )
    return lookup_join(
        points, fits.select(*group_keys, "slope", "intercept"), group_keys
    ).selectExpr(*points.columns, "intercept + slope * area_m2 AS fitted_price")


def regression_points(
    listings: DataFrame, group_keys: Sequence[str] = ("state",)
) -> DataFrame:
    """Return scatter plot data: each listing with an area and its fitted rent within its group."""
    fits = (
        with_points(listings)
        .groupBy(*group_keys)
        .agg(*regression_statistics("slope", "intercept"))
    )
    return fitted_points(listings, materialize(fits), group_keys)
