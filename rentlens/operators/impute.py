"""Median imputation of missing values from similar listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.geography import PLACE_COLUMNS, place_keys
from rentlens.functions.measures import area_bin
from rentlens.operators.joins import materialized_lookup_join
from rentlens.operators.quantiles import Distribution
from rentlens.schemas import AMOUNT

_LOCATION_MEDIAN_COLUMNS = {"area_median": "area_m2", "expenses_median": "expenses"}
_AREA_MEDIAN_COLUMNS = {"rooms_median": "rooms", "bedrooms_median": "bedrooms"}


def _exact_location_medians(
    listings: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    neighborhood_keys = [*within, *PLACE_COLUMNS]
    city_keys = [*within, "city"]
    keyed = listings.withColumns(place_keys())
    dist = Distribution(
        keyed,
        neighborhood_keys,
        _LOCATION_MEDIAN_COLUMNS,
        levels=[neighborhood_keys, city_keys],
    )
    medians = dist.agg(
        **{name: dist.exact_median(name) for name in _LOCATION_MEDIAN_COLUMNS}
    )
    # This window processes only one row per neighborhood, plus the city aggregate at level 1.
    city_medians = {
        f"city_{name}": F.expr(f"max(if(level = 1, {name}, NULL))").over(
            Window.partitionBy(city_keys)
        )
        for name in _LOCATION_MEDIAN_COLUMNS
    }
    return medians.withColumns(city_medians).filter("level = 0").drop("level")


def location_medians(listings: DataFrame) -> DataFrame:
    """Return the median area and expenses per neighborhood, alongside the city-level medians."""
    medians = _exact_location_medians(listings)
    median_columns = [name for name in medians.columns if name not in PLACE_COLUMNS]
    return medians.withColumns(
        {name: F.col(name).cast("double") for name in median_columns}
    )


def impute_by_location(listings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Impute missing area and expenses with the neighborhood median, falling back to the city's.

    A city's listings without a neighborhood form their own group; listings without a city are not
    imputed. Medians are rounded half up to two decimal places. `within` specifies optional extra
    grouping columns.
    """
    medians = (
        _exact_location_medians(listings.filter("city IS NOT NULL"), within)
        .withColumns(
            {
                name: F.coalesce(name, f"city_{name}").cast(AMOUNT)
                for name in _LOCATION_MEDIAN_COLUMNS
            }
        )
        .select(*within, *PLACE_COLUMNS, *_LOCATION_MEDIAN_COLUMNS)
    )
    imputed = {
        column: F.coalesce(column, median)
        for median, column in _LOCATION_MEDIAN_COLUMNS.items()
    }
    join_keys = {name: F.col(name) for name in within} | place_keys()
    return (
        materialized_lookup_join(listings, medians, join_keys)
        .withColumns(imputed)
        .drop(*_LOCATION_MEDIAN_COLUMNS)
    )


def area_bin_medians(listings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the listing count and median rooms and bedrooms per 10-square-metre area bin.

    `within` specifies optional extra grouping columns. Room counts have low cardinality, so a
    single pass that counts each value is enough.
    """
    grouped = listings.filter("area_m2 IS NOT NULL").groupBy(
        *within, area_bin().alias("area_bin")
    )
    medians = (
        F.median(column).alias(median)
        for median, column in _AREA_MEDIAN_COLUMNS.items()
    )
    return grouped.agg(F.count("*").alias("listings"), *medians)


def impute_by_area_bin(listings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Impute missing room and bedroom counts with the area bin median, truncated to an integer."""
    medians = area_bin_medians(listings, within).drop("listings")
    imputed = {
        c: F.coalesce(c, F.col(median).cast("int"))
        for median, c in _AREA_MEDIAN_COLUMNS.items()
    }
    join_keys = {name: F.col(name) for name in within} | {"area_bin": area_bin()}
    return (
        materialized_lookup_join(listings, medians, join_keys)
        .withColumns(imputed)
        .drop(*_AREA_MEDIAN_COLUMNS)
    )
