"""Listing valuation against comparable listings, and affordability metrics."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.geography import (
    MAP_UNIT_COLUMNS,
    PLACE_COLUMNS,
    map_unit,
    place_keys,
)
from rentlens.functions.measures import price_per_m2, rounded_price_per_m2
from rentlens.functions.text import normalize_name, distinct_words
from rentlens.operators.joins import materialized_lookup_join, lookup_join
from rentlens.operators.quantiles import Distribution
from rentlens.operators.running import with_running_aggregates
from rentlens.sources.scratch import materialize

_PEER_GROUP = (*PLACE_COLUMNS, "rooms")


def _listings_with_area(listings: DataFrame, *required_cols: str) -> DataFrame:
    """Keep listings with a positive area and non-null required columns, normalizing place keys."""
    predicate = " AND ".join(
        ["area_m2 > 0", *(f"{name} IS NOT NULL" for name in required_cols)]
    )
    return listings.filter(predicate).withColumns(place_keys())


def median_price_per_m2_by_place(
    listings: DataFrame, by: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Compute the exact median rent per square meter for each place, as the `norm` column.

    Values are rounded to cents first. Rows with a null grouping key are excluded.
    """
    distribution = Distribution(
        _listings_with_area(listings, *by), by, {"norm": rounded_price_per_m2()}
    )
    return distribution.agg(norm=distribution.exact_median("norm"))


def best_value_listings(listings: DataFrame, top: int = 5) -> DataFrame:
    """Return the `top` cheapest listings per square meter for each neighborhood and room count.

    Prices below half the group median are treated as placeholders and excluded.
    """
    with_id = listings.filter("id IS NOT NULL")
    priced = _listings_with_area(with_id, *_PEER_GROUP).withColumn(
        "price_per_m2", rounded_price_per_m2()
    )
    # Spark applies this top-k in every task before the shuffle, so no task gets a whole group.
    price_window = Window.partitionBy(*_PEER_GROUP).orderBy("price_per_m2", "id")
    return (
        materialized_lookup_join(
            priced,
            median_price_per_m2_by_place(with_id, _PEER_GROUP),
            _PEER_GROUP,
            "inner",
        )
        .filter("price_per_m2 * 2 >= norm")
        .groupBy(*_PEER_GROUP, "id")
        .agg(
            F.expr("min(price_per_m2) AS price_per_m2"),
            F.expr("double(min(norm)) AS group_median"),
        )
        .withColumn("value_rank", F.row_number().over(price_window))
        .filter(F.col("value_rank") <= top)
        .select(*_PEER_GROUP, "value_rank", "id", "price_per_m2", "group_median")
    )


def listing_percentiles(listings: DataFrame) -> DataFrame:
    """Compute each listing's exact price percentile within its city and the whole market.

    The percentile is the fraction of listings with a lower rent per square meter.
    """
    priced = listings.filter("area_m2 > 0").select(
        "id",
        normalize_name("city").alias("city"),
        rounded_price_per_m2().alias("price_per_m2"),
    )
    counts = (
        priced.groupingSets(
            [["price_per_m2", "city"], ["price_per_m2"]], "price_per_m2", "city"
        )
    ).agg(F.expr("grouping(city) = 1 AS market_wide"), F.expr("count(*) AS flats"))
    running_counts = with_running_aggregates(
        counts, ["market_wide", "city"], ["price_per_m2"], ["flats"]
    )
    share_expr = "coalesce(flats_before, 0) / flats_total AS share"
    shares = materialize(
        running_counts.selectExpr("market_wide", "city", "price_per_m2", share_expr)
    )
    city_shares = shares.filter("city IS NOT NULL").selectExpr(
        "city", "price_per_m2", "share AS cheaper_in_city"
    )
    market_shares = shares.filter("market_wide").selectExpr(
        "price_per_m2", "share AS cheaper_in_market"
    )
    with_city_share = lookup_join(priced, city_shares, ["city", "price_per_m2"])
    return lookup_join(with_city_share, market_shares, ["price_per_m2"])


def comparable_rents(
    listings: DataFrame, size_margin: Decimal = Decimal("0.1")
) -> DataFrame:
    """Compute the count and mean rent of each listing's comparables.

    Comparables have the same place and room count, and an area within `size_margin`. To avoid a
    self-join, each area is sorted together with its lower and upper bounds, and the range
    aggregates are the difference between the running totals at those bounds.
    """
    eligible = _listings_with_area(listings, *_PEER_GROUP)
    area_keys = [*_PEER_GROUP, "area_m2"]
    # `side` is -1 for the lower bound, 0 for the area itself and 1 for the upper bound. Using it
    # as the sort tie-breaker makes both bounds inclusive.
    range_points = (
        eligible.groupBy(*area_keys)
        .agg(F.count("*").alias("flats"), F.sum("price").alias("rents"))
        .withColumn("side", F.explode(F.lit([-1, 0, 1])))
        .selectExpr(
            *area_keys,
            "side",
            f"area_m2 * (1 + side * {size_margin}BD) AS position",
            "if(side = 0, flats, 0) AS flats",
            "if(side = 0, rents, 0) AS rents",
        )
    )
    range_totals = (
        with_running_aggregates(
            range_points, _PEER_GROUP, ["position", "side"], ["flats", "rents"]
        )
        .groupBy(*area_keys)
        .agg(
            F.expr("sum(side * flats_before) - 1 AS comparables"),
            F.expr("sum(side * rents_before) AS rents"),
        )
    )
    return materialized_lookup_join(eligible, range_totals, area_keys).selectExpr(
        "id",
        "area_m2",
        "price",
        "comparables",
        "try_divide(double(rents - price), comparables) AS comparable_price",
    )


def price_size_frontier(listings: DataFrame, min_price: int = 100) -> DataFrame:
    """Return the Pareto frontier of offers per map unit, minimizing price and maximizing area."""
    offers = (
        listings.filter(f"area_m2 IS NOT NULL AND price >= {min_price}")
        .groupBy("state", map_unit().alias("unit"), "price", "area_m2")
        .agg(F.count("*").alias("listings"), F.min("id").alias("example_id"))
    )
    with_running_max = with_running_aggregates(
        offers, MAP_UNIT_COLUMNS, ["price", "area_m2 DESC"], ["area_m2"], "max"
    )
    frontier = with_running_max.filter(
        "area_m2_before IS NULL OR area_m2 > area_m2_before"
    )
    return frontier.select(offers.columns)


def budget_reach(
    listings: DataFrame, budgets: Sequence[int] = (300, 500, 750, 1000, 1500)
) -> DataFrame:
    """Compute the count, share and median area of affordable listings per map unit and budget.

    A listing is affordable if its rent plus expenses is within the monthly budget.
    """
    with_budgets = listings.withColumn("unit", map_unit()).withColumn(
        "budget", F.explode(F.lit(list(budgets)))
    )
    is_affordable = F.expr("price + coalesce(expenses, 0) <= budget")
    measures = {
        "area": F.when(is_affordable, F.col("area_m2")),
        "affordable": F.when(is_affordable, 1),
    }
    distribution = Distribution(with_budgets, [*MAP_UNIT_COLUMNS, "budget"], measures)
    return distribution.agg(
        affordable=distribution.count("affordable"),
        affordable_share=distribution.count("affordable") / distribution.rows(),
        median_area_m2=distribution.median("area"),
    )


def title_term_premiums(
    listings: DataFrame, min_listings: int = 20, min_letters: int = 4
) -> DataFrame:
    """Compute the median relative price for each frequent title term.

    A listing's relative price is its rent per square meter divided by its neighborhood's median.
    """
    eligible = _listings_with_area(listings.filter("price > 0"))
    place_medians = Distribution(
        eligible, PLACE_COLUMNS, {"norm": price_per_m2()}
    ).medians()
    terms = (
        materialized_lookup_join(eligible, place_medians, PLACE_COLUMNS)
        .withColumn("relative_price", price_per_m2() / F.col("norm"))
        .withColumn(
            "term", F.explode(distinct_words("title", rf"\p{{L}}{{{min_letters},}}"))
        )
    )
    distribution = Distribution(
        terms, ["term"], {"median_relative_price": "relative_price"}
    )
    return distribution.medians(listings=distribution.rows()).filter(
        F.col("listings") >= min_listings
    )
