"""Dashboard metrics: KPIs, map statistics and the capital's premium over the suburbs."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.geography import (
    MAP_UNIT_COLUMNS,
    PLACE_COLUMNS,
    map_unit,
    place_keys,
)
from rentlens.functions.measures import area_bin, price_per_m2
from rentlens.operators.joins import lookup_join
from rentlens.operators.quantiles import Distribution, GroupingSets, rollup_levels
from rentlens.operators.regression import regression_statistics, with_points
from rentlens.settings import CAPITAL, SUBURBS

KPIS = ("listings", "median_price", "median_area_m2", "median_price_per_m2")


def kpi_measures() -> dict[str, Column]:
    """Map each median KPI name to its input expression: rent, area or rent per square metre."""
    return dict(
        zip(KPIS[1:], (F.col("price"), F.col("area_m2"), price_per_m2()), strict=True)
    )


def _listing_share(*partition_columns: str) -> Column:
    # This window processes only one row per map unit.
    total = F.sum("listings").over(Window.partitionBy(*partition_columns))
    return F.try_divide("listings", total).alias("listing_share")


def market_kpis(
    listings: DataFrame, by: Sequence[str] = (), levels: GroupingSets | None = None
) -> DataFrame:
    """Compute the listing count and exact medians of `kpi_measures`, overall or per group."""
    dist = Distribution(listings, by, kpi_measures(), levels=levels)
    return dist.medians(listings=dist.rows())


def state_kpis(listings: DataFrame) -> DataFrame:
    """Compute KPIs per state, plus a market-wide row with state `ALL`."""
    kpis = market_kpis(listings, ["state"], rollup_levels(["state"]))
    return kpis.selectExpr("if(level = 0, state, 'ALL') AS state", *KPIS)


def kpis_with_regression(
    listings: DataFrame, by: Sequence[str], levels: GroupingSets, *statistics: str
) -> DataFrame:
    """Compute `market_kpis` and the requested `regression_statistics` for each grouping set."""
    grouped = with_points(listings).groupingSets([list(level) for level in levels], *by)
    regressions = grouped.agg(
        F.expr("grouping_id() AS level"), *regression_statistics(*statistics)
    )
    return lookup_join(market_kpis(listings, by, levels), regressions, [*by, "level"])


def market_overview(listings: DataFrame) -> DataFrame:
    """Compute KPIs, listing share and rent-area regression overall, per state and per map unit."""
    statistics = ("slope", "intercept", "r", "r2")
    with_unit = listings.withColumn("unit", map_unit())
    overview = kpis_with_regression(
        with_unit, MAP_UNIT_COLUMNS, rollup_levels(MAP_UNIT_COLUMNS), *statistics
    )
    geo_level = F.expr(
        "CASE level WHEN 0 THEN 'unit' WHEN 1 THEN 'state' ELSE 'all' END"
    )
    count_columns = "listings", _listing_share("level")
    return overview.select(
        geo_level.alias("geo_level"),
        *MAP_UNIT_COLUMNS,
        *count_columns,
        *KPIS[1:],
        *statistics,
    )


def kpi_cube(
    listings: DataFrame, filters: Sequence[str] = ("state", "rooms", "bedrooms")
) -> DataFrame:
    """Compute KPIs, R and R-squared for every combination of dashboard filters.

    The `by_<filter>` columns flag which filters are active in each row.
    """
    grouping_sets = [
        s for size in range(len(filters) + 1) for s in combinations(filters, size)
    ]
    filter_flags = [
        f"getbit(level, {len(filters) - position}) = 0 AS by_{name}"
        for position, name in enumerate(filters, 1)
    ]
    cube = kpis_with_regression(listings, filters, grouping_sets, "r", "r2")
    return cube.selectExpr(*filter_flags, *filters, *KPIS, "r", "r2")


def region_price_per_m2(
    listings: DataFrame, by: Sequence[str] = ("state",)
) -> DataFrame:
    """Compute the listing count and median rent per square metre for each group."""
    dist = Distribution(listings, by, {"median_price_per_m2": price_per_m2()})
    return dist.medians(listings=dist.rows())


def geo_unit_stats(listings: DataFrame) -> DataFrame:
    """Compute count, share and median rent per square metre by map unit (comuna or county)."""
    units = region_price_per_m2(
        listings.withColumn("unit", map_unit()), MAP_UNIT_COLUMNS
    )
    return units.select(
        *MAP_UNIT_COLUMNS, "listings", _listing_share(), "median_price_per_m2"
    )


def _distribution_by_state(listings: DataFrame, by: Sequence[str]) -> Distribution:
    states = {"capital_median": CAPITAL, "suburbs_median": SUBURBS}
    measures = {
        name: F.when(F.col("state") == s, price_per_m2()) for name, s in states.items()
    }
    return Distribution(listings.filter("area_m2 > 0"), by, measures)


def region_premium(listings: DataFrame) -> DataFrame:
    """Compute the capital's premium over the suburbs in median rent per square metre."""
    medians = _distribution_by_state(listings, []).medians()
    return medians.withColumn(
        "premium", F.expr("try_divide(capital_median, suburbs_median) - 1")
    )


def size_adjusted_premium(listings: DataFrame) -> DataFrame:
    """Compute the capital's premium per area bin, and its mean weighted by listing count.

    Small apartments cost more per square metre, so size mix confounds the unadjusted premium.
    """
    dist = _distribution_by_state(
        listings.withColumn("area_bin", area_bin()), ["area_bin"]
    )
    weight = "if(price_ratio IS NULL, NULL, capital_listings + suburbs_listings)"
    # This unpartitioned window processes only one row per area bin.
    mean_ratio = f"sum(price_ratio * {weight}) OVER () / sum({weight}) OVER ()"
    return (
        dist.medians(
            capital_listings=dist.count("capital_median"),
            suburbs_listings=dist.count("suburbs_median"),
        )
        .filter("capital_listings > 0 AND suburbs_listings > 0")
        .withColumn("price_ratio", F.try_divide("capital_median", "suburbs_median"))
        .withColumn("adjusted_premium", F.expr(f"{mean_ratio} - 1"))
    )


def scatter_density(
    listings: DataFrame, area_step: int = 10, price_step: int = 50
) -> DataFrame:
    """Build a 2D histogram of rent and area for each state."""
    points = listings.filter("area_m2 IS NOT NULL")
    bin_counts = points.groupBy(
        "state",
        F.expr(f"bigint(area_m2 - pmod(area_m2, {area_step})) AS area_from"),
        F.expr(f"bigint(price - pmod(price, {price_step})) AS price_from"),
    ).agg(F.count("*").alias("listings"))
    totals = bin_counts.groupBy("state").agg(F.sum("listings").alias("total"))
    return lookup_join(bin_counts, totals, ["state"]).selectExpr(
        *bin_counts.columns, "listings / total AS state_share"
    )


def rent_distribution(
    listings: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute exact percentiles of `rent` and `total` (with expenses) by map unit and rooms."""
    stack_expr = "stack(2, 'rent', double(price), 'total', double(price + expenses))"
    costs = listings.withColumn("unit", map_unit()).selectExpr(
        "*", f"{stack_expr} AS (cost_kind, cost)"
    )
    non_null_costs = costs.filter("cost IS NOT NULL")
    keys = [*MAP_UNIT_COLUMNS, "rooms", "cost_kind"]
    dist = Distribution(non_null_costs, keys, {"cost": "cost"}, percents=percents)
    percentiles = {
        f"p{percent}": dist.percentile("cost", percent) for percent in percents
    }
    return dist.agg(listings=dist.rows(), **percentiles)


def neighborhood_ranking(listings: DataFrame, min_listings: int = 10) -> DataFrame:
    """Rank each state's neighborhoods by median rent per square metre, highest first.

    `city_ratio` is the neighborhood median divided by the city median.
    """
    keyed = listings.filter("city IS NOT NULL AND area_m2 > 0").withColumns(
        place_keys()
    )
    neighborhood_keys = ["state", *PLACE_COLUMNS]
    city_keys = ["state", "city"]
    median = F.col("median_price_per_m2")
    measures = {"median_price_per_m2": price_per_m2()}
    dist = Distribution(
        keyed, neighborhood_keys, measures, levels=[neighborhood_keys, city_keys]
    )
    # Both windows process one row per neighborhood, regardless of its listing count.
    city_median = F.max(F.when(F.col("level") == 1, median)).over(
        Window.partitionBy(*city_keys)
    )
    rank_window = Window.partitionBy("state").orderBy(F.round(median, 6).desc())
    return (
        dist.medians(listings=dist.rows())
        .withColumn("city_ratio", F.try_divide(median, city_median))
        .filter(f"neighborhood <> '' AND listings >= {min_listings}")
        .withColumn("state_rank", F.rank().over(rank_window))
        .drop("level")
    )
