"""How much the headline numbers owe to the exchange rate and to filled-in areas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.cleaning import clean_listings, complete_listings
from rentlens.operators.currency import convert_price
from rentlens.operators.market import KPIS, kpis_with_regression, market_kpis
from rentlens.operators.places import assign_state
from rentlens.settings import CleaningSettings, RuleBook
from rentlens.sources.scratch import materialize


def exchange_rate_sensitivity(
    raw_listings: DataFrame,
    rates: DataFrame,
    rules: RuleBook,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Compute each state's KPIs at the `fixed` rate and the `lowest` and `highest` published rates.

    Only peso rents depend on the rate, and their share varies by state. Rows are repaired,
    deduplicated and imputed once for all scenarios.
    """
    scenarios = rates.filter("ars_per_usd > 0").selectExpr(
        f"map('fixed', {settings.ars_per_usd}BD,"
        " 'lowest', min(ars_per_usd), 'highest', max(ars_per_usd))"
    )
    listings = assign_state(complete_listings(raw_listings, rules.places, settings))
    scenario_listings = (
        materialize(listings.select("state", "price", "currency", "area_m2"))
        .withColumn("scenarios", scenarios.scalar())
        .selectExpr("*", "explode(scenarios) AS (scenario, ars_per_usd)")
        .filter("ars_per_usd IS NOT NULL")
    )
    converted = convert_price(scenario_listings, F.col("ars_per_usd"))
    return market_kpis(converted, ["scenario", "ars_per_usd", "state"])


def imputation_impact(
    raw_listings: DataFrame,
    rules: RuleBook,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Compute each state's KPIs and R by area source: `stated`, `unstated` and `all`.

    Imputed areas are independent of the rent, so they weaken the rent-area correlation.
    """
    area_source = F.expr(
        f"if(surface_m2 >= {settings.min_area_m2}, 'stated', 'unstated')"
    )
    keys = ["state", "area_source"]
    cleaned = clean_listings(
        raw_listings.withColumn("area_source", area_source), rules, settings
    )
    points = materialize(cleaned.select(*keys, "price", "area_m2"))
    summary = kpis_with_regression(points, keys, [keys, ["state"]], "r")
    return summary.fillna("all", "area_source").select(*keys, *KPIS, "r")
