"""Weekly market trends. Weeks start on Monday, and each window partition has one row per week."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.dates import week_start
from rentlens.functions.measures import dollar_value
from rentlens.operators.quantiles import Distribution
from rentlens.settings import DOLLARS, PESOS, CleaningSettings
from rentlens.sources.scratch import materialize


def _previous_week_value(column: str, keys: Sequence[str]) -> Column:
    """Return the column's value in the previous calendar week, or null if that week has no row."""
    window = Window.partitionBy(*keys).orderBy("week_start")
    is_consecutive = F.datediff("week_start", F.lag("week_start").over(window)) == 7
    return F.when(is_consecutive, F.lag(column).over(window))


def _latest_per_week(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each listing's latest value per week, breaking timestamp ties by highest value."""
    grouped = df.filter("id IS NOT NULL").groupBy(
        "id", key, week_start("fecha_scrape").alias("week_start")
    )
    return grouped.agg(
        F.expr(f"max(struct(fecha_scrape, {value_col})).{value_col} AS {value_col}")
    )


def weekly_listing_changes(snapshots: DataFrame) -> DataFrame:
    """Count active, new, retained, returning and removed listings per region and week."""
    listing_weeks = (
        snapshots.filter("id IS NOT NULL")
        .groupBy("region", "id")
        .agg(F.sort_array(F.collect_set(week_start("fecha_scrape"))).alias("weeks"))
        .selectExpr("region", "weeks", "posexplode(weeks) AS (position, week_start)")
        .withColumn(
            "days_away", F.expr("datediff(week_start, get(weeks, position - 1))")
        )
    )
    weekly_counts = listing_weeks.groupBy("region", "week_start").agg(
        F.expr("count(*) AS active_ids"),
        F.expr("count_if(position = 0) AS new_ids"),
        F.expr("count_if(days_away = 7) AS kept_ids"),
        F.expr("count_if(days_away > 7) AS returned_ids"),
    )
    previous_active = F.coalesce(
        _previous_week_value("active_ids", ["region"]), F.lit(0)
    )
    return weekly_counts.withColumn("gone_ids", previous_active - F.col("kept_ids"))


def weekly_rent_trend(
    snapshots: DataFrame,
    ars_per_usd: Decimal = CleaningSettings.ars_per_usd,
    max_rent: int = CleaningSettings.max_usd_rent,
) -> DataFrame:
    """Compute each region's weekly and rolling four-week median USD rent and week-over-week ratio."""
    rents = snapshots.withColumn("rent", dollar_value("precio", "moneda", ars_per_usd))
    weekly_rents = _latest_per_week(
        rents.filter(f"precio > 0 AND rent <= {max_rent}"), "region", "rent"
    )
    rolling_rents = (
        materialize(weekly_rents.drop("id"))
        .withColumn("age", F.explode(F.lit([0, 7, 14, 21])))
        .withColumn("week_start", F.date_add("week_start", "age"))
    )
    measures = {
        "median_rent": F.expr("if(age = 0, rent, NULL)"),
        "median_rent_4w": "rent",
    }
    distribution = Distribution(rolling_rents, ["region", "week_start"], measures)
    return (
        distribution.medians(listings=distribution.count("median_rent"))
        .filter("listings > 0")
        .withColumn(
            "week_ratio",
            F.col("median_rent") / _previous_week_value("median_rent", ["region"]),
        )
    )


def repeat_rent_index(snapshots: DataFrame) -> DataFrame:
    """Compute a chained weekly index per currency from listings priced in consecutive weeks.

    Comparing each listing with itself controls for changes in the listing mix.
    """
    priced = snapshots.filter(F.col("moneda").isin(PESOS, DOLLARS)).filter("precio > 0")
    cumulative_growth = F.sum("growth").over(
        Window.partitionBy("moneda").orderBy("week_start")
    )
    return (
        _latest_per_week(priced, "moneda", "precio")
        .withColumn(
            "growth",
            F.ln(F.col("precio") / _previous_week_value("precio", ["moneda", "id"])),
        )
        .groupBy("moneda", "week_start")
        .agg(
            F.expr("count(growth) AS matched_ids"),
            F.expr("coalesce(avg(growth), 0) AS growth"),
        )
        .withColumns(
            {
                "week_ratio": F.exp("growth"),
                "rent_index": 100 * F.exp(cumulative_growth),
            }
        )
        .drop("growth")
    )


def crawl_coverage(snapshots: DataFrame) -> DataFrame:
    """Estimate the number of active listings and the fraction crawled, per region and week.

    Each run captures only some listings. The bias-corrected Chao2 estimator infers how many were
    missed from the counts seen on exactly one and two days. It requires at least two crawl days.
    """
    weekday_bit = F.expr("shiftleft(1, weekday(date(fecha_scrape)))")
    unseen_estimate = "(crawl_days - 1) / crawl_days * seen_once * (seen_once - 1) / (2 * (seen_twice + 1))"
    return (
        snapshots.filter("id IS NOT NULL")
        .groupBy("region", week_start("fecha_scrape").alias("week_start"), "id")
        .agg(F.bit_or(weekday_bit).alias("days"))
        .groupBy("region", "week_start")
        .agg(
            F.expr("bit_count(bit_or(days)) AS crawl_days"),
            F.expr("count(*) AS seen_ids"),
            F.expr("count_if(bit_count(days) = 1) AS seen_once"),
            F.expr("count_if(bit_count(days) = 2) AS seen_twice"),
        )
        .withColumn(
            "estimated_ids",
            F.expr(f"if(crawl_days > 1, seen_ids + {unseen_estimate}, NULL)"),
        )
        .withColumn("coverage", F.expr("seen_ids / estimated_ids"))
    )
