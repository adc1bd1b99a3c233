"""Listing history derived from the observations in accumulated snapshots.

Paid listings appear in nearly every run, so no step sorts all observations of a listing in one
task. They are pre-aggregated by day, and only the daily rows (at most one per date) are sorted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.schemas import CURRENT_FIELDS

_SAME_CURRENCY = "asking.moneda <=> previous.moneda"
_PRICE_CHANGES = {
    "raises": f"{_SAME_CURRENCY} AND asking.precio > previous.precio",
    "cuts": f"{_SAME_CURRENCY} AND asking.precio < previous.precio",
    "currency_switches": f"NOT ({_SAME_CURRENCY})",
}


def _price_observations(snapshots: DataFrame, period: Column) -> DataFrame:
    """Return the highest `asking` price per listing and scrape time.

    `previous` holds the listing's preceding price within the same period.
    """
    period_window = Window.partitionBy("id", "period").orderBy("fecha_scrape")
    return (
        snapshots.filter(
            "id IS NOT NULL AND precio IS NOT NULL AND fecha_scrape IS NOT NULL"
        )
        .groupBy("id", "fecha_scrape")
        .agg(F.expr("max(struct(precio, moneda)) AS asking"))
        .withColumn("period", period)
        .withColumn("previous", F.lag("asking").over(period_window))
    )


def _count_events_per_period(observations: DataFrame, **events: str) -> DataFrame:
    """Count events per listing and period; each is a SQL condition on `asking` and `previous`."""
    return observations.groupBy("id", "period").agg(
        F.expr("min(fecha_scrape) AS opened_at"),
        F.expr("min_by(asking, fecha_scrape) AS asking"),
        F.expr("max_by(asking, fecha_scrape) AS closing"),
        *(
            F.expr(f"count_if(previous IS NOT NULL AND {cond}) AS {name}")
            for name, cond in events.items()
        ),
    )


def _flag_period_start_events(periods: DataFrame, **events: str) -> DataFrame:
    """Add `<event>_at_opening`: 1 if the event occurred at the period's first observation."""
    previous = F.lag("closing").over(Window.partitionBy("id").orderBy("period"))
    flags = (
        f"int(previous IS NOT NULL AND {cond}) AS {name}_at_opening"
        for name, cond in events.items()
    )
    return periods.withColumn("previous", previous).selectExpr("*", *flags)


def price_history(snapshots: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 price history; a version is valid until the next starts."""
    price_changed = "asking <> previous"
    listing_window = Window.partitionBy("id").orderBy("period")
    day_window = Window.partitionBy("id", "period").orderBy("fecha_scrape")
    observations = _price_observations(snapshots, F.expr("date(fecha_scrape)"))
    cumulative_changes = F.sum(F.expr("changes + changes_at_opening")).over(
        listing_window
    )
    daily_versions = _flag_period_start_events(
        _count_events_per_period(observations, changes=price_changed),
        changes=price_changed,
    ).select(
        "id",
        "period",
        (1 + cumulative_changes - F.col("changes")).alias("opening_version"),
        F.lead("opened_at").over(listing_window).alias("next_opening"),
    )
    return (
        observations.withColumns(
            {
                "changes_today": F.count_if(F.expr(price_changed)).over(day_window),
                "next_today": F.lead("fecha_scrape").over(day_window),
            }
        )
        .join(daily_versions, ["id", "period"], "left")
        .groupBy(
            "id", F.expr("int(opening_version + changes_today) AS version_no"), "asking"
        )
        .agg(
            F.expr("min(fecha_scrape) AS valid_from"),
            F.expr(
                "max_by(coalesce(next_today, next_opening), fecha_scrape) AS valid_to"
            ),
            F.expr("count(*) AS sightings"),
        )
        .select("id", "version_no", "asking.*", "valid_from", "valid_to", "sightings")
    )


def price_summaries(snapshots: DataFrame, period: Column) -> DataFrame:
    """Return the first price, last price and change counts per priced listing and `period`."""
    return _count_events_per_period(
        _price_observations(snapshots, period), **_PRICE_CHANGES
    ).drop("opened_at")


def price_changes(summaries: DataFrame) -> DataFrame:
    """Roll up `price_summaries` into raises, cuts, currency switches and last price per listing."""
    return (
        _flag_period_start_events(summaries, **_PRICE_CHANGES)
        .groupBy("id")
        .agg(
            *(
                F.expr(f"sum({name} + {name}_at_opening) AS {name}")
                for name in _PRICE_CHANGES
            ),
            F.expr("max_by(closing, period) AS latest"),
        )
        .select("id", *_PRICE_CHANGES, "latest.*")
    )


def time_on_market(snapshots: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Sessionize each listing's observations into spells (continuous periods on the market).

    A gap longer than `max_gap_days` starts a new spell. A spell is `still_open` if its last
    observation is within `max_gap_days` of the latest scrape in the dataset.
    """
    if max_gap_days < 1:
        raise ValueError("a spell must be able to span a day")
    max_gap = F.lit(timedelta(days=max_gap_days))
    listing_window = Window.partitionBy("id").orderBy("first_seen")
    gap = F.col("first_seen") - F.lag("last_seen").over(listing_window)
    latest_scrape = snapshots.agg(F.max("fecha_scrape")).scalar()
    return (
        snapshots.filter("id IS NOT NULL")
        .select("id", "fecha_scrape")
        .distinct()
        .groupBy("id", F.expr("date(fecha_scrape)"))
        .agg(
            F.min("fecha_scrape").alias("first_seen"),
            F.max("fecha_scrape").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
        .withColumn("starts_spell", F.coalesce(gap > max_gap, F.lit(True)))
        .withColumn(
            "spell_no", F.count_if("starts_spell").over(listing_window).cast("int")
        )
        .groupBy("id", "spell_no")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
        .withColumns(
            {
                "days_listed": F.expr("datediff(date(last_seen), date(first_seen))"),
                "still_open": latest_scrape - F.col("last_seen") <= max_gap,
            }
        )
    )


def listing_survival(snapshots: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of spells lasting beyond each duration.

    A spell's end is only confirmed after `max_gap_days` without an observation, so follow-up stops
    at the last date for which all ends are confirmed. Spells observed after this cutoff are
    right-censored (`still_open`), and those that start after it are excluded. Durations are in
    days from a spell's first observation.
    """
    cutoff_date = F.date_sub(F.max("fecha_scrape").cast("date"), max_gap_days + 1)
    # Both unpartitioned windows process only one row per duration.
    log_survival = "sum(ln(1 - ended / at_risk)) OVER (ORDER BY days_listed)"
    return (
        time_on_market(snapshots, max_gap_days)
        .withColumn("last_day", snapshots.agg(cutoff_date).scalar())
        .withColumn("followed", F.expr("datediff(last_day, date(first_seen))"))
        .filter("followed >= 0")
        .groupBy(F.least("days_listed", "followed").alias("days"))
        .agg(
            F.expr("count_if(days_listed <= followed) AS ended"),
            F.expr("count_if(days_listed > followed) AS still_open"),
        )
        .withColumnRenamed("days", "days_listed")
        .selectExpr(
            "*", "sum(ended + still_open) OVER (ORDER BY days_listed DESC) AS at_risk"
        )
        .selectExpr("*", f"if(ended = at_risk, 0, exp({log_survival})) AS survival")
    )


def current_listings(snapshots: DataFrame) -> DataFrame:
    """Return the latest record for each listing, with its first and last seen timestamps."""
    observations = snapshots.filter("id IS NOT NULL").selectExpr(
        "id", "fecha_scrape AS first_seen", "fecha_scrape AS last_seen", *CURRENT_FIELDS
    )
    return merge_current_listings(observations)


def merge_current_listings(rows: DataFrame) -> DataFrame:
    """Merge per-batch `current_listings` results into one row per listing.

    The merge uses only min and max, so it is idempotent and independent of batch order or grouping.
    """
    latest = F.max(F.struct("last_seen", *CURRENT_FIELDS)).alias("newest")
    merged = rows.groupBy("id").agg(F.min("first_seen").alias("first_seen"), latest)
    return merged.select("id", "first_seen", "newest.*")
