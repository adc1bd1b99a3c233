"""Streaming jobs for listings: cleaning, bargain alerts, price changes and rent-area regression."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentlens import schemas
from rentlens.functions.dates import hour_start
from rentlens.functions.geography import MAP_UNIT_COLUMNS, map_unit, place_keys
from rentlens.functions.measures import rounded_price_per_m2
from rentlens.operators.cleaning import clean_rows, repair_listings
from rentlens.operators.currency import convert_price
from rentlens.operators.history import price_changes, price_summaries
from rentlens.operators.joins import materialized_lookup_join, lookup_join
from rentlens.operators.regression import regression_statistics, with_points
from rentlens.operators.snapshots import to_raw_listings
from rentlens.operators.valuation import median_price_per_m2_by_place
from rentlens.schemas import DOUBLE, LOCAL_TIME, LONG, TEXT, UNIT_PRICE
from rentlens.settings import DOLLARS, CleaningSettings, PlaceRule, RuleBook
from rentlens.sources import deliveries
from rentlens.sources.scratch import materialize
from rentlens.sources.tables import KeyedTable, Table
from rentlens.streaming.memory import (
    HORIZON,
    StreamHistory,
    once_per_batch_with_state,
    aggregate_with_watermark,
)
from rentlens.streaming.sinks import once_per_batch, upsert_into, read_parquet_stream

PRICE_COLUMNS = ("id", "fecha_scrape", "precio", "moneda")

_CLEANED_SCHEMA = schemas.struct(
    *schemas.CLEAN_LISTINGS, region=TEXT, fecha_scrape=LOCAL_TIME
)
_ALERT_SCHEMA = schemas.struct(
    id=LONG, first_bargain_at=LOCAL_TIME, lowest_price_per_m2=UNIT_PRICE
)


def ingest_deliveries(
    spark: SparkSession,
    inbox: str,
    output: str,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Ingest CSV files, appending transformed valid records and quarantining invalid ones."""
    table = Table(spark, f"{output}/{table_name}")
    quarantine = Table(spark, f"{output}/quarantine")

    def append_batch(batch: DataFrame, label: str) -> None:
        records = materialize(deliveries.parse_delivery_records(batch))
        quarantine.append(deliveries.invalid_records(records), label)
        table.append(transform(deliveries.valid_records(records)), label)

    return once_per_batch(
        deliveries.read_delivery_stream(spark, inbox), output, table, append_batch
    )


def cleaned_snapshots(spark: SparkSession, output: str) -> DataFrame:
    """Read the listings written by `clean_snapshots`."""
    return Table(spark, f"{output}/listings", _CLEANED_SCHEMA).read()


def clean_snapshots(
    spark: SparkSession,
    inbox: str,
    output: str,
    rules: RuleBook,
    settings: CleaningSettings = CleaningSettings(),
) -> DataStreamWriter:
    """Apply row-level cleaning to incoming files, without deduplication or imputation."""

    def clean_batch(snapshots: DataFrame) -> DataFrame:
        listings = clean_rows(
            to_raw_listings(snapshots, "region", "fecha_scrape"), rules, settings
        )
        return listings.select(_CLEANED_SCHEMA.names)

    return ingest_deliveries(spark, inbox, output, "listings", clean_batch)


def _merge_alerts_per_ad(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("id").agg(
        *(F.min(name).alias(name) for name in _ALERT_SCHEMA.names[1:])
    )


def _alert_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/alerts", _ALERT_SCHEMA, ["id"], merge=_merge_alerts_per_ad
    )


def bargain_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by `alert_on_bargains`."""
    return _alert_table(spark, output).read()


def alert_on_bargains(
    spark: SparkSession,
    inbox: str,
    output: str,
    published: DataFrame,
    rules: Sequence[PlaceRule],
    settings: CleaningSettings = CleaningSettings(),
    min_plausible_ratio: Decimal = Decimal("0.4"),
    max_bargain_ratio: Decimal = Decimal("0.7"),
) -> DataStreamWriter:
    """Upsert one alert per ad whose rent per square meter is well below its neighborhood median.

    Both thresholds are fractions of the median, which is computed from `published` at job start.
    Alerts are merged per ad in the output table, so the stream itself is stateless.
    """
    raw = to_raw_listings(
        read_parquet_stream(spark, inbox, schemas.SNAPSHOT_ROWS), "fecha_scrape"
    )
    listings = (
        convert_price(repair_listings(raw, rules, settings), settings.ars_per_usd)
        .filter(f"id IS NOT NULL AND currency = '{DOLLARS}'")
        .withColumn("price_per_m2", rounded_price_per_m2())
    )
    alerts = (
        materialized_lookup_join(
            listings, median_price_per_m2_by_place(published), place_keys(), "inner"
        )
        .filter(F.col("price_per_m2") >= F.col("norm") * min_plausible_ratio)
        .filter(F.col("price_per_m2") < F.col("norm") * max_bargain_ratio)
        .select("id", "fecha_scrape", "price_per_m2")
        .toDF(*_ALERT_SCHEMA.names)
    )
    table = _alert_table(spark, output)

    def upsert_alerts(batch: DataFrame, label: str) -> None:
        table.upsert(_merge_alerts_per_ad(batch), label)

    return once_per_batch(alerts, output, table.log, upsert_alerts)


def _hourly_prices_table(spark: SparkSession, output: str) -> KeyedTable:
    price_type = schemas.struct(precio=LONG, moneda=TEXT)
    count_fields = dict.fromkeys(("raises", "cuts", "currency_switches"), LONG)
    schema = schemas.struct(
        id=TEXT,
        period=LOCAL_TIME,
        asking=price_type,
        closing=price_type,
        **count_fields,
    )
    return KeyedTable(spark, f"{output}/hourly_prices", schema, ["id", "period"])


def repriced_ads(spark: SparkSession, output: str) -> DataFrame:
    """Aggregate the hourly summaries from `follow_price_changes` and return ads with any change."""
    changes = price_changes(_hourly_prices_table(spark, output).read())
    return changes.filter("raises + cuts + currency_switches > 0")


def follow_price_changes(
    spark: SparkSession, inbox: str, output: str, horizon: str = HORIZON
) -> DataStreamWriter:
    """Track each ad's price increases, decreases and currency changes in scrape order.

    A late row can fall anywhere in an ad's history, so the table holds one summary per ad and
    hour, and each batch recomputes only those it affects. Distinct price observations come from
    the state store, or from the stored history for hours more than `horizon` behind the latest.
    """
    key = ["id", "period"]
    hour = hour_start("fecha_scrape")
    prices = (
        read_parquet_stream(spark, inbox, schemas.SNAPSHOT_ROWS)
        .filter("id IS NOT NULL AND precio IS NOT NULL AND fecha_scrape IS NOT NULL")
        .select(*PRICE_COLUMNS, hour.alias("period"))
    )
    history = StreamHistory(spark, f"{output}/prices", prices.schema, "period")
    hourly_table = _hourly_prices_table(spark, output)

    def upsert_prices(batch: DataFrame, state: DataFrame, label: str) -> None:
        late = lookup_join(batch, state[key], key, "left_anti")
        late_with_history = late.union(history.before(label, late[key]))
        history.add(batch, label)
        observations = state.selectExpr(*key, "inline(state)").unionByName(
            late_with_history
        )
        hourly_table.upsert(price_summaries(observations, hour), label)

    distinct_prices = F.collect_set(F.struct(*PRICE_COLUMNS[1:]))
    state_stream = aggregate_with_watermark(
        prices, key, "period", horizon, distinct_prices
    )
    return once_per_batch_with_state(
        prices, state_stream, output, hourly_table.log, upsert_prices
    )


def _line_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = schemas.struct(
        state=TEXT, unit=TEXT, pairs=LONG, slope=DOUBLE, intercept=DOUBLE, r=DOUBLE
    )
    return KeyedTable(spark, f"{output}/unit_lines", schema, MAP_UNIT_COLUMNS)


def unit_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the regression results written by `fit_unit_lines`."""
    return _line_table(spark, output).read()


def fit_unit_lines(spark: SparkSession, inbox: str, output: str) -> DataStreamWriter:
    """Incrementally fit a linear regression of rent on area per map unit, using running moments."""
    regressions = (
        with_points(read_parquet_stream(spark, inbox, schemas.CLEAN_LISTINGS))
        .filter("area_m2 IS NOT NULL")
        .groupBy("state", map_unit().alias("unit"))
        .agg(*regression_statistics("pairs", "slope", "intercept", "r"))
    )
    return upsert_into(regressions, output, _line_table(spark, output))
