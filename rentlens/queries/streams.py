"""Queries that backfill a streaming job from a stored table and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentlens.sources.deliveries import unpack_deliveries
from rentlens.sources.rules import read_place_rules, read_regions, read_rule_book
from rentlens.sources.scratch import scratch_folder
from rentlens.sources.tables import load
from rentlens.streaming import crawl, listings
from rentlens.streaming.replay import replay


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listings from incoming pages, deduplicated within each region and run."""
    output = scratch_folder(spark, "stream")
    regions = read_regions(spark, data_dir)
    job = partial(crawl.emit_first_seen, spark, output=output, regions=regions)
    replay(load(spark, data_dir, "search_pages"), "stored_at", job)
    return crawl.seen_ids(spark, output)


def stream_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's retained card count and early-stop page as cards arrive."""
    output = scratch_folder(spark, "stream")
    regions = read_regions(spark, data_dir)
    job = partial(crawl.track_early_stop, spark, output=output, regions=regions)
    replay(
        load(spark, data_dir, "listing_cards").select(*crawl.FEED_COLUMNS),
        "card_id",
        job,
    )
    return crawl.run_statuses(spark, output)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, throttled and late pages per region over a 24-hour sliding window."""
    output = scratch_folder(spark, "stream")
    regions = read_regions(spark, data_dir)
    job = partial(crawl.watch_fetch_health, spark, output=output, regions=regions)
    replay(load(spark, data_dir, "search_pages").drop("html"), "stored_at", job)
    return crawl.fetch_health(spark, output)


def stream_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply row-level cleaning to snapshot files as they arrive."""
    output = scratch_folder(spark, "stream")
    rules = read_rule_book(spark, data_dir)
    job = partial(listings.clean_snapshots, spark, output=output, rules=rules)
    replay(
        load(spark, data_dir, "snapshot_files"),
        "landed_at",
        job,
        lay_out=unpack_deliveries,
    )
    return listings.cleaned_snapshots(spark, output)


def stream_bargain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming listings priced well below their neighborhood's published median."""
    output = scratch_folder(spark, "stream")
    rules = read_place_rules(spark, data_dir)
    published = load(spark, data_dir, "published_listings")
    job = partial(
        listings.alert_on_bargains,
        spark,
        output=output,
        published=published,
        rules=rules,
    )
    replay(load(spark, data_dir, "snapshot_rows"), "loaded_at", job)
    return listings.bargain_alerts(spark, output)


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listing's price increases, decreases and currency changes as snapshots arrive."""
    output = scratch_folder(spark, "stream")
    job = partial(listings.follow_price_changes, spark, output=output)
    snapshots = load(spark, data_dir, "snapshot_rows")
    replay(snapshots.select(*listings.PRICE_COLUMNS, "loaded_at"), "loaded_at", job)
    return listings.repriced_ads(spark, output)


def stream_price_size_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each map unit's linear regression of rent on area as clean listings arrive."""
    output = scratch_folder(spark, "stream")
    job = partial(listings.fit_unit_lines, spark, output=output)
    replay(
        load(spark, data_dir, "published_listings").drop("link", "address", "title"),
        "id",
        job,
    )
    return listings.unit_lines(spark, output)
