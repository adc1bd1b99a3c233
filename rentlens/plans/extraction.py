"""Jobs that extract stored search pages to snapshot CSV files, one output per region and run.

The output directory contains `snapshots/`, the failed request report `failed_pages/` and,
for resumable extraction, the checkpoint table `finished_runs/`.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.dates import format_run_timestamp
from rentlens.operators.cards import parse_cards, to_snapshot
from rentlens.operators.feed import trim_capped_runs
from rentlens.operators.pages import (
    PAGE,
    crawled_pages,
    mark_duplicate_pages,
    was_fetched,
)
from rentlens.settings import CrawlSettings, Region
from rentlens.sources import snapshot_csv
from rentlens.sources.scratch import materialize
from rentlens.sources.snapshot_csv import OUTPUT
from rentlens.sources.tables import KeyedTable, fingerprint

log = logging.getLogger(__name__)

_FINISHED_RUNS_SCHEMA = schemas.struct(
    region=schemas.TEXT, run=schemas.TEXT, made_from=schemas.TEXT
)


def snapshots(spark: SparkSession, output: str) -> DataFrame:
    """Read the extracted listings from an output directory."""
    return snapshot_csv.read_snapshots(spark, f"{output}/snapshots")


def _filter_latest_attempts(rows: DataFrame) -> DataFrame:
    attempt_rank = F.rank().over(
        Window.partitionBy(*OUTPUT).orderBy(F.desc("revision"))
    )
    return (
        rows.withColumn("attempt", attempt_rank).filter("attempt = 1").drop("attempt")
    )


def _failure_report(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of failed pages from each run's latest extraction.

    Every run also has a sentinel row with null page columns.
    """
    schema = schemas.struct(
        region=schemas.TEXT,
        run=schemas.TEXT,
        page_no=schemas.INT,
        page_id=schemas.LONG,
        url=schemas.TEXT,
        status=schemas.INT,
    )
    return KeyedTable(
        spark, f"{output}/failed_pages", schema, OUTPUT, merge=_filter_latest_attempts
    )


def failed_pages(spark: SparkSession, output: str) -> DataFrame:
    """Return the failed page requests of the extracted runs, with URL and status."""
    return _failure_report(spark, output).read().filter("page_no IS NOT NULL")


def finished_runs(spark: SparkSession, output: str) -> KeyedTable:
    """Return the checkpoint table with a fingerprint of each finished run's pages and settings."""
    return KeyedTable(spark, f"{output}/finished_runs", _FINISHED_RUNS_SCHEMA, OUTPUT)


def _get_crawled_pages(
    pages: DataFrame, regions: Sequence[Region], settings: CrawlSettings
) -> DataFrame:
    return crawled_pages(pages, regions, settings.max_pages).withColumn(
        "run", format_run_timestamp("run_ts")
    )


def _write_runs(
    crawled: DataFrame, regions: Sequence[Region], output: str, settings: CrawlSettings
) -> None:
    spark = crawled.sparkSession
    snapshot_dir = f"{output}/snapshots"
    # Read and parse the HTML once, before any shuffle, so only the much smaller cards are shuffled.
    html_pages = crawled.withColumn("fetched", was_fetched()).selectExpr(
        *PAGE,
        "run",
        "page_id",
        "url",
        "status",
        "fetched",
        "if(fetched, html, NULL) AS html",
    )
    parsed = materialize(parse_cards(html_pages, settings.layout))
    pages = mark_duplicate_pages(parsed).withColumn(
        "usable", F.expr("fetched AND NOT is_repeat")
    )

    # Include runs without listings, since a late-arriving page can empty a previously written run.
    has_rows = F.expr(
        "max(usable AND array_contains(cards.has_anchor, true)) AS has_rows"
    )
    runs = materialize(pages.groupBy(*OUTPUT).agg(has_rows))
    cards = pages.filter("usable").selectExpr(*PAGE, "inline(cards)")
    trimmed_cards = trim_capped_runs(cards, regions, settings.stop_after_repeats)
    snapshot_csv.replace_runs(
        to_snapshot(trimmed_cards, settings.host), runs, snapshot_dir
    )

    failures = parsed.filter("NOT fetched").select(
        *OUTPUT, "page_no", "page_id", "url", "status"
    )
    report_table = _failure_report(spark, output)
    report_table.upsert(
        failures.unionByName(runs[OUTPUT], allowMissingColumns=True), "attempt"
    )
    log.info(
        "wrote snapshots to %s; failed pages are listed in %s",
        snapshot_dir,
        report_table.log.path,
    )


def _reopen(checkpoint: KeyedTable, runs: DataFrame) -> None:
    """Mark runs as unfinished before rewriting them."""
    if checkpoint.log.last():
        checkpoint.upsert(
            runs.selectExpr(*OUTPUT, "'' AS made_from").distinct(), "reopened"
        )


def _filter_pages_by_runs(crawled: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter pages to the given runs. The `page_id` lower bound lets Parquet skip older files."""
    min_page_id = runs.agg(F.min("first_page_id")).scalar()
    return crawled.filter(F.col("page_id") >= min_page_id).join(
        runs, list(OUTPUT), "left_semi"
    )


def extract_listings(
    pages: DataFrame,
    regions: Sequence[Region],
    output: str,
    settings: CrawlSettings = CrawlSettings(),
) -> None:
    """Extract every run of the given regions in `pages`, overwriting only those runs' outputs.

    Failed pages are reported and skipped. Pages are deduplicated by keeping the lowest `page_id`.
    """
    crawled = _get_crawled_pages(pages, regions, settings)
    _reopen(finished_runs(pages.sparkSession, output), crawled)
    _write_runs(crawled, regions, output, settings)


def resume_extraction(
    pages: DataFrame,
    regions: Sequence[Region],
    output: str,
    settings: CrawlSettings = CrawlSettings(),
) -> DataFrame:
    """Extract and return only the runs that are new, unfinished or have late-arriving pages.

    A run is checkpointed only after its output is complete, so the job is safe to interrupt at any
    point. Finding the pending runs does not read any HTML.
    """
    spark = pages.sparkSession
    checkpoint = finished_runs(spark, output)
    crawled = _get_crawled_pages(pages, regions, settings)
    # Page ids are unique, so their count and combined hash identify a run's set of pages.
    input_fingerprint = F.concat_ws(
        "/",
        F.lit(fingerprint(settings)),
        F.col("region").isin([region.region for region in regions if region.dedup]),
        F.count("*"),
        F.bit_xor(F.xxhash64("page_id")),
    )
    runs = crawled.groupBy(*OUTPUT).agg(
        input_fingerprint.alias("made_from"), F.min("page_id").alias("first_page_id")
    )
    pending_runs = materialize(
        runs.join(checkpoint.read(), _FINISHED_RUNS_SCHEMA.names, "left_anti")
    )
    if checkpoint.log.last() and pending_runs.isEmpty():
        log.info("all runs in %s are finished", output)
    else:
        pending_pages = (
            _filter_pages_by_runs(crawled, pending_runs)
            if checkpoint.log.last()
            else crawled
        )
        _reopen(checkpoint, pending_runs)
        _write_runs(pending_pages, regions, output, settings)
        checkpoint.upsert(pending_runs.select(_FINISHED_RUNS_SCHEMA.names), "finished")
    return pending_runs.select(*OUTPUT)
