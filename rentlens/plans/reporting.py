"""Jobs that publish market statistics."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rentlens import schemas
from rentlens.operators.cleaning import clean_listings
from rentlens.operators.market import KPIS, market_overview, state_kpis
from rentlens.operators.regression import fitted_points
from rentlens.plans import extraction
from rentlens.plans.loading import load_raw_table
from rentlens.settings import CleaningSettings, CrawlSettings, Region, RuleBook
from rentlens.sources.scratch import materialize
from rentlens.sources.tables import Table, fingerprint

log = logging.getLogger(__name__)


def refresh_dashboard(listings: DataFrame, output: str) -> DataFrame:
    """Publish `kpis`, `map`, `lines` and `points` atomically, and return the market overview.

    The four tables share one commit, so a dashboard never mixes two refreshes.
    """
    overview = materialize(market_overview(listings))
    geo_cols = ("geo_level", "state", "unit")
    tables = {
        "kpis": overview.select(*geo_cols, *KPIS),
        "map": overview.filter("geo_level = 'unit'").select(
            "state", "unit", "listings", "listing_share", "median_price_per_m2"
        ),
        "lines": overview.select(*geo_cols, "slope", "intercept", "r", "r2"),
        "points": fitted_points(
            listings, overview.filter("geo_level = 'state'"), ["state"]
        ),
    }
    with Table(listings.sparkSession, output).transaction() as commit:
        for name, df in tables.items():
            df.write.parquet(f"{commit.path}/{name}")
    return overview


def dashboard_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read one of the four dashboard tables from the latest committed refresh."""
    return spark.read.parquet(f"{Table(spark, output).folder()}/{name}")


def market_report(
    pages: DataFrame,
    regions: Sequence[Region],
    rules: RuleBook,
    output: str,
    crawl_settings: CrawlSettings = CrawlSettings(),
    cleaning_settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Run the full pipeline, from stored pages to per-state and market-wide KPIs.

    Writes `snapshots`, `raw`, `clean` and `report` under `output`. Each stage is labelled with a
    fingerprint of its inputs, so a restart skips completed stages, and new pages or settings rerun
    only the affected ones.
    """
    spark = pages.sparkSession
    raw_table = Table(spark, f"{output}/raw", schemas.RAW_LISTINGS)
    clean_table = Table(spark, f"{output}/clean", schemas.CLEAN_LISTINGS)
    report_table = Table(spark, f"{output}/report")

    def run_stage(
        table: Table, inputs: tuple, write: Callable[[str], DataFrame]
    ) -> None:
        if table.is_at(fingerprint(*inputs)):
            log.info("%s is up to date", table.path)
        else:
            write(fingerprint(*inputs))

    extraction.resume_extraction(pages, regions, output, crawl_settings)
    run_stage(
        raw_table,
        (extraction.finished_runs(spark, output).log.last(),),
        lambda label: load_raw_table(
            extraction.snapshots(spark, output), output, label
        ),
    )
    run_stage(
        clean_table,
        (raw_table.last(), rules, cleaning_settings),
        lambda label: clean_table.replace(
            clean_listings(raw_table.read(), rules, cleaning_settings), label
        ),
    )
    run_stage(
        report_table,
        (clean_table.last(),),
        lambda label: report_table.replace(state_kpis(clean_table.read()), label),
    )
    return report_table.read()
