"""Queries on stored pages and the listing cards extracted from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import card_fields
from rentlens.operators import cards, crawl_depth, feed, pages
from rentlens.plans import extraction, selectors
from rentlens.sources.rules import read_regions
from rentlens.sources.scratch import materialize, scratch_folder
from rentlens.sources.tables import load


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stored pages of all regions to CSV snapshots and return the written rows."""
    output_dir = scratch_folder(spark, "extraction")
    pages_df = load(spark, data_dir, "search_pages")
    extraction.extract_listings(pages_df, read_regions(spark, data_dir), output_dir)
    return extraction.snapshots(spark, output_dir)


def resume_extraction(
    spark: SparkSession, data_dir: str, stopped_at: str = "2025-11-01 00:00:00"
) -> DataFrame:
    """Count listings per run before and after resuming an extraction stopped at `stopped_at`."""
    output_dir = scratch_folder(spark, "extraction")
    regions = read_regions(spark, data_dir)
    pages_df = load(spark, data_dir, "search_pages")

    def extract_and_count(
        available_pages_df: DataFrame, count_column: str
    ) -> DataFrame:
        extraction.resume_extraction(available_pages_df, regions, output_dir)
        snapshots_df = extraction.snapshots(spark, output_dir).withColumnRenamed(
            "fecha_scrape", "run_ts"
        )
        return snapshots_df.groupBy(*pages.RUN).agg(F.count("*").alias(count_column))

    initial_pages_df = pages_df.filter(
        F.col("stored_at") < F.lit(stopped_at).cast("timestamp_ntz")
    )
    initial_counts_df = materialize(
        extract_and_count(initial_pages_df, "listings_before")
    )
    return initial_counts_df.join(
        extract_and_count(pages_df, "listings_after"), list(pages.RUN), "full"
    ).fillna(0)


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored page's region and page number, and whether extraction uses it."""
    return pages.scan_pages(
        load(spark, data_dir, "search_pages"), read_regions(spark, data_dir)
    )


def crawl_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, recovered and missing pages for each crawl run."""
    pages_df = load(spark, data_dir, "search_pages")
    return pages.crawl_run_audit(pages_df, read_regions(spark, data_dir))


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing card in the stored pages, with its raw text fields."""
    html_df = load(spark, data_dir, "search_pages").select("page_id", "html")
    return cards.explode_cards(html_df)


def selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage of each card field to detect changes in the site's markup."""
    return cards.selector_coverage(load(spark, data_dir, "search_pages"))


def relearn_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate CSS classes for each broken field selector and flag the adopted ones."""
    pages_df = load(spark, data_dir, "search_pages")
    return selectors.relearn_selectors(pages_df, scratch_folder(spark, "selectors"))


def plan_crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new ads by region and page number, and find the page limit that covers 95%."""
    return crawl_depth.plan_crawl_depth(load(spark, data_dir, "listing_cards"))


def first_seen_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's first card per run, until consecutive duplicates trigger the early stop."""
    cards_df = load(spark, data_dir, "listing_cards")
    return feed.first_seen_cards(cards_df, read_regions(spark, data_dir))


def early_stop_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's early stop position and the number of new ads it skips."""
    return feed.early_stop_losses(load(spark, data_dir, "listing_cards"))


def parse_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rent, expenses, area and bedrooms from each card."""
    numeric_columns = cards.parse_numeric_fields()
    return (
        load(spark, data_dir, "listing_cards")
        .withColumns(numeric_columns)
        .select("card_id", *numeric_columns)
    )


def parse_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the room count from each card's title."""
    rooms = card_fields.parse_rooms("title").alias("ambientes")
    return load(spark, data_dir, "listing_cards").select("card_id", rooms)


def split_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each card's location heading into `barrio` and `sub_barrio`."""
    location = card_fields.split_location("location_text").alias("place")
    locations_df = load(spark, data_dir, "listing_cards").select("card_id", location)
    return locations_df.select("card_id", "place.*")


def parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric parse failures by card field and text pattern."""
    return cards.count_parse_failures(load(spark, data_dir, "listing_cards"))
