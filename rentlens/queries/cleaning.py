"""Queries on the raw table: the full cleaning job and its individual steps."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import cleaning, currency, impute, places
from rentlens.plans import cleaning as jobs
from rentlens.sources.deliveries import unpack_deliveries
from rentlens.sources.rules import read_place_rules, read_rule_book
from rentlens.sources.scratch import scratch_folder
from rentlens.sources.tables import load, table_path


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.conform_listings(load(spark, data_dir, "raw_listings"))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table from the raw table."""
    source = table_path(data_dir, "raw_listings")
    target = scratch_folder(spark, "clean")
    return jobs.rebuild_clean_table(
        spark, source, target, read_rule_book(spark, data_dir)
    )


def refresh_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the clean table from delivered snapshots and return the diff per state and city."""
    warehouse = scratch_folder(spark, "warehouse")
    rules = read_rule_book(spark, data_dir)
    jobs.initialize_warehouse(load(spark, data_dir, "raw_listings"), warehouse, rules)
    unpack_deliveries(load(spark, data_dir, "snapshot_files"), f"{warehouse}/inbox")
    return jobs.refresh_clean_table(spark, f"{warehouse}/inbox", warehouse, rules)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, dropped and changed rows for each cleaning step."""
    raw = load(spark, data_dir, "raw_listings")
    quarantine_path = scratch_folder(spark, "quarantine")
    return jobs.audit_cleaning(raw, quarantine_path, read_rule_book(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize acute accents and non-breaking spaces in raw titles and place names."""
    return cleaning.normalize_text(_load_listings(spark, data_dir))


def standardize_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the city and neighborhood of raw listings using the place rules."""
    return places.standardize_places(
        _load_listings(spark, data_dir), read_place_rules(spark, data_dir)
    )


def fix_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unpriced and for-sale raw listings, and correct known errors."""
    return cleaning.fix_outliers(_load_listings(spark, data_dir))


def dedup_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw listings by title, address, city and bedroom count."""
    return cleaning.dedup_listings(_load_listings(spark, data_dir))


def location_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median area and expenses for each neighborhood and its city."""
    return impute.location_medians(_load_listings(spark, data_dir))


def impute_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing areas and expenses in raw listings from neighborhood or city medians."""
    return impute.impute_by_location(_load_listings(spark, data_dir))


def area_bin_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median room and bedroom counts per 10-square-meter area bin."""
    return impute.area_bin_medians(_load_listings(spark, data_dir))


def impute_by_area_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing room counts in raw listings from area bin medians."""
    return impute.impute_by_area_bin(_load_listings(spark, data_dir))


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert peso rents and all expenses in raw listings to USD."""
    return currency.convert_to_usd(_load_listings(spark, data_dir))


def classify_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a state and comuna to raw listings, and resolve known downtown addresses."""
    return places.classify_places(
        _load_listings(spark, data_dir), read_rule_book(spark, data_dir)
    )


def preview_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 100 rows of the published table."""
    return cleaning.preview(load(spark, data_dir, "published_listings"))
