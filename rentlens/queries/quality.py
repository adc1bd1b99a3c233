"""Queries that check data quality and audit the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import place_review, quality, reposts
from rentlens.operators.cleaning import conform_listings
from rentlens.sources.rules import read_place_rules, read_rule_book
from rentlens.sources.tables import load


def _load_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_listings(load(spark, data_dir, "raw_listings"))


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing values, distinct count, top frequency and range."""
    return quality.profile_columns(load(spark, data_dir, "raw_listings"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of raw rows that deduplication would merge."""
    return quality.duplicate_groups(_load_raw_listings(spark, data_dir))


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure location-median imputation error per city against known areas and expenses."""
    return quality.imputation_backtest(_load_raw_listings(spark, data_dir))


def suspect_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published rents, expenses and areas that are outliers within their neighborhood."""
    return quality.find_outliers(load(spark, data_dir, "published_listings"))


def unmapped_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place names that the rules do not map to a comuna or a known city."""
    return place_review.unmapped_places(
        _load_raw_listings(spark, data_dir), read_rule_book(spark, data_dir)
    )


def place_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each place rule matches, takes precedence and changes a value."""
    return place_review.place_rule_hits(
        _load_raw_listings(spark, data_dir), read_place_rules(spark, data_dir)
    )


def neighborhood_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the street block's most common neighborhood for ambiguous capital listings."""
    return place_review.neighborhood_by_block(
        load(spark, data_dir, "published_listings")
    )


def resolve_place_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the place hierarchy from the raw listings."""
    return place_review.resolve_place_tree(_load_raw_listings(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ad ids transitively linked to the same flat by edits and reposts."""
    return reposts.repost_clusters(_load_raw_listings(spark, data_dir))


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of published ads on the same street block with near-duplicate titles."""
    return reposts.near_duplicate_pairs(load(spark, data_dir, "published_listings"))
