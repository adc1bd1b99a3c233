"""Queries that train a model and return its predictions for each listing."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.models.area import build_area_model
from rentlens.models.comuna import build_comuna_model
from rentlens.models.rent import build_rent_model
from rentlens.models.sale_ads import detect_sale_ads
from rentlens.models.same_flat import match_flats
from rentlens.models.segments import build_segments
from rentlens.operators.cleaning import conform_listings
from rentlens.sources.scratch import scratch_folder
from rentlens.sources.tables import load


def rent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each published listing's rent with a model trained on other listings."""
    published_df = load(spark, data_dir, "published_listings")
    return build_rent_model(published_df, scratch_folder(spark, "model"))


def area_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw listing's area from its other fields."""
    raw_df = load(spark, data_dir, "raw_listings")
    return build_area_model(raw_df, scratch_folder(spark, "model"))


def comuna_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each capital listing's comuna from its address and title."""
    published_df = load(spark, data_dir, "published_listings")
    return build_comuna_model(published_df, scratch_folder(spark, "model"))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings with plausible values into six segments by size and rent per m²."""
    published_df = load(spark, data_dir, "published_listings")
    return build_segments(published_df, scratch_folder(spark, "model"))


def sale_ad_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw USD price as a rent, a sale price, mislabelled pesos or a placeholder."""
    listings_df = conform_listings(load(spark, data_dir, "raw_listings"))
    return detect_sale_ads(listings_df, scratch_folder(spark, "model"))


def same_flat_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw ad to a flat, linking differently worded ads for the same flat."""
    listings_df = conform_listings(load(spark, data_dir, "raw_listings"))
    return match_flats(listings_df, scratch_folder(spark, "model"))
