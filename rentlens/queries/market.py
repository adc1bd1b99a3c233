"""Queries on the published table: dashboard metrics and listing valuation."""

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import (
    estimates,
    market,
    regression,
    robust_lines,
    sensitivity,
    valuation,
)
from rentlens.operators.cleaning import clean_listings
from rentlens.plans import reporting
from rentlens.sources.rules import read_regions, read_rule_book
from rentlens.sources.scratch import scratch_folder
from rentlens.sources.tables import load


def _load_published_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "published_listings")


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from stored pages to per-state and market-wide KPIs."""
    return reporting.market_report(
        load(spark, data_dir, "search_pages"),
        read_regions(spark, data_dir),
        read_rule_book(spark, data_dir),
        scratch_folder(spark, "report"),
    )


def region_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw table and compute the median rent per m² in the capital and the suburbs."""
    cleaned_df = clean_listings(
        load(spark, data_dir, "raw_listings"), read_rule_book(spark, data_dir)
    )
    return market.region_price_per_m2(cleaned_df)


def exchange_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-state KPIs after cleaning at the fixed, lowest and highest exchange rates."""
    raw_df = load(spark, data_dir, "raw_listings")
    rates_df = load(spark, data_dir, "exchange_rates")
    return sensitivity.exchange_rate_sensitivity(
        raw_df, rates_df, read_rule_book(spark, data_dir)
    )


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-state KPIs and R after cleaning, split by reported versus imputed area."""
    raw_df = load(spark, data_dir, "raw_listings")
    return sensitivity.imputation_impact(raw_df, read_rule_book(spark, data_dir))


def market_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs, shares and rent-size regressions overall, by state and by geographic unit."""
    output_dir = scratch_folder(spark, "dashboard")
    return reporting.refresh_dashboard(
        _load_published_listings(spark, data_dir), output_dir
    )


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count and the median rent, size and rent per m²."""
    return market.market_kpis(_load_published_listings(spark, data_dir))


def region_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capital's rent premium per square metre over the suburbs."""
    return market.region_premium(_load_published_listings(spark, data_dir))


def premium_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the capital's premium per m² with a 95% bootstrap confidence interval."""
    return estimates.premium_interval(_load_published_listings(spark, data_dir))


def size_adjusted_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the capital's premium per m² among flats in the same area bin."""
    return market.size_adjusted_premium(_load_published_listings(spark, data_dir))


def geo_unit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing count, share and median rent per m² by comuna and suburban county."""
    return market.geo_unit_stats(_load_published_listings(spark, data_dir))


def approx_unit_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast approximate KPIs for each geographic unit."""
    return estimates.approx_unit_medians(_load_published_listings(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs, R and R² for every combination of the state, rooms and bedrooms filters."""
    return market.kpi_cube(_load_published_listings(spark, data_dir))


def rent_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rent percentiles, with and without expenses, by geographic unit and room count."""
    return market.rent_distribution(_load_published_listings(spark, data_dir))


def neighborhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighborhoods within each state by median rent per m²."""
    return market.neighborhood_ranking(_load_published_listings(spark, data_dir))


def price_size_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of rent on size, with R and R², per state and overall."""
    return regression.price_size_regression(_load_published_listings(spark, data_dir))


def regression_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's size, rent and fitted rent from its state's regression."""
    return regression.regression_points(_load_published_listings(spark, data_dir))


def median_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a median regression of rent on size for each state."""
    return robust_lines.median_price_lines(_load_published_listings(spark, data_dir))


def trimmed_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each state's rent-size regression, trimming and refitting until no outliers remain."""
    return robust_lines.trimmed_price_lines(_load_published_listings(spark, data_dir))


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin listings by rent and size into a 2D histogram."""
    return market.scatter_density(_load_published_listings(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible weighted sample, stratified by geographic unit."""
    return estimates.scatter_sample(_load_published_listings(spark, data_dir))


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five ads with the lowest plausible rent per m² by neighborhood and room count."""
    return valuation.best_value_listings(_load_published_listings(spark, data_dir))


def listing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's percentile rank by rent per m², within its city and market-wide."""
    return valuation.listing_percentiles(_load_published_listings(spark, data_dir))


def comparable_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing with the mean rent of comparable flats in its neighborhood."""
    return valuation.comparable_rents(_load_published_listings(spark, data_dir))


def price_size_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pareto frontier of low rent and large size for each geographic unit."""
    return valuation.price_size_frontier(_load_published_listings(spark, data_dir))


def budget_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and median size of flats within each monthly budget, by geographic unit."""
    return valuation.budget_reach(_load_published_listings(spark, data_dir))


def title_term_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title terms associated with rents above or below the neighborhood median."""
    return valuation.title_term_premiums(_load_published_listings(spark, data_dir))
