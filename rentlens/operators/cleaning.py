"""Cleaning transformations and the pipeline from the raw table to the clean table.

Every step passes extra columns through unchanged, so callers can include their own.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.geography import PLACE_COLUMNS
from rentlens.functions.measures import is_currency
from rentlens.functions.text import NO_BREAK_SPACE, normalize_name, without_acutes
from rentlens.operators.currency import convert_to_usd
from rentlens.operators.impute import impute_by_area_bin, impute_by_location
from rentlens.operators.places import classify_places, standardize_places
from rentlens.settings import DOLLARS, PESOS, CleaningSettings, PlaceRule, RuleBook
from rentlens.sources.scratch import materialize

_DEFAULTS = CleaningSettings()


def conform_listings(raw: DataFrame) -> DataFrame:
    """Validate the raw schema and rename columns to match the clean table.

    Only raw input is accepted, because cleaning a clean table would convert its expenses twice.
    """
    schemas.require_schema(raw.schema, schemas.RAW_LISTINGS, allow_extra=True)
    return raw.withColumnsRenamed(schemas.CLEAN_NAMES)


def fold_accents(
    listings: DataFrame, columns: Sequence[str] = ("title", *PLACE_COLUMNS)
) -> DataFrame:
    """Strip acute accents from vowels and normalize no-break spaces, preserving `ñ` and `ü`."""
    return listings.withColumns({name: without_acutes(name) for name in columns})


def normalize_spaces(
    listings: DataFrame, columns: Sequence[str] = PLACE_COLUMNS
) -> DataFrame:
    """Replace no-break spaces with regular spaces, and trim both ends."""
    replace_args = F.lit(NO_BREAK_SPACE), F.lit(" ")
    return listings.withColumns(
        {name: F.trim(F.replace(name, *replace_args)) for name in columns}
    )


def normalize_text(listings: DataFrame) -> DataFrame:
    """Normalize acute accents and no-break spaces in titles and places, and trim the places."""
    return normalize_spaces(fold_accents(listings))


def is_unpriced() -> Column:
    """Return whether the price is null."""
    return F.isnull("price")


def drop_missing_price(listings: DataFrame) -> DataFrame:
    """Drop listings with a null price."""
    return listings.filter(~is_unpriced())


def is_mislabelled(settings: CleaningSettings = _DEFAULTS) -> Column:
    """Return whether a USD price is high enough to be treated as a mislabelled rent in pesos."""
    price = F.col("price")
    is_rental = F.lower("title").contains(settings.rental_keyword.lower())
    too_high = (price > settings.pesos_above) | (
        (price > settings.rental_pesos_above) & is_rental
    )
    return is_currency("currency", DOLLARS) & too_high


def relabel_currency(
    listings: DataFrame, settings: CleaningSettings = _DEFAULTS
) -> DataFrame:
    """Set the currency to pesos for rents mislabelled as USD."""
    currency = F.when(is_mislabelled(settings), PESOS).otherwise(F.col("currency"))
    return listings.withColumn("currency", currency)


def is_price_outlier(settings: CleaningSettings = _DEFAULTS) -> Column:
    """Return whether a USD price exceeds the maximum rent. The result is never null."""
    too_high = F.coalesce(F.col("price") > settings.max_usd_rent, F.lit(False))
    return too_high & is_currency("currency", DOLLARS)


def drop_price_outliers(
    listings: DataFrame, settings: CleaningSettings = _DEFAULTS
) -> DataFrame:
    """Drop listings priced above the maximum USD rent, which are assumed to be for sale."""
    return listings.filter(~is_price_outlier(settings))


def null_known_errors(
    listings: DataFrame, settings: CleaningSettings = _DEFAULTS
) -> DataFrame:
    """Set `expenses` to null for listings where the value is known to be wrong."""
    is_known_error = F.col("id").isin(*settings.wrong_expense_ids)
    return listings.withColumn(
        "expenses", F.when(is_known_error, None).otherwise(F.col("expenses"))
    )


def null_small_area(
    listings: DataFrame, settings: CleaningSettings = _DEFAULTS
) -> DataFrame:
    """Set `area_m2` to null when it is below the minimum plausible size of a flat."""
    area = F.col("area_m2")
    return listings.withColumn("area_m2", F.when(area >= settings.min_area_m2, area))


def fix_outliers(
    listings: DataFrame, settings: CleaningSettings = _DEFAULTS
) -> DataFrame:
    """Drop unpriced and for-sale listings, correct currency labels, and null out invalid values."""
    return (
        drop_missing_price(listings)
        .transform(relabel_currency, settings)
        .transform(drop_price_outliers, settings)
        .transform(null_known_errors, settings)
        .transform(null_small_area, settings)
    )


def duplicate_key() -> list[Column]:
    """Return the columns of the deduplication key. Nulls are treated as equal."""
    return [
        *(normalize_name(n).alias(n) for n in ("title", "address", "city")),
        F.col("bedrooms"),
    ]


def dedup_listings(listings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate listings, keeping the lowest id and breaking ties by the other columns in order.

    The `within` columns are added to the deduplication key.
    Partial aggregation reduces large groups of duplicates within each task before the shuffle.
    """
    extra_cols = [
        name for name in listings.columns if name not in schemas.LISTING.names
    ]
    min_row = F.expr(
        f"min(struct({', '.join([*schemas.LISTING.names, *extra_cols])})) AS kept"
    )
    # The aggregate sorts by its keys, and a leading hash is faster to compare than similar titles.
    keyed = listings.withColumn("key", F.struct(*duplicate_key(), *within))
    return keyed.groupBy(F.xxhash64("key"), "key").agg(min_row).select("kept.*")


def repair_listings(
    raw: DataFrame, rules: Sequence[PlaceRule], settings: CleaningSettings = _DEFAULTS
) -> DataFrame:
    """Apply the initial row-level steps: normalize text, standardize places and fix outliers."""
    return (
        conform_listings(raw)
        .transform(normalize_text)
        .transform(standardize_places, rules)
        .transform(fix_outliers, settings)
    )


def clean_rows(
    raw: DataFrame, rules: RuleBook, settings: CleaningSettings = _DEFAULTS
) -> DataFrame:
    """Clean rows without deduplication or imputation. Stateless, so it supports streaming."""
    repaired = repair_listings(raw, rules.places, settings)
    return classify_places(convert_to_usd(repaired, settings.ars_per_usd), rules)


def complete_listings(
    raw: DataFrame,
    rules: Sequence[PlaceRule],
    settings: CleaningSettings = _DEFAULTS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Repair, deduplicate and impute listings, leaving amounts in their original currency.

    Only deduplication shuffles full rows. Its result is materialized so that the median
    computations read only the columns they need.
    """
    deduplicated = materialize(
        dedup_listings(repair_listings(raw, rules, settings), within)
    )
    return impute_by_area_bin(impute_by_location(deduplicated, within), within)


def clean_listings(
    raw: DataFrame,
    rules: RuleBook,
    settings: CleaningSettings = _DEFAULTS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Run the full cleaning pipeline: repair, deduplicate, impute, convert to USD and classify.

    `within` lists extra grouping columns, such as a month. Each group is cleaned independently.
    """
    imputed = complete_listings(raw, rules.places, settings, within)
    return classify_places(convert_to_usd(imputed, settings.ars_per_usd), rules)


def preview(df: DataFrame, count: int = 100, last: bool = False) -> DataFrame:
    """Return the first or last rows sorted by all columns, with a `row_no`, for manual review."""
    sort_cols = [
        (F.desc_nulls_first if last else F.asc_nulls_last)(name) for name in df.columns
    ]
    # Rows are numbered after the top-k, so this unpartitioned window holds at most `count` rows.
    row_no = F.row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(count).select(row_no.alias("row_no"), "*")
