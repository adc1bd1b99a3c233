"""Jobs that validate a clean table, release it, and load the dashboard's data model."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.text import digest, normalize_name
from rentlens.operators.gates import check_summary, market_drift, with_failed_checks
from rentlens.settings import CleaningSettings, RuleBook
from rentlens.sources.scratch import materialize
from rentlens.sources.tables import Table

DRIFT_LIMIT = Decimal("0.1")
MODEL_PLACE = ("state", "city", "comuna", "neighborhood")


def verify_clean_table(
    listings: DataFrame,
    output: str,
    rules: RuleBook,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Split a clean table into `verified` and `quarantine`, and count failures per quality check.

    Each row is written unchanged to one of the two. Quarantined rows also include `failed_checks`.
    """
    spark = listings.sparkSession
    schemas.require_schema(listings.schema, schemas.CLEAN_LISTINGS)
    checked = with_failed_checks(listings, rules.comunas, settings)
    is_valid = F.size("failed_checks") == 0
    quarantine = Table(spark, f"{output}/quarantine").replace(checked.filter(~is_valid))
    valid_listings = checked.filter(is_valid).drop("failed_checks")
    verified = Table(spark, f"{output}/verified").replace(valid_listings)
    return check_summary(quarantine, quarantine.count() + verified.count())


def release_unless_drifted(
    new: DataFrame, live: str, review_dir: str, limit: Decimal = DRIFT_LIMIT
) -> DataFrame:
    """Overwrite the table at `live` with `new`, unless market-wide drift exceeds `limit`.

    Rents, areas and expenses must each be within `limit` of the live table's, so an empty table is
    never released. The `candidate` table and the returned `comparison` are always written to
    `review_dir`.
    """
    spark = new.sparkSession
    schemas.require_schema(new.schema, schemas.CLEAN_LISTINGS)
    live_table = Table(spark, live)
    baseline = live_table.read()
    candidate = Table(spark, f"{review_dir}/candidate").replace(new)
    drift = materialize(market_drift(baseline, candidate, limit))
    should_release = drift.filter("geo_level = 'all' AND NOT within_limit").isEmpty()
    drift_report = drift.drop("within_limit").withColumn(
        "released", F.lit(should_release)
    )
    comparison = Table(spark, f"{review_dir}/comparison").replace(drift_report)
    if should_release:
        live_table.replace(candidate)
    return comparison


def model_table(spark: SparkSession, model_path: str, name: str) -> DataFrame:
    """Read the `places` or `listings` table from the data model's latest committed load."""
    return spark.read.parquet(f"{Table(spark, model_path).folder()}/{name}")


def load_data_model(listings: DataFrame, model_path: str) -> None:
    """Overwrite the `listings` fact table, which references the `places` dimension by `place_key`.

    New places are inserted and existing ones are never deleted. The surrogate key is a hash of the
    place columns, so it is stable across loads. Both tables are committed atomically, only after
    the referential integrity check passes.
    """
    spark = listings.sparkSession
    table = Table(listings.sparkSession, model_path)
    schemas.require_schema(listings.schema, schemas.CLEAN_LISTINGS)
    normalized = listings.withColumns(
        {name: normalize_name(name) for name in MODEL_PLACE[1:]}
    )
    with_place_key = normalized.withColumn(
        "place_key", F.xxhash64(digest(*MODEL_PLACE))
    )
    places = with_place_key.select(*MODEL_PLACE, "place_key")
    if table.last():
        places = places.union(model_table(spark, model_path, "places"))
    with table.transaction() as commit:
        paths = f"{commit.path}/places", f"{commit.path}/listings"
        places.distinct().write.parquet(paths[0])
        with_place_key.drop(*MODEL_PLACE).write.parquet(paths[1])
        dimension_keys, fact_keys = (
            spark.read.parquet(path).select("place_key") for path in paths
        )
        unique_keys = dimension_keys.groupBy("place_key").count().filter("count = 1")
        if (
            not fact_keys.distinct()
            .join(unique_keys, "place_key", "left_anti")
            .isEmpty()
        ):
            raise ValueError("some listings do not refer to exactly one place")
