"""Jobs that rebuild the clean table, refresh it from deliveries and audit the cleaning steps."""

import logging

from pyspark.sql import DataFrame, SparkSession

from rentlens import schemas
from rentlens.operators import audit
from rentlens.operators.cleaning import clean_listings, preview
from rentlens.operators.snapshots import to_raw_listings
from rentlens.settings import CleaningSettings, RuleBook
from rentlens.sources.tables import Table, fingerprint, read_table
from rentlens.streaming.listings import ingest_deliveries
from rentlens.streaming.sinks import catch_up

log = logging.getLogger(__name__)


def rebuild_clean_table(
    spark: SparkSession,
    source: str,
    target: str,
    rules: RuleBook,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Clean the raw table at `source`, overwrite the table at `target`, and log its first 100 rows.

    Raises `SchemaMismatch` if the source does not match the raw listings schema.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("the clean table must not replace the raw table")
    raw = read_table(spark, source, schemas.RAW_LISTINGS)
    published = Table(spark, target).replace(clean_listings(raw, rules, settings))
    if log.isEnabledFor(logging.INFO):
        sample = preview(published).toPandas().to_string(index=False, max_colwidth=30)
        log.info("first rows of %s:\n%s", target, sample)
    return published


def initialize_warehouse(
    raw: DataFrame,
    warehouse: str,
    rules: RuleBook,
    settings: CleaningSettings = CleaningSettings(),
) -> None:
    """Idempotently seed a warehouse directory with `raw` and publish the initial clean table."""
    raw_table = Table(raw.sparkSession, f"{warehouse}/raw", schemas.RAW_LISTINGS)
    clean_table = Table(raw.sparkSession, f"{warehouse}/clean")
    if "seed" not in raw_table.labels():
        raw_table.append(raw, "seed")
    if not clean_table.last():
        label = fingerprint(raw_table.last(), rules, settings)
        clean_table.replace(clean_listings(raw_table.read(), rules, settings), label)


def refresh_clean_table(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    rules: RuleBook,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Append new deliveries to the warehouse's `raw` table, republish `clean`, and return the diff.

    Each file is ingested exactly once, even across restarts. The clean table is always rebuilt from
    all raw rows, because new rows affect medians and deduplication. The previous version stays
    readable until the new one is committed.
    """
    catch_up(spark, ingest_deliveries(spark, inbox, warehouse, "raw", to_raw_listings))
    raw_table = Table(spark, f"{warehouse}/raw", schemas.RAW_LISTINGS)
    clean_table = Table(spark, f"{warehouse}/clean", schemas.CLEAN_LISTINGS)
    previous_listings = clean_table.read()
    label = fingerprint(raw_table.last(), rules, settings)
    if not clean_table.is_at(label):
        clean_table.replace(clean_listings(raw_table.read(), rules, settings), label)
    return audit.diff_tables(previous_listings, clean_table.read())


def audit_cleaning(
    raw: DataFrame,
    quarantine_path: str,
    rules: RuleBook,
    settings: CleaningSettings = CleaningSettings(),
) -> DataFrame:
    """Count the rows each cleaning step drops or changes, and quarantine the dropped rows."""
    trace = audit.trace_cleaning(raw, rules, settings)
    Table(raw.sparkSession, quarantine_path).replace(audit.dropped_rows(trace))
    return audit.step_counts(trace)
