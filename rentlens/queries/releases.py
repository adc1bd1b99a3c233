"""Queries that run the jobs between cleaning and the dashboard, and snapshot store maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.cleaning import clean_listings
from rentlens.operators.joins import lookup_join
from rentlens.plans import releasing
from rentlens.plans.compaction import SnapshotStore
from rentlens.plans.market_history import MarketHistory
from rentlens.sources.rules import read_rule_book
from rentlens.sources.scratch import materialize, scratch_folder
from rentlens.sources.tables import Table, load
from rentlens.streaming.replay import with_batch_numbers

_BATCHES = 3


def _clean_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(
        load(spark, data_dir, "raw_listings"), read_rule_book(spark, data_dir)
    )


def verify_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published rows that violate each cleaning rule and quarantine them."""
    published = load(spark, data_dir, "published_listings")
    rules = read_rule_book(spark, data_dir)
    return releasing.verify_clean_table(
        published, scratch_folder(spark, "verified"), rules
    )


def market_drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a newly cleaned table's drift from the published one and whether it was released."""
    live_dir = scratch_folder(spark, "live")
    review_dir = scratch_folder(spark, "review")
    Table(spark, live_dir).replace(load(spark, data_dir, "published_listings"))
    return releasing.release_unless_drifted(
        _clean_raw_listings(spark, data_dir), live_dir, review_dir
    )


def dashboard_data_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published table, then a newly cleaned one; compare place keys and listing counts."""
    model_dir = scratch_folder(spark, "model")

    def load_and_count_by_place(
        listings: DataFrame, key_col: str, count_col: str
    ) -> DataFrame:
        releasing.load_data_model(listings, model_dir)
        counts = (
            releasing.model_table(spark, model_dir, "listings")
            .groupBy("place_key")
            .count()
        )
        places = lookup_join(
            releasing.model_table(spark, model_dir, "places"), counts, ["place_key"]
        )
        return places.toDF(*releasing.MODEL_PLACE, key_col, count_col)

    published = load(spark, data_dir, "published_listings")
    before = load_and_count_by_place(published, "key_before", "listings_before")
    after = load_and_count_by_place(
        _clean_raw_listings(spark, data_dir), "place_key", "listings_after"
    )
    count_cols = ["listings_before", "listings_after"]
    joined = lookup_join(after, before, releasing.MODEL_PLACE).fillna(0, count_cols)
    return joined.select(*releasing.MODEL_PLACE, "place_key", "key_before", *count_cols)


def compact_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and compact the snapshots in batches, then return the latest load of each run."""
    store = SnapshotStore(spark, scratch_folder(spark, "store"))
    snapshots = load(spark, data_dir, "snapshot_rows")
    batches = materialize(with_batch_numbers(snapshots, "loaded_at", _BATCHES))
    for batch_no in range(_BATCHES):
        store.append(
            batches.filter(F.col("batch_no") == batch_no).drop("batch_no"),
            f"batch{batch_no}",
        )
        if batch_no:
            store.compact()
    store.expire()
    return store.read()


def backfill_market_history(
    spark: SparkSession, data_dir: str, first_update_at: str = "2025-11-03 00:00:00"
) -> DataFrame:
    """Compare monthly KPIs per state after a full backfill with those of an earlier update."""
    history_dir = scratch_folder(spark, "history")
    rules = read_rule_book(spark, data_dir)
    snapshots = load(spark, data_dir, "snapshot_rows")

    def update_and_get_kpis(available_snapshots: DataFrame) -> DataFrame:
        history = MarketHistory(spark, history_dir)
        history.update(available_snapshots, rules)
        return history.kpis()

    join_keys = ["month_start", "state"]
    initial_snapshots = snapshots.filter(
        F.col("loaded_at") < F.lit(first_update_at).cast("timestamp_ntz")
    )
    before = update_and_get_kpis(initial_snapshots).selectExpr(
        *join_keys, "listings AS listings_before", "median_price AS median_price_before"
    )
    return lookup_join(update_and_get_kpis(snapshots), before, join_keys).fillna(
        0, "listings_before"
    )
