"""Streaming jobs that monitor a running crawl: new ads, early stopping and request health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rentlens import schemas
from rentlens.operators import feed
from rentlens.operators.cards import explode_cards
from rentlens.operators.joins import lookup_join
from rentlens.operators.pages import RUN, crawled_pages, drop_failed_pages, tag_pages
from rentlens.schemas import INT, LOCAL_TIME, LONG, TEXT
from rentlens.settings import CrawlSettings, Region
from rentlens.sources.scratch import materialize
from rentlens.sources.tables import KeyedTable
from rentlens.streaming.memory import (
    HORIZON,
    StreamHistory,
    once_per_batch_with_state,
    aggregate_with_watermark,
)
from rentlens.streaming.sinks import upsert_into, read_parquet_stream

FEED_COLUMNS = (*RUN, *feed.FEED_ORDER, "id", "has_anchor")

_RUN_AD_KEYS = (*RUN, "id")
# A run can resume from its summary if it received a card within this many preceding batches.
_OPEN_BATCHES = 3
_HEALTH_COUNTS = {
    "page_count": "true",
    "transport_errors": "status IS NULL",
    "http_errors": "status >= 400",
    "throttled": "status = 429",
    "late_pages": "stored_at - run_ts > INTERVAL 1 HOUR",
}


def _seen_ids_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = schemas.struct(region=TEXT, run_ts=LOCAL_TIME, id=TEXT)
    # Each key is written only once, so the merge is a no-op.
    return KeyedTable(
        spark, f"{output}/seen_ids", schema, _RUN_AD_KEYS, merge=lambda df: df
    )


def seen_ids(spark: SparkSession, output: str) -> DataFrame:
    """Read the ids written by `emit_first_seen`."""
    return _seen_ids_table(spark, output).read()


def emit_first_seen(
    spark: SparkSession,
    inbox: str,
    output: str,
    regions: Sequence[Region],
    settings: CrawlSettings = CrawlSettings(),
    horizon: str = HORIZON,
) -> DataStreamWriter:
    """Extract cards from incoming pages and append their ids, deduplicated per region and run.

    The state store counts cards per id for runs within `horizon` of the latest run. An id is new
    if all its cards are in the current batch. Pages from older runs are still processed: their
    ids are deduplicated against the stored ids of only those runs.
    """
    pages = crawled_pages(
        read_parquet_stream(spark, inbox, schemas.SEARCH_PAGES),
        regions,
        settings.max_pages,
    )
    bodies = drop_failed_pages(pages).filter("run_ts IS NOT NULL").select(*RUN, "html")
    cards = explode_cards(bodies, settings.layout).filter("has_anchor")
    # The row and state streams reuse this shuffle, so pages are parsed only once.
    ids = cards.select(*_RUN_AD_KEYS).repartition(*_RUN_AD_KEYS)
    counts = aggregate_with_watermark(
        ids, _RUN_AD_KEYS, "run_ts", horizon, F.count("*")
    )
    history = StreamHistory(spark, f"{output}/ids_by_day", ids.schema, "run_ts")
    seen_table = _seen_ids_table(spark, output)

    def append_new_ids(batch: DataFrame, totals: DataFrame, label: str) -> None:
        id_counts = materialize(
            lookup_join(batch.groupBy(*_RUN_AD_KEYS).count(), totals, _RUN_AD_KEYS)
        )
        late = id_counts.filter("state IS NULL")
        unseen = lookup_join(
            late, history.before(label, late[RUN]), _RUN_AD_KEYS, "left_anti"
        )
        new_ids = materialize(
            id_counts.filter("state = count").union(unseen).select(*_RUN_AD_KEYS)
        )
        history.add(new_ids, label)
        seen_table.upsert(new_ids, label)

    # Without `toDF`, only the row stream keeps the source's aliases below the shuffle. The two
    # plans then differ, which prevents exchange reuse.
    return once_per_batch_with_state(
        ids.toDF(*_RUN_AD_KEYS), counts, output, seen_table.log, append_new_ids
    )


def _status_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = schemas.struct(
        region=TEXT, run_ts=LOCAL_TIME, kept_cards=LONG, stop_page_no=INT
    )
    return KeyedTable(spark, f"{output}/run_status", schema, RUN)


def run_statuses(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest status of each run written by `track_early_stop`."""
    return _status_table(spark, output).read()


def _affected_runs(
    batch: DataFrame, state: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return the batch's runs with their latest summary, flagging resumable runs as `goes_on`.

    A run is resumable if its ids are in the state store and it is new or continues in order.
    """
    batch_stats = batch.groupBy(*RUN).agg(
        F.min(feed.card_position()).alias("start"), F.count("*").alias("arrivals")
    )
    totals = state.filter("ad IS NULL").selectExpr(*RUN, "state.cards AS total")
    can_resume = F.expr(
        "total IS NOT NULL AND coalesce(total = arrivals OR last < start, false)"
    )
    latest = (
        summaries.groupBy(*RUN)
        .agg(F.expr("max_by(struct(*), cards) AS run"))
        .select("run.*")
    )
    runs = lookup_join(lookup_join(batch_stats, totals, RUN), latest, RUN)
    return runs.select(*feed.RUN_SUMMARY.names, can_resume.alias("goes_on"))


def _cards_to_scan(
    batch: DataFrame, state: DataFrame, runs: DataFrame, prior_cards: DataFrame
) -> DataFrame:
    """Return the batch's cards for resumable runs and all cards for the rest, with a `fresh` flag."""
    cards = lookup_join(batch, runs.select(*RUN, "goes_on"), RUN).distinct()
    first_positions = state.filter("ad IS NOT NULL").select(
        *RUN, "ad.id", "state.first"
    )
    is_first = (F.col("first") == feed.card_position()).alias("fresh")
    incremental = lookup_join(cards.filter("goes_on"), first_positions, _RUN_AD_KEYS)
    to_recompute = (
        cards.filter("NOT goes_on").drop("goes_on").unionByName(prior_cards).distinct()
    )
    return incremental.select(*batch.columns, is_first).unionByName(
        feed.mark_first_occurrences(to_recompute)
    )


def track_early_stop(
    spark: SparkSession,
    inbox: str,
    output: str,
    regions: Sequence[Region],
    stop_after: int = CrawlSettings.stop_after_repeats,
    horizon: str = HORIZON,
) -> DataStreamWriter:
    """Update each run's retained card count and stop page as cards arrive.

    The state store holds one entry per seen id, and a run's latest summary holds its repeat
    counter, so the cost of in-order cards is independent of run length. A late page can move or
    clear the stop page. In that case, or if a run has been idle or is older than `horizon`, only
    that run is recomputed from its stored cards.
    """
    cards = read_parquet_stream(spark, inbox, schemas.LISTING_CARDS).filter(
        "has_anchor AND run_ts IS NOT NULL"
    )
    cards = cards.select(*FEED_COLUMNS).drop("has_anchor")
    # Count each card twice: for its ad, and under a null `ad` for the run total.
    entries = cards.withColumn("ad", F.expr("explode(array(struct(id), NULL))"))
    card_stats = F.struct(
        F.min(feed.card_position()).alias("first"), F.count("*").alias("cards")
    )
    history = StreamHistory(spark, f"{output}/cards", cards.schema, "run_ts")
    summary_history = StreamHistory(
        spark, f"{output}/summaries", feed.RUN_SUMMARY, "run_ts"
    )
    status_table = _status_table(spark, output)

    def upsert_statuses(batch: DataFrame, state: DataFrame, label: str) -> None:
        prior_summaries = summary_history.before(label, batch[RUN], last=_OPEN_BATCHES)
        runs = materialize(_affected_runs(batch, state, prior_summaries))
        prior_cards = history.before(label, runs.filter("NOT goes_on")[RUN])
        marked_cards = materialize(_cards_to_scan(batch, state, runs, prior_cards))
        resumed_runs = runs.filter("goes_on AND cards > 0")
        summaries = materialize(
            feed.summarize_marked_cards(marked_cards, stop_after, resumed_runs)
        )
        history.add(batch, label)
        summary_history.add(summaries, label)
        status_table.upsert(feed.run_status(summaries, regions), label)

    state_stream = aggregate_with_watermark(
        entries, [*RUN, "ad"], "run_ts", horizon, card_stats
    )
    return once_per_batch_with_state(
        cards, state_stream, output, status_table.log, upsert_statuses
    )


def _health_table(spark: SparkSession, output: str) -> KeyedTable:
    count_fields = dict.fromkeys(_HEALTH_COUNTS, LONG)
    schema = schemas.struct(region=TEXT, window_start=LOCAL_TIME, **count_fields)
    return KeyedTable(
        spark, f"{output}/fetch_health", schema, ["region", "window_start"]
    )


def fetch_health(spark: SparkSession, output: str) -> DataFrame:
    """Read the counts written by `watch_fetch_health`."""
    return _health_table(spark, output).read()


def watch_fetch_health(
    spark: SparkSession, inbox: str, output: str, regions: Sequence[Region]
) -> DataStreamWriter:
    """Count failed, throttled and late pages per region in 24-hour windows sliding every 6 hours.

    No watermark is needed because the state grows by only four rows per region per day.
    """
    counts = (
        tag_pages(read_parquet_stream(spark, inbox, schemas.SEARCH_PAGES), regions)
        .fillna("unknown", "region")
        .groupBy("region", F.window("run_ts", "24 hours", "6 hours"))
        .agg(
            *(
                F.expr(f"count_if({cond}) AS {name}")
                for name, cond in _HEALTH_COUNTS.items()
            )
        )
        .selectExpr("region", "window.start AS window_start", *_HEALTH_COUNTS)
    )
    return upsert_into(counts, output, _health_table(spark, output))
