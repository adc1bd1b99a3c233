"""Deduplicate listings within a crawl run and find the run's early-stop position.

A card is `fresh` if it is the first occurrence of its id in the run, and a repeat otherwise. A run
stops at the card that completes a streak of `stop_after` consecutive repeats. Cards without an
anchor are banners and are ignored.

`trim_capped_runs` applies this rule in a single shuffle to runs that each fit in one task. The other
operators work on card logs with runs of any length: they split each run into segments (the
`stretch` column) and use per-segment summaries to track streaks across segment boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.operators.joins import materialized_lookup_join, lookup_join
from rentlens.operators.pages import RUN
from rentlens.schemas import INT, LOCAL_TIME, LONG, TEXT
from rentlens.settings import CrawlSettings, Region
from rentlens.sources.scratch import materialize

FEED_ORDER = ("page_no", "card_pos", "card_id")
_POSITION_SCHEMA = schemas.struct(page_no=INT, card_pos=INT, card_id=LONG)
RUN_SUMMARY = schemas.struct(
    region=TEXT,
    run_ts=LOCAL_TIME,
    **dict.fromkeys(
        ("cards", "distinct_ids", "longest_streak", "last_streak", "kept_ids"), LONG
    ),
    stop=_POSITION_SCHEMA,
    last=_POSITION_SCHEMA,
)
_STOP_AFTER = CrawlSettings.stop_after_repeats


def card_position() -> Column:
    """Return a card's position in its run as a sortable struct."""
    return F.struct(*FEED_ORDER)


def is_dedup_disabled(regions: Sequence[Region]) -> Column:
    """Return whether deduplication and early stopping are disabled for the row's region."""
    return F.col("region").isin(
        [region.region for region in regions if not region.dedup]
    )


def trim_capped_runs(
    cards: DataFrame, regions: Sequence[Region], stop_after: int = _STOP_AFTER
) -> DataFrame:
    """Return the first occurrences before each run's stop, with all columns, partitioned by run.

    Each run is processed by one task, so its size must be bounded: extraction passes at most one
    copy of each of `max_pages` pages.
    """
    return _trim_runs_single_shuffle(cards.filter("has_anchor"), regions, stop_after)


def _trim_runs_single_shuffle(
    cards: DataFrame, regions: Sequence[Region], stop_after: int
) -> DataFrame:
    sort_cols = [name for name in FEED_ORDER if name in cards.columns]
    run_window = Window.partitionBy("run_ts", "region").orderBy(*sort_cols)
    id_window = Window.partitionBy("id", *RUN).orderBy(*sort_cols)
    recent_repeats = F.count_if("is_repeat").over(
        run_window.rowsBetween(1 - stop_after, 0)
    )
    return (
        cards.repartition(*RUN)
        .withColumn("is_repeat", F.row_number().over(id_window) > 1)
        .withColumn("ends_streak", recent_repeats == stop_after)
        .withColumn("stopped", F.max("ends_streak").over(run_window))
        .filter(is_dedup_disabled(regions) | F.expr("NOT is_repeat AND NOT stopped"))
        .drop("is_repeat", "ends_streak", "stopped")
    )


def mark_first_occurrences(cards: DataFrame) -> DataFrame:
    """Add a `fresh` flag to anchored cards, marking the first occurrence of each id in a run.

    Null ids are treated as equal. The lookup table holds only duplicated ids, with one row per id
    and run regardless of the number of copies.
    """
    duplicate_ids = (
        cards.groupBy("id", *RUN)
        .agg(F.min(card_position()).alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_first = F.coalesce(F.col("first") == card_position(), F.lit(True))
    return lookup_join(cards, duplicate_ids, ["id", *RUN]).select(
        *cards.columns, is_first.alias("fresh")
    )


def _summarize_segments(marked_cards: DataFrame, stop_after: int) -> DataFrame:
    """Split runs into segments of consecutive cards, one per range partition, and summarize each.

    `opening` holds the first few cards, which could complete a streak carried over from earlier
    segments. `own_stop` is where the segment would stop with no carried-over streak.
    """
    segment_window = Window.partitionBy(*RUN, "stretch").orderBy(*FEED_ORDER)
    cumulative_window = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    last_fresh_ordinal = F.max(F.expr("if(fresh, ordinal, 0)")).over(cumulative_window)
    return (
        marked_cards.select(*RUN, *FEED_ORDER, "fresh")
        .repartitionByRange(*RUN, *FEED_ORDER)
        .withColumn("stretch", F.spark_partition_id())
        .withColumns(
            {
                "ordinal": F.row_number().over(segment_window),
                "ids": F.count_if("fresh").over(cumulative_window),
            }
        )
        .withColumns(
            {
                "streak": F.col("ordinal") - last_fresh_ordinal,
                "card": F.struct(card_position().alias("position"), "ids"),
            }
        )
        .groupBy(*RUN, "stretch")
        .agg(
            F.expr("count(*) AS cards"),
            F.expr("max(ids) AS ids"),
            F.expr("count_if(streak = ordinal) AS leading_repeats"),
            F.expr("max_by(streak, ordinal) AS trailing_repeats"),
            F.expr("max(streak) AS own_streak"),
            F.expr(
                f"sort_array(collect_list(if(ordinal < {stop_after}, card, NULL))) AS opening"
            ),
            F.expr(f"min(if(streak = {stop_after}, card, NULL)) AS own_stop"),
            F.expr("max(card.position) AS last"),
        )
    )


def _as_initial_segments(summaries: DataFrame) -> DataFrame:
    return summaries.selectExpr(
        *RUN,
        "-1 AS stretch",
        "cards",
        "distinct_ids AS ids",
        "0 AS leading_repeats",
        "last_streak AS trailing_repeats",
        "longest_streak AS own_streak",
        "if(stop IS NULL, NULL, struct(stop AS position, kept_ids AS ids)) AS own_stop",
        "last",
    )


def summarize_marked_cards(
    marked_cards: DataFrame,
    stop_after: int = _STOP_AFTER,
    begun: DataFrame | None = None,
) -> DataFrame:
    """Compute each run's `RUN_SUMMARY` from materialized cards with a `fresh` flag.

    Segments are scanned in parallel. Only their summaries, at most one per shuffle partition, are
    then sorted to track streaks across boundaries. A run with a previous summary in `begun` resumes
    from it, so `marked_cards` must contain only the cards after that summary's `last` position.
    """
    segments = _summarize_segments(marked_cards, stop_after)
    if begun is not None:
        segments = segments.unionByName(
            _as_initial_segments(begun), allowMissingColumns=True
        )
    preceding_window = (
        Window.partitionBy(*RUN)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def aggregate_preceding(agg_sql: str) -> Column:
        return F.coalesce(F.expr(agg_sql).over(preceding_window), F.lit(0))

    last_fresh_ordinal = aggregate_preceding(
        "max(if(ids > 0, cards_before + cards - trailing_repeats, 0))"
    )
    stop_sql = f"""CASE
        WHEN carried BETWEEN 1 AND {stop_after - 1} AND carried + leading_repeats >= {stop_after}
        THEN element_at(opening, int({stop_after} - carried))
        ELSE own_stop
    END"""
    return (
        segments.withColumn("cards_before", aggregate_preceding("sum(cards)"))
        .withColumn("ids_before", aggregate_preceding("sum(ids)"))
        .withColumn("carried", F.col("cards_before") - last_fresh_ordinal)
        .withColumn("stop", F.expr(stop_sql))
        .groupBy(*RUN)
        .agg(
            F.expr("sum(cards) AS cards"),
            F.expr("sum(ids) AS distinct_ids"),
            F.expr(
                "max(greatest(own_streak, carried + leading_repeats)) AS longest_streak"
            ),
            F.expr(
                "max_by(trailing_repeats + if(ids = 0, carried, 0), stretch) AS last_streak"
            ),
            F.expr("coalesce(min(ids_before + stop.ids), sum(ids)) AS kept_ids"),
            F.expr("min(stop.position) AS stop"),
            F.expr("max(last) AS last"),
        )
    )


def _filter_anchored_cards(cards: DataFrame) -> DataFrame:
    return cards.filter("has_anchor").select(
        "card_id", *RUN, "page_no", "card_pos", "id"
    )


def summarize_runs(cards: DataFrame, stop_after: int = _STOP_AFTER) -> DataFrame:
    """Compute `cards`, `distinct_ids`, `longest_streak`, the `stop` position and `kept_ids` per run."""
    return summarize_marked_cards(
        materialize(mark_first_occurrences(_filter_anchored_cards(cards))), stop_after
    )


def _trim_long_runs(
    cards: DataFrame, regions: Sequence[Region], stop_after: int
) -> DataFrame:
    dedup_disabled = is_dedup_disabled(regions)
    marked_cards = materialize(mark_first_occurrences(cards.filter(~dedup_disabled)))
    stop_positions = summarize_marked_cards(marked_cards, stop_after).select(
        *RUN, "stop"
    )
    before_stop = F.isnull("stop") | (card_position() < F.col("stop"))
    trimmed = materialized_lookup_join(
        marked_cards.filter("fresh"), stop_positions, RUN
    ).filter(before_stop)
    return trimmed.select(cards.columns).union(cards.filter(dedup_disabled))


def first_seen_cards(
    cards: DataFrame,
    regions: Sequence[Region],
    stop_after: int = _STOP_AFTER,
    cards_per_task: int = 100_000,
) -> DataFrame:
    """Identify the cards that a crawl keeps: the first occurrences before each run's stop.

    The log is read twice, first only to count cards per run. Runs of up to `cards_per_task` cards
    need one shuffle. Longer runs are distributed across tasks, with the same result.
    """
    anchored = _filter_anchored_cards(cards)
    long_runs = materialize(
        anchored.groupBy(*RUN).count().filter(F.col("count") > cards_per_task)
    )
    if long_runs.isEmpty():
        return _trim_runs_single_shuffle(anchored, regions, stop_after)
    with_counts = materialize(lookup_join(anchored, long_runs, RUN))
    short_df, long_df = (
        with_counts.filter(f"count IS {check}").drop("count")
        for check in ("NULL", "NOT NULL")
    )
    return _trim_runs_single_shuffle(short_df, regions, stop_after).union(
        _trim_long_runs(long_df, regions, stop_after)
    )


def early_stop_losses(cards: DataFrame, stop_after: int = _STOP_AFTER) -> DataFrame:
    """Report each run's early-stop position and the number of distinct listings it would miss."""
    return summarize_runs(cards, stop_after).selectExpr(
        *RUN,
        "cards",
        "distinct_ids",
        "longest_streak",
        "stop.page_no AS stop_page_no",
        "stop.card_pos AS stop_card_pos",
        "distinct_ids - kept_ids AS lost_ids",
    )


def run_status(summaries: DataFrame, regions: Sequence[Region]) -> DataFrame:
    """Return the number of cards kept and the page on which to stop crawling for each run summary."""
    dedup_disabled = is_dedup_disabled(regions)
    return summaries.select(
        *RUN,
        F.when(dedup_disabled, F.col("cards"))
        .otherwise(F.col("kept_ids"))
        .alias("kept_cards"),
        F.when(~dedup_disabled, F.col("stop.page_no")).alias("stop_page_no"),
    )
