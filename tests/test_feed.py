import random
from datetime import datetime
from functools import partial

import pytest

from rentlens import defaults, schemas
from rentlens.operators import feed
from rentlens.queries import extraction_sql
from rentlens.sources.tables import load
from tests.support import (
    assert_same_rows,
    assert_same_table,
    create_df,
    own_stages,
    run_sql,
)

EXAMPLE_RUNS = {
    "ABCABCABD": "ABC",
    "ABAAAACAAAAD": "ABCD",
    "AAAAAAB": "A",
    "AAAAAB": "AB",
    "A": "A",
}
CHUNKED_FIRST_SEEN_CARDS = partial(feed.first_seen_cards, cards_per_task=6)
OPERATORS = [feed.first_seen_cards, CHUNKED_FIRST_SEEN_CARDS, feed.trim_capped_runs]


def create_cards_df(spark, runs: dict[str, str]):
    """Build one run per region, three cards per page. Each letter is an id and `-` is a banner."""
    rows = [
        {
            "region": region,
            "run_ts": datetime(2025, 9, 1),
            "page_no": position // 3 + 1,
            "card_pos": position % 3 + 1,
            "has_anchor": listing_id != "-",
            "id": listing_id,
        }
        for region, listing_ids in runs.items()
        for position, listing_id in enumerate(listing_ids)
    ]
    random.Random(0).shuffle(rows)
    indexed_rows = [{**row, "card_id": card_id} for card_id, row in enumerate(rows)]
    return create_df(spark, indexed_rows, schemas.LISTING_CARDS)


def collect_ids_by_region(cards_df) -> dict[str, str]:
    ids_by_region = {}
    for card in cards_df.sort("page_no", "card_pos").collect():
        ids_by_region[card.region] = ids_by_region.get(card.region, "") + card.id
    return ids_by_region


def crawl(listing_ids: str, stop_after: int) -> tuple[str, int]:
    """Simulate a sequential crawl and return the retained ids and the longest duplicate streak."""
    seen_ids = set()
    retained_ids = ""
    streak = 0
    longest_streak = 0
    for listing_id in listing_ids.replace("-", ""):
        streak = streak + 1 if listing_id in seen_ids else 0
        longest_streak = max(longest_streak, streak)
        retained_ids += (
            listing_id if streak == 0 and longest_streak < stop_after else ""
        )
        seen_ids.add(listing_id)
    return retained_ids, longest_streak


@pytest.mark.parametrize("keep", OPERATORS)
def test_deduplicates_example_runs(spark, keep):
    runs = {
        "avellaneda": "AAAAAAA-B",
        "banner": "AAA-AAAB",
        **{ids: ids for ids in EXAMPLE_RUNS},
    }
    actual = collect_ids_by_region(keep(create_cards_df(spark, runs), defaults.REGIONS))
    assert actual == {**EXAMPLE_RUNS, "avellaneda": "AAAAAAAB", "banner": "A"}


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("seed", "length", "stop_after"), [(1, 14, 5), (2, 40, 5), (3, 90, 9), (4, 20, 1)]
)
def test_duplicate_streaks_span_partitions(spark, seed, length, stop_after):
    rng = random.Random(seed)
    runs = {
        region: "".join(rng.choices("AAAAAAAA-BCDEFG", k=length)) for region in "xyz"
    }
    expected = {
        region: crawl(listing_ids, stop_after) for region, listing_ids in runs.items()
    }
    cards_df = create_cards_df(spark, runs)
    for operator in OPERATORS:
        assert collect_ids_by_region(operator(cards_df, (), stop_after)) == {
            r: e[0] for r, e in expected.items()
        }
    assert_same_rows(
        feed.summarize_runs(cards_df, stop_after).select(
            "region", "kept_ids", "longest_streak"
        ),
        [
            (region, len(ids), longest_streak)
            for region, (ids, longest_streak) in expected.items()
        ],
    )


@pytest.mark.usefixtures("many_partitions")
def test_incremental_summary_matches_full_recompute(spark):
    rng = random.Random(5)
    runs = {str(n): "".join(rng.choices("AAAAAAAAABCDEFG", k=24)) for n in range(60)}
    cards_df = create_cards_df(spark, runs)
    marked_df = feed.mark_first_occurrences(cards_df)
    summary_df = None
    for page_filter in ("page_no <= 2", "page_no = 3", "page_no > 3"):
        arrow_table = feed.summarize_marked_cards(
            marked_df.filter(page_filter), begun=summary_df
        ).toArrow()
        summary_df = spark.createDataFrame(arrow_table, feed.RUN_SUMMARY)
    assert sorted(summary_df.collect()) == sorted(
        feed.summarize_runs(cards_df).collect()
    )


def test_mixed_short_and_long_runs_match_sql(spark, awkward_dir):
    cards_df = load(spark, awkward_dir, "listing_cards")
    first_seen_df = feed.first_seen_cards(cards_df, defaults.REGIONS, cards_per_task=30)
    assert_same_table(
        first_seen_df, run_sql(extraction_sql.FIRST_SEEN_CARDS, awkward_dir)
    )


def test_skewed_log_is_scanned_only_twice(spark, tmp_path, many_partitions):
    # Every other card is a banner, so only a scan of the source log reads this many rows.
    num_rows = 120_000
    spark.range(num_rows).selectExpr(
        "id AS card_id",
        "if(id < 100000, 'huge', string(id DIV 50)) AS region",
        "TIMESTAMP_NTZ '2025-09-01' AS run_ts",
        "int(id DIV 50) AS page_no",
        "int(id % 50) AS card_pos",
        "id % 2 = 0 AS has_anchor",
        "string(id % 90000) AS id",
    ).write.parquet(f"{tmp_path}/log")
    log_df = spark.read.parquet(f"{tmp_path}/log")
    with own_stages(spark) as get_stages:
        assert (
            feed.first_seen_cards(log_df, (), cards_per_task=1_000).count()
            == 45_000 + 10_000
        )
    assert sum(stage.inputRecords() == num_rows for stage in get_stages()) == 2
