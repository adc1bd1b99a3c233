import os
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rentlens import schemas
from rentlens.defaults import REGIONS, RULES
from rentlens.queries import cleaning_sql, snapshots_sql, streams_sql
from rentlens.session import tuned_for_streams
from rentlens.sources.rules import read_place_rules
from rentlens.sources.tables import KeyedTable, Table, load
from rentlens.streaming import crawl, listings, memory
from rentlens.streaming.sinks import catch_up, follow
from tests import brute_force, markup
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    assert_same_table,
    create_df,
    rows_moved,
    run_sql,
    stop_after,
    read_table_rows,
)

MONDAY = datetime(2025, 9, 1, 8)


def get_distinct_card_keys(data_dir: str) -> set[tuple]:
    cards = [
        card
        for card in brute_force.cards(data_dir)
        if card["outcome"] in ("ok", "repeat")
    ]
    return {
        (card["region"], card["run_ts"], card["id"])
        for card in cards
        if card["has_anchor"]
    }


def write_batch_file(input_dir, rows, table: str) -> None:
    input_dir.mkdir(exist_ok=True)
    batch_path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(
        create_arrow_table(rows, schemas.SCHEMAS_BY_TABLE[table]),
        input_dir / "_unfinished",
    )
    (input_dir / "_unfinished").rename(batch_path)


def page_of(ids, run_ts: datetime, page_no: int = 1) -> list[dict]:
    html = markup.render_page({"id": listing_id} for listing_id in ids)
    return [
        {
            "url": markup.build_url("lanus", page_no),
            "html": html,
            "status": 200,
            "run_ts": run_ts,
        }
    ]


def cards_of(ids, run_ts: datetime, page_no: int) -> list[dict]:
    page = {"region": "caba", "run_ts": run_ts, "page_no": page_no, "has_anchor": True}
    return [
        {**page, "card_id": 0, "card_pos": n, "id": listing_id}
        for n, listing_id in enumerate(ids)
    ]


def prices_of(ids, scraped_at: datetime, price: int) -> list[dict]:
    return [
        {"id": listing_id, "fecha_scrape": scraped_at, "precio": price}
        for listing_id in ids
    ]


def run_micro_batches(spark, input_dir: Path, job, table: str, batches):
    """Feed batches to a single streaming query and yield its progress after each one."""
    input_dir.mkdir()
    with tuned_for_streams(spark):
        query = job().start()
    try:
        for rows in batches:
            write_batch_file(input_dir, rows, table)
            query.processAllAvailable()
            yield next(p for p in reversed(query.recentProgress) if p.numInputRows)
    finally:
        query.stop()


@pytest.mark.query("stream_first_seen")
def test_first_seen_matches_brute_force(result, data_dir):
    assert_same_rows(result, get_distinct_card_keys(data_dir))


@pytest.mark.query("stream_clean_snapshots")
def test_cleaned_snapshots_match_brute_force(result, data_dir):
    source_sql = (
        f"(SELECT {snapshots_sql.RAW_COLUMNS}, region, fecha_scrape FROM delivered)"
    )
    sql = cleaning_sql.chain_steps(
        cleaning_sql.RAW.replace("raw_listings", source_sql),
        *(cleaning_sql.NORMALIZE, cleaning_sql.STANDARDIZE, *cleaning_sql.FIX),
        *(cleaning_sql.CONVERT, cleaning_sql.CLASSIFY),
        "SELECT * EXCLUDE (region, fecha_scrape), region, fecha_scrape FROM given",
    )
    expected = run_sql(
        sql, data_dir, delivered=brute_force.parse_snapshot_files(data_dir)[0]
    )
    assert_same_table(result, expected)


def test_first_seen_deduplicates_across_restarts(spark, awkward_dir, tmp_path):
    pages = read_table_rows(awkward_dir, "search_pages")
    input_dir = tmp_path / "inbox"
    for batch in (pages[100:], pages):
        write_batch_file(input_dir, batch, "search_pages")
        catch_up(
            spark, crawl.emit_first_seen(spark, str(input_dir), str(tmp_path), REGIONS)
        )
    assert_same_rows(
        crawl.seen_ids(spark, str(tmp_path)), get_distinct_card_keys(awkward_dir)
    )
    assert "RocksDB" in (tmp_path / "checkpoint/offsets/0").read_text()


def test_old_runs_are_evicted_from_state_and_late_pages_are_deduplicated(
    spark, tmp_path
):
    weeks = [MONDAY + timedelta(weeks=n) for n in range(4)]
    pages = [page_of(["a", "b", None], week) for week in weeks]
    pages += [page_of(["b", None, "late", "late"], MONDAY)] * 2
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path)
    job = partial(
        crawl.emit_first_seen,
        spark,
        str(input_dir),
        output_dir,
        REGIONS,
        horizon="1 day",
    )
    for progress in run_micro_batches(spark, input_dir, job, "search_pages", pages):
        assert progress.numInputRows == 1, "a page must be read and parsed once"
        assert progress.stateOperators[0].numRowsTotal <= 6
    expected = [
        (week, listing_id) for week in weeks for listing_id in ("a", "b", None)
    ] + [(MONDAY, "late")]
    assert_same_rows(crawl.seen_ids(spark, output_dir).select("run_ts", "id"), expected)


def test_streak_persists_across_batches_and_late_page_clears_early_stop(
    spark, tmp_path
):
    later_runs = [MONDAY + timedelta(weeks=n) for n in (5, 6)]
    steps = [
        (cards_of("ABAB", MONDAY, 1), (2, None)),
        (cards_of("A", MONDAY, 3), (2, None)),
        (cards_of("BAC", MONDAY, 5), (2, 5)),
        (cards_of("DA", MONDAY, 2) + cards_of("Z", later_runs[0], 1), (4, None)),
        (cards_of("Z", later_runs[1], 1), (4, None)),
        # By this batch, the first run has been evicted from the state store.
        (cards_of("D", MONDAY, 4), (3, 5)),
    ]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path)
    job = partial(crawl.track_early_stop, spark, str(input_dir), output_dir, REGIONS)
    statuses = [
        crawl.run_statuses(spark, output_dir).sort("run_ts").first()[2:]
        for _ in run_micro_batches(
            spark, input_dir, job, "listing_cards", [cards for cards, _ in steps]
        )
    ]
    assert statuses == [status for _, status in steps]


def test_price_behind_watermark_is_ordered_by_event_time_within_its_hour(
    spark, tmp_path
):
    def create_prices(amount: int, **offset: int) -> list[dict]:
        return prices_of("a", MONDAY + timedelta(**offset), amount)

    batches = [
        create_prices(5),
        create_prices(6, minutes=20) + create_prices(6, weeks=5),
        create_prices(6, weeks=6),
    ]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path)
    job = partial(listings.follow_price_changes, spark, str(input_dir), output_dir)
    *_, progress = run_micro_batches(
        spark, input_dir, job, "snapshot_rows", [*batches, create_prices(9, minutes=10)]
    )
    assert progress.stateOperators[0].numRowsDroppedByWatermark == 1
    assert_same_rows(
        listings.repriced_ads(spark, output_dir), [("a", 1, 1, 0, 6, None)]
    )


def simulate_skewed_stream(
    spark, base_dir: Path, job_name: str, n_batches: int
) -> Iterator[tuple[int, int]]:
    """Simulate a day with one crawl run that spans every batch and many short runs.

    Yield the number of rows moved and the number of scratch directories for each batch.
    """
    table, job, create_rows = {
        "first_seen": (
            "search_pages",
            partial(crawl.emit_first_seen, regions=REGIONS),
            page_of,
        ),
        "early_stop": (
            "listing_cards",
            partial(crawl.track_early_stop, regions=REGIONS),
            cards_of,
        ),
        "price_changes": ("snapshot_rows", listings.follow_price_changes, prices_of),
    }[job_name]
    batches = [
        create_rows(["paid", f"ad {n}"], MONDAY, n + 1)
        + create_rows("ab", MONDAY + timedelta(seconds=n + 2), 2)
        + create_rows("bc", MONDAY + timedelta(seconds=n + 1), 1)
        for n in range(n_batches)
    ]
    spark = spark.newSession()
    create_writer = partial(job, spark, f"{base_dir}/inbox", str(base_dir))
    scratch_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
        "spark.checkpoint.dir": base_dir / "scratch",
    }
    for key, value in scratch_conf.items():
        spark.conf.set(key, str(value))
    with rows_moved(spark) as get_rows_moved:
        for _ in run_micro_batches(
            spark, base_dir / "inbox", create_writer, table, batches
        ):
            yield get_rows_moved(), len(list((base_dir / "scratch").iterdir()))


@pytest.mark.parametrize("name", ["first_seen", "early_stop", "price_changes"])
def test_same_day_batches_have_constant_cost_and_clean_up_scratch_dirs(
    spark, tmp_path, name
):
    row_counts, scratch_dir_counts = zip(
        *simulate_skewed_stream(spark, tmp_path, name, n_batches=8), strict=True
    )
    assert 0 < row_counts[-1] == row_counts[-2] == row_counts[-3] and not any(
        scratch_dir_counts
    )


def test_small_multi_file_batch_writes_one_history_file_per_day(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    tuesday = MONDAY + timedelta(1)
    for ad_id in "abcdef":
        write_batch_file(
            input_dir,
            prices_of(ad_id, MONDAY, 1) + prices_of(ad_id, tuesday, 2),
            "snapshot_rows",
        )
    catch_up(spark, listings.follow_price_changes(spark, str(input_dir), str(tmp_path)))
    assert len(list((tmp_path / "prices").rglob("*.parquet"))) == 2


@pytest.mark.parametrize("pushed_times", [0, 10])
def test_history_returns_only_matching_keys_from_other_batches(
    spark, tmp_path, pushed_times
):
    schema = schemas.struct(
        id=schemas.TEXT, fecha_scrape=schemas.LOCAL_TIME, precio=schemas.LONG
    )
    history = memory.StreamHistory(spark, str(tmp_path), schema, "fecha_scrape")
    microsecond = timedelta(0, 0, 1)
    history.add(
        create_df(spark, prices_of(["a", "b", None], MONDAY, 1), schema), "first"
    )
    history.add(
        create_df(spark, prices_of("a", MONDAY + microsecond, 2), schema), "second"
    )
    history.add(create_df(spark, prices_of("a", MONDAY, 3), schema), "replayed")
    lookup_rows = prices_of(["a", None], MONDAY, 0) + prices_of(
        "a", MONDAY + timedelta(1), 0
    )
    with mock.patch.object(memory, "_MAX_PUSHED_TIMES", pushed_times):
        matched_df = history.before(
            "replayed", create_df(spark, lookup_rows, schema).drop("precio")
        )
    assert_same_rows(matched_df, [("a", MONDAY, 1), (None, MONDAY, 1)])


def test_late_page_is_emitted_exactly_once_after_failure(spark, tmp_path):
    def process_page(*ids: str, weeks: int = 0) -> None:
        write_batch_file(
            tmp_path / "inbox",
            page_of(ids, MONDAY + timedelta(weeks=weeks)),
            "search_pages",
        )
        catch_up(
            spark,
            crawl.emit_first_seen(spark, f"{tmp_path}/inbox", str(tmp_path), REGIONS),
        )

    process_page("a", weeks=5)
    process_page("b", weeks=6)
    with stop_after(memory.StreamHistory, "add"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        process_page("late")
    process_page("late")
    assert_same_rows(
        crawl.seen_ids(spark, str(tmp_path)).select("id"), zip(["a", "b", "late"])
    )


@pytest.mark.parametrize(
    "name",
    ["early_stop", "fetch_health", "bargain_alerts", "price_changes", "price_size_fit"],
)
def test_results_are_unaffected_by_failures_and_arrival_order(
    spark, awkward_dir, tmp_path, name
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path)
    table, job, arguments, read_result = {
        "early_stop": (
            "listing_cards",
            crawl.track_early_stop,
            [REGIONS],
            crawl.run_statuses,
        ),
        "fetch_health": (
            "search_pages",
            crawl.watch_fetch_health,
            [REGIONS],
            crawl.fetch_health,
        ),
        "bargain_alerts": (
            "snapshot_rows",
            listings.alert_on_bargains,
            [
                load(spark, awkward_dir, "published_listings"),
                read_place_rules(spark, awkward_dir),
            ],
            listings.bargain_alerts,
        ),
        "price_changes": (
            "snapshot_rows",
            listings.follow_price_changes,
            [],
            listings.repriced_ads,
        ),
        "price_size_fit": (
            "published_listings",
            listings.fit_unit_lines,
            [],
            listings.unit_lines,
        ),
    }[name]
    rows = read_table_rows(awkward_dir, table)

    # Fail once between the sink write and the checkpoint commit, and once before the sink write.
    for batch, *failure_point in (
        (rows[1::2], KeyedTable, "upsert"),
        (rows[::2], Table, "current"),
    ):
        write_batch_file(input_dir, batch, table)
        with stop_after(*failure_point), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            catch_up(spark, job(spark, str(input_dir), output_dir, *arguments))
    catch_up(spark, job(spark, str(input_dir), output_dir, *arguments))
    expected = run_sql(getattr(streams_sql, f"STREAM_{name.upper()}"), awkward_dir)
    assert_same_rows(read_result(spark, output_dir), expected)


@pytest.mark.parametrize(
    ("table", "job", "arguments"),
    [
        ("listing_cards", crawl.track_early_stop, [REGIONS]),
        ("snapshot_rows", listings.follow_price_changes, []),
    ],
)
def test_small_late_batch_does_not_scan_full_history(
    spark, tmp_path, table, job, arguments
):
    def create_row(index: int, day: int) -> dict:
        event_time = datetime(2025, 9, 1) + timedelta(day, index * bool(day))
        card = {
            "card_id": index,
            "page_no": 1,
            "card_pos": 1,
            "has_anchor": True,
            "run_ts": event_time,
        }
        return {
            **card,
            "id": "paid",
            "region": "caba",
            "precio": index,
            "fecha_scrape": event_time,
        }

    def measure_late_batch_cost(history_size: int) -> int:
        input_dir = tmp_path / f"inbox{history_size}"
        output_dir = f"{tmp_path}/{history_size}"
        write_batch_file(
            input_dir,
            [
                create_row(0, 0),
                *(create_row(n, 1 + n % 9) for n in range(1, history_size)),
            ],
            table,
        )
        catch_up(spark, job(spark, str(input_dir), output_dir, *arguments))
        write_batch_file(input_dir, [create_row(-1, 0)], table)
        with rows_moved(spark) as get_rows_moved:
            catch_up(spark, job(spark, str(input_dir), output_dir, *arguments))
        return get_rows_moved()

    assert 0 < measure_late_batch_cost(3_000) == measure_late_batch_cost(3)


def test_snapshot_file_is_appended_exactly_once_after_failures(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    # Deliberately malformed: the second record is truncated and the third has too many columns.
    lines = [
        ",".join(schemas.SNAPSHOT.names),
        "1,,,,,,1410,$,,,,,2025-09-01 00:00:00",
        "2,cut",
    ]
    lines.append("," * 21_000)
    (tmp_path / "inbox/datos_scrape_caba20250901_000000.csv").write_text(
        "\n".join(lines)
    )

    def run_job():
        job = listings.clean_snapshots(spark, f"{tmp_path}/inbox", str(tmp_path), RULES)
        catch_up(spark, job)

    for n_appends in (1, 2):
        with stop_after(Table, "append", n_appends), pytest.raises(
            StreamingQueryException
        ):
            run_job()
    run_job()
    cleaned_df = listings.cleaned_snapshots(spark, str(tmp_path))
    assert_same_rows(cleaned_df.select("id", "price"), [(1, 1)])
    assert Table(spark, f"{tmp_path}/quarantine").read().count() == 2


def test_snapshot_file_is_ingested_regardless_of_file_age(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for region, modified_at in (
        ("caba", datetime(2025, 12, 1)),
        ("lanus", datetime(2025, 9, 1)),
    ):
        csv_path = tmp_path / f"inbox/datos_scrape_{region}20250901_000000.csv"
        csv_path.write_text("header\n1,,,,,,1410,$,,,,,2025-09-01 00:00:00")
        os.utime(csv_path, (modified_at.timestamp(), modified_at.timestamp()))
        catch_up(
            spark,
            listings.clean_snapshots(spark, f"{tmp_path}/inbox", str(tmp_path), RULES),
        )
    assert listings.cleaned_snapshots(spark, str(tmp_path)).count() == 2


def test_follow_processes_new_files_until_stopped(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = listings.fit_unit_lines(spark, f"{tmp_path}/inbox", str(tmp_path))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(follow, spark, job, "100 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            listing = {"state": "x", "area_m2": 40, "price": 500}
            write_batch_file(tmp_path / "elsewhere", [listing], "published_listings")
            (tmp_path / "elsewhere").rename(tmp_path / "inbox/late")
            query.processAllAvailable()
        finally:
            query.stop()
        future.result()
    assert listings.unit_lines(spark, str(tmp_path)).first().pairs == 1
