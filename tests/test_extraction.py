from collections import Counter
from datetime import datetime

import pytest

from rentlens import defaults, schemas
from rentlens.operators.cards import explode_cards
from rentlens.plans import extraction
from rentlens.settings import CrawlSettings
from rentlens.sources import snapshot_csv
from tests import brute_force, markup
from tests.support import (
    Stopped,
    create_arrow_table,
    as_tuples,
    assert_same_rows,
    assert_same_table,
    get_file_mtimes,
    create_df,
    stop_after,
)

MONDAY = datetime(2025, 9, 1, 8)
TUESDAY = datetime(2025, 9, 2, 8)


def make_page_row(
    page_id, listing_ids, slug="lanus", page_no=1, run_ts=MONDAY, status=200
):
    html = markup.render_page({"id": listing_id} for listing_id in listing_ids)
    url = markup.build_url(slug, page_no)
    return {
        "page_id": page_id,
        "url": url,
        "html": html,
        "status": status,
        "run_ts": run_ts,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that extracts to `tmp_path` and returns the stored ids, sorted and joined."""

    def run_job(job, pages, regions=defaults.REGIONS, **settings):
        pages_df = create_df(spark, pages, schemas.SEARCH_PAGES)
        job(pages_df, regions, str(tmp_path), CrawlSettings(**settings))
        snapshots_df = extraction.snapshots(spark, str(tmp_path))
        return "".join(sorted(row.id for row in snapshots_df.collect()))

    return run_job


@pytest.mark.query("extract_cards")
def test_extracted_cards_match_dom_parser(result, data_dir):
    schema = schemas.struct(schemas.SEARCH_PAGES["page_id"], *schemas.CARD)
    expected = create_arrow_table(brute_force.cards(data_dir), schema)
    assert_same_table(result, expected)


@pytest.mark.query("extract_listings")
def test_written_snapshots_match_brute_force(result, data_dir):
    assert_same_table(result, brute_force.snapshots(data_dir))


@pytest.mark.query("resume_extraction")
def test_resumed_run_row_counts_match_brute_force(result, data_dir):
    before, after = (
        Counter(
            as_tuples(
                brute_force.snapshots(data_dir, cutoff).select(
                    ["region", "fecha_scrape"]
                )
            )
        )
        for cutoff in (datetime(2025, 11, 1), datetime.max)
    )
    expected = [
        (*run_key, before[run_key], after[run_key]) for run_key in before | after
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("selector_coverage")
def test_selector_coverage_matches_brute_force(result, data_dir):
    fetched_cards = [
        card for card in brute_force.cards(data_dir) if (card["status"] or 400) < 400
    ]
    cards = [card for card in fetched_cards if card["has_anchor"]]
    expected = []
    for field in schemas.CARD_FIELDS:
        matches = Counter(card["run_ts"].date() for card in cards if card[field])
        for day, total in Counter(card["run_ts"].date() for card in cards).items():
            has_drift = 2 * matches[day] * len(cards) < matches.total() * total
            expected.append(
                (day, field, total, matches[day], matches[day] / total, has_drift)
            )
    assert_same_rows(result, expected)


def test_parses_html_truncated_mid_character(spark):
    # Drop the last byte on purpose, leaving an incomplete UTF-8 sequence.
    body = '<div class="listing__item"><p class="card__title">balcó'.encode()[:-1]
    pages_df = spark.range(1).selectExpr(f"string(x'{body.hex()}') AS html")
    assert explode_cards(pages_df).first().title == "balc\N{REPLACEMENT CHARACTER}"


def test_writes_one_csv_per_run_and_reports_failed_pages(spark, run, tmp_path):
    pages = [
        make_page_row(1, "A", status=503),
        make_page_row(2, "BC", page_no=2),
        make_page_row(3, "", run_ts=TUESDAY),
    ]
    assert run(extraction.extract_listings, pages) == "BC"
    (csv_path,) = (tmp_path / "snapshots").rglob("*.csv")
    assert csv_path.parent.match(
        "snapshots/version=000001-*/region=lanus/run=20250901_080000"
    )
    assert csv_path.read_text().splitlines()[0] == ",".join(schemas.SNAPSHOT.names)
    failed_df = extraction.failed_pages(spark, str(tmp_path))
    assert_same_rows(failed_df.select("page_id", "status"), [(1, 503)])

    run(
        extraction.extract_listings,
        [make_page_row(4, "A"), make_page_row(5, "", slug="avellaneda", status=429)],
    )
    assert_same_rows(
        extraction.failed_pages(spark, str(tmp_path)).select("page_id"), [(5,)]
    )


def test_rerun_overwrites_only_reprocessed_runs(run):
    run(
        extraction.extract_listings,
        [make_page_row(1, "A"), make_page_row(2, "B", slug="avellaneda")],
    )
    updated_pages = [make_page_row(1, "C"), make_page_row(2, "D", slug="avellaneda")]
    only_lanus = [region for region in defaults.REGIONS if region.region == "lanus"]
    assert run(extraction.extract_listings, updated_pages, only_lanus) == "BC"


def test_resume_rewrites_only_runs_with_late_pages(run, tmp_path):
    initial_pages = [
        make_page_row(5, "AB"),
        make_page_row(6, "C", run_ts=TUESDAY),
        make_page_row(7, "D", slug="avellaneda"),
    ]
    assert run(extraction.resume_extraction, initial_pages) == "ABCD"
    (first_version_dir,) = tmp_path.glob("snapshots/version=*")
    initial_mtimes = get_file_mtimes(first_version_dir)

    late_page = make_page_row(8, "E", page_no=2)
    late_empty_page = make_page_row(1, "", run_ts=TUESDAY)
    assert (
        run(extraction.resume_extraction, [*initial_pages, late_page, late_empty_page])
        == "ABDE"
    )
    assert get_file_mtimes(first_version_dir) == initial_mtimes
    (rewritten_path,) = set(tmp_path.rglob("*.csv")) - initial_mtimes.keys()
    assert rewritten_path.parent.match("region=lanus/run=20250901_080000")

    all_mtimes = get_file_mtimes(tmp_path)
    assert (
        run(extraction.resume_extraction, [*initial_pages, late_page, late_empty_page])
        == "ABDE"
    )
    assert get_file_mtimes(tmp_path) == all_mtimes


def test_run_emptied_by_late_page_has_no_output(spark, run, tmp_path):
    assert run(extraction.extract_listings, [make_page_row(5, "AB")]) == "AB"
    assert (
        run(extraction.extract_listings, [make_page_row(5, "AB"), make_page_row(1, "")])
        == ""
    )
    assert not list(tmp_path.glob("snapshots/version=000002-*/region=*"))
    outputs_df = snapshot_csv.list_committed_outputs(spark, f"{tmp_path}/snapshots")
    assert_same_rows(outputs_df.drop("version"), [("lanus", "20250901_080000", False)])
    assert run(extraction.extract_listings, [make_page_row(0, "C")]) == "C"


def test_resume_reprocesses_partially_written_run(run, tmp_path):
    pages = [make_page_row(1, "AB")]
    with stop_after(snapshot_csv, "replace_runs"), pytest.raises(Stopped):
        run(extraction.resume_extraction, pages)
    (csv_path,) = (tmp_path / "snapshots").rglob("*.csv")
    csv_path.write_text(csv_path.read_text()[:-40])
    assert run(extraction.resume_extraction, pages) == "AB"


def test_resume_reprocesses_completed_runs_when_settings_change(run):
    pages = [make_page_row(1, "A"), make_page_row(2, "B", page_no=2)]
    assert run(extraction.resume_extraction, pages) == "AB"
    assert run(extraction.resume_extraction, pages, max_pages=1) == "A"
