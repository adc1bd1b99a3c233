"""Check, using synthetic pages, that worker memory does not grow with a task's page count."""

import sys
from datetime import datetime

import pytest

from rentlens.functions.markup import CardParser
from rentlens.queries import extraction
from tests import markup
from tests.support import assert_same_rows, write_tables

PAGES, MOST_HELD = 1_000, 250
RUN_TS = datetime(2025, 9, 1, 8)


@pytest.fixture(scope="module")
def many_pages(tmp_path_factory) -> str:
    """Create a data directory of single-card pages that are all processed by one task."""
    pages = [
        {
            "page_id": page_id,
            "url": markup.build_url("lanus", 1 + page_id % 50),
            "html": markup.render_page([{"id": str(page_id), "title": "flat"}]),
            "status": 200,
            "run_ts": RUN_TS.replace(day=1 + page_id // 50),
            "stored_at": RUN_TS,
        }
        for page_id in range(PAGES)
    ]
    regions = [{"region": "lanus", "slug": "lanus", "dedup": True}]
    return write_tables(
        tmp_path_factory.mktemp("pages"), search_pages=pages, crawl_regions=regions
    )


@pytest.fixture(autouse=True)
def frugal_reader(monkeypatch):
    """Fail any task that retains cards from more than `MOST_HELD` pages or parses a page twice."""
    original_read = CardParser.read
    ids_by_html = {}
    max_retained = MOST_HELD

    def read_with_tracking(self, html: str) -> list[dict]:
        # Once its card is released, an id has two references: `ids_by_html` and `getrefcount`.
        num_retained = sum(
            refcount > 2 for refcount in map(sys.getrefcount, ids_by_html.values())
        )
        if num_retained > max_retained or html in ids_by_html:
            raise RuntimeError(
                f"{num_retained} pages are held; parsed twice: {html in ids_by_html}"
            )
        (card,) = original_read(self, html)
        ids_by_html[html] = card["id"] = card["id"].encode().decode()
        return [card]

    monkeypatch.setattr(CardParser, "read", read_with_tracking)


def test_resume_extraction_uses_bounded_memory(spark, many_pages):
    runs_df = extraction.resume_extraction(spark, many_pages)
    assert_same_rows(
        runs_df.select("listings_before", "listings_after"), [(50, 50)] * (PAGES // 50)
    )


def test_selector_coverage_uses_bounded_memory(spark, many_pages):
    coverage_df = extraction.selector_coverage(spark, many_pages).filter(
        "field_name = 'title'"
    )
    assert_same_rows(
        coverage_df.select("cards", "cards_found"), [(50, 50)] * (PAGES // 50)
    )


def test_relearn_selectors_uses_bounded_memory(spark, many_pages):
    tokens_df = extraction.relearn_selectors(spark, many_pages).filter(
        "field_name = 'address'"
    )
    assert_same_rows(
        tokens_df.select("class_token", "cards_read"), [("card__title", PAGES)]
    )


def test_extract_cards_uses_bounded_memory(spark, many_pages):
    cards_df = extraction.extract_cards(spark, many_pages)
    assert_same_rows(
        cards_df.select("page_id", "id"), [(n, str(n)) for n in range(PAGES)]
    )


def test_extract_listings_uses_bounded_memory(spark, many_pages):
    listings_df = extraction.extract_listings(spark, many_pages)
    assert_same_rows(listings_df.select("id"), [(str(n),) for n in range(PAGES)])
