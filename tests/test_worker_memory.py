"""Tests that worker memory usage stays proportional to the size of the page being parsed.

All pages are synthetic.
"""

import gc
import pickle
import tracemalloc
from datetime import datetime

from rentlens.functions.markup import CardParser
from rentlens.operators.cards import parse_cards
from rentlens.queries import extraction
from tests import markup
from tests.support import assert_same_rows, write_tables

RUN_TS = datetime(2025, 9, 1, 8)


def write_single_run(data_dir, bodies: list[str | None]) -> str:
    """Write a data directory with one crawl run, so a single task processes all its pages."""
    pages = [
        {
            "page_id": page_id,
            "url": markup.build_url("lanus", 1 + page_id),
            "html": html,
            "status": 200,
        }
        | {"run_ts": RUN_TS, "stored_at": RUN_TS}
        for page_id, html in enumerate(bodies)
    ]
    regions = [{"region": "lanus", "slug": "lanus", "dedup": True}]
    return write_tables(data_dir, search_pages=pages, crawl_regions=regions)


def test_extracted_text_is_shared_across_tokens_and_fields(
    spark, tmp_path, monkeypatch
):
    original_read = CardParser.read

    def read_with_size_check(self, html: str) -> list[dict]:
        if (
            pickled_bytes := len(pickle.dumps(cards := original_read(self, html)))
        ) > 2 * len(html):
            raise RuntimeError(
                f"{pickled_bytes} bytes are held for a page of {len(html)}"
            )
        return cards

    monkeypatch.setattr(CardParser, "read", read_with_size_check)
    class_tokens = [f"style-{index}" for index in range(20)]
    description_html = (
        f'<p class="{" ".join(class_tokens)}">{"bright flat " * 1_000}</p></a>'
    )
    data_dir = write_single_run(
        tmp_path, [markup.render_page([{"id": "1"}]).replace("</a>", description_html)]
    )
    tokens_df = extraction.relearn_selectors(spark, data_dir)
    fields = (
        "address",
        "title",
        "location_text",
        "price_text",
        "currency",
        "expenses_text",
    )
    assert_same_rows(
        tokens_df.select("field_name", "class_token", "cards_read"),
        [(field, token, 1) for field in fields for token in class_tokens],
    )


def test_input_buffering_is_bounded_for_large_pages(spark, tmp_path, monkeypatch):
    original_read = CardParser.read
    n_pages = 160
    page_bytes = 500_000

    def read_with_memory_check(self, html: str) -> list[dict]:
        (card,) = original_read(self, html)
        if card["id"] == "0":
            tracemalloc.start()
        elif card["id"] == str(n_pages - 1):
            _, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak_bytes > 40 * page_bytes:
                raise RuntimeError(
                    f"{peak_bytes} bytes are held for pages of {page_bytes}"
                )
        return [card]

    monkeypatch.setattr(CardParser, "read", read_with_memory_check)
    script = f"<script>{'x' * page_bytes}</script>"
    data_dir = write_single_run(
        tmp_path,
        [script + markup.render_page([{"id": str(n)}]) for n in range(n_pages)],
    )
    cards_df = extraction.extract_cards(spark, data_dir)
    assert_same_rows(
        cards_df.select("page_id", "id"), [(n, str(n)) for n in range(n_pages)]
    )


def test_html_of_any_length_is_parsed_without_truncation(spark):
    prefix = '<div class="listing__item"><p class="card__title">'
    sizes = [
        2**power + offset - len(prefix)
        for power in range(10, 19)
        for offset in range(-1, 5)
    ]
    titles = ["x" * (size % 4) + "\N{HOUSE BUILDING}" * (size // 4) for size in sizes]
    bodies = [None, "", *(prefix + title for title in titles), None]
    pages_df = spark.createDataFrame(
        list(enumerate(bodies)), "page_id long, html string"
    )
    parsed_df = parse_cards(pages_df.coalesce(1)).select("page_id", "cards.title")
    expected = [None, [], *([title] for title in titles), None]
    assert sorted(map(tuple, parsed_df.collect())) == list(enumerate(expected))


def test_parsed_pages_do_not_accumulate_in_memory(spark, tmp_path, monkeypatch):
    original_read = CardParser.read
    memory_samples = []
    n_pages = 50

    def read_with_memory_check(self, html: str) -> list[dict]:
        if not memory_samples:
            tracemalloc.start()
        # Force garbage collection so tuples on Python's free lists do not count as memory in use.
        gc.collect()
        memory_samples.append(tracemalloc.get_traced_memory()[0])
        if len(memory_samples) == n_pages:
            tracemalloc.stop()
            if memory_samples[-1] > 2 * memory_samples[5]:
                raise RuntimeError(
                    f"what is held grew from {memory_samples[5]} to {memory_samples[-1]} bytes"
                )
        return original_read(self, html)

    monkeypatch.setattr(CardParser, "read", read_with_memory_check)
    ids_by_page = [
        [f"{page_id}-{position}" for position in range(100)]
        for page_id in range(n_pages)
    ]
    data_dir = write_single_run(
        tmp_path,
        [markup.render_page({"id": ad_id} for ad_id in ids) for ids in ids_by_page],
    )
    listings_df = extraction.extract_listings(spark, data_dir)
    assert_same_rows(
        listings_df.select("id"), [(ad_id,) for ids in ids_by_page for ad_id in ids]
    )
