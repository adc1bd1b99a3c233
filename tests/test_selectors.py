"""Tests for relearning CSS class tokens, using synthetic pages with renamed classes."""

from collections import defaultdict
from datetime import datetime

import pytest

from rentlens import schemas
from rentlens.cli import main
from rentlens.operators.cards import explode_cards
from rentlens.operators.selectors import extract_with_candidate_tokens
from rentlens.plans import extraction
from rentlens.plans.selectors import learned_layout, selector_table
from rentlens.settings import CardLayout
from rentlens.sources.tables import load, table_path
from tests import brute_force, markup
from tests.support import assert_same_rows, write_tables


@pytest.mark.query("relearn_selectors")
def test_token_scores_match_brute_force(result, data_dir):
    fetched_cards = [
        card for card in brute_force.cards(data_dir) if (card["status"] or 400) < 400
    ]
    cards = [card for card in fetched_cards if card["has_anchor"]]
    known_values = defaultdict(set)
    for card in cards:
        for field in CardLayout().field_tokens():
            if card["id"] is not None and card[field]:
                known_values[card["id"], field].add(card[field])
    trials = defaultdict(list)
    for card in cards:
        for (field, token), text in card["readings"].items():
            if text:
                values = known_values[card["id"], field]
                trials[field, token].append((1, bool(values), text in values))
    scores = {
        key: [*map(sum, zip(*outcomes, strict=True))]
        for key, outcomes in trials.items()
    }
    candidates = [
        (-matched, *key)
        for key, (_, tested, matched) in scores.items()
        if matched > tested / 2
    ]
    best_tokens = {field: token for _, field, token in sorted(candidates, reverse=True)}
    assert_same_rows(
        result,
        [(*key, *counts, key in best_tokens.items()) for key, counts in scores.items()],
    )


@pytest.fixture(scope="module")
def relearned(spark, tmp_path_factory) -> str:
    """Return a data directory with two page layouts and `learn-selectors` output in `learned`."""
    old_cards = [
        {
            "id": ad_id,
            "title": f"flat {ad_id}",
            "area_text": f"{ad_id}0",
            "currency": "$",
        }
        for ad_id in "12"
    ]
    new_cards = [
        old_cards[0],
        {**old_cards[1], "currency": "USD"},
        {"id": "3", "title": "new", "area_text": "30"},
    ]
    renamed_html = (
        markup.render_page(new_cards)
        .replace(CardLayout.title, "name heading")
        .replace(CardLayout.area_icon, "size")
        .replace(CardLayout.currency, "sign")
    )
    mixed_html = markup.render_page([{"id": "4", "title": ""}]).replace(
        "</a>", '<p class="heading">x</a>'
    )
    pages = [
        {
            "page_id": n,
            "url": markup.build_url("avellaneda", n),
            "html": html,
            "status": 200,
        }
        | {"run_ts": datetime(2025, 9, 1)}
        for n, html in enumerate(
            [markup.render_page(old_cards), renamed_html, mixed_html], 1
        )
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("layouts"), search_pages=pages)
    main(
        ["learn-selectors", table_path(data_dir, "search_pages"), f"{data_dir}/learned"]
    )
    return data_dir


def test_token_selection_breaks_ties_alphabetically_and_requires_strict_majority(
    spark, relearned
):
    layout = learned_layout(spark, f"{relearned}/learned")
    assert layout.fallbacks == (("area_text", "heading"), ("title", "heading"))
    tokens_df = selector_table(spark, f"{relearned}/learned", "tokens")
    currency_token_df = tokens_df.filter(
        "field_name = 'currency' AND class_token = 'sign'"
    )
    assert_same_rows(currency_token_df, [("currency", "sign", 2, 2, 1, False)])


def test_backfilled_fields_match_extraction_with_learned_layout(spark, relearned):
    cards_df = selector_table(spark, f"{relearned}/learned", "cards")
    assert_same_rows(
        cards_df.filter("id > '2'").select("id", "title", "area_text"),
        [("3", "new", "30"), ("4", "", None)],
    )
    pages_df = load(spark, relearned, "search_pages").select("html")
    reextracted_df = explode_cards(
        pages_df, learned_layout(spark, f"{relearned}/learned")
    )
    assert_same_rows(cards_df.select(schemas.CARD.names), reextracted_df)


def test_extract_command_uses_learned_tokens(spark, relearned, tmp_path):
    pages_path = table_path(relearned, "search_pages")
    main(["extract", pages_path, str(tmp_path), "--selectors", f"{relearned}/learned"])
    snapshots_df = extraction.snapshots(spark, str(tmp_path)).filter("id = '3'")
    assert_same_rows(snapshots_df.select("titulo", "superficie"), [("new", 30.0)])


def test_missing_fields_use_field_specific_extraction_rules(spark):
    html = markup.render_page([{"id": "1"}]).replace(
        "</a>", '<b class="new"> x </b><span> 2 </span></a>'
    )
    readings = (
        extract_with_candidate_tokens(spark.createDataFrame([(html,)], "html string"))
        .first()
        .readings
    )
    expected_overrides = {
        "location_text": " x ",
        "area_text": "2",
        "bedrooms_text": "2",
    }
    fields = CardLayout().field_tokens()
    assert readings == {
        field: {"new": expected_overrides.get(field, "x")} for field in fields
    }
