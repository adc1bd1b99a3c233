"""Inference of the CSS class tokens for a card's fields after the site renames them.

Listings stay active for weeks, so many are scraped under both layouts. When a card lacks a field's
configured token, each of its tokens is evaluated as a candidate. The correct token yields the value
extracted for the same listing from other cards.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from rentlens import schemas
from rentlens.functions import markup
from rentlens.operators.cards import card_rows, parse_cards
from rentlens.operators.joins import materialized_lookup_join, lookup_join
from rentlens.schemas import TEXT
from rentlens.settings import CardLayout
from rentlens.sources.scratch import materialize

_CANDIDATE_KEYS = ("field_name", "class_token")


def extract_with_candidate_tokens(
    pages: DataFrame, layout: CardLayout = CardLayout()
) -> DataFrame:
    """Extract cards that have an anchor, adding `readings`: each token's value per missing field.

    A field is missing when the card has none of the layout's tokens for it. Empty values are omitted.
    """

    class CandidateTokenParser(markup.CardParser):
        def fields(self, page: markup.Page, card: int) -> dict:
            missing_fields = [
                field
                for field, selectors in self.marks.items()
                if not page.first(selectors, card)
            ]
            reversed_indices = (
                range(page.ends[card] - 1, card, -1) if missing_fields else ()
            )
            selector_indices = {
                s: i
                for i in reversed_indices
                if i in page.facts
                for s in page.facts[i][2]
            }
            token_indices = {
                s[1:]: i for s, i in selector_indices.items() if s.startswith(".")
            }
            # Extract each element's text once, and reuse it for fields with the same rule.
            candidates, cache_by_rule = {}, {}
            for field in missing_fields:
                if (rule := page.RULES.get(field)) not in cache_by_rule:
                    texts = {
                        i: page.value(field, i) for i in set(token_indices.values())
                    }
                    cache_by_rule[rule] = {
                        token: texts[i]
                        for token, i in token_indices.items()
                        if texts[i]
                    }
                candidates[field] = cache_by_rule[rule]
            return {**super().fields(page, card), "readings": candidates}

    schema = schemas.struct(*schemas.CARD, readings=MapType(TEXT, MapType(TEXT, TEXT)))
    return card_rows(parse_cards(pages, layout, CandidateTokenParser, schema)).filter(
        "has_anchor"
    )


def evaluate_candidate_tokens(
    cards: DataFrame, layout: CardLayout = CardLayout()
) -> DataFrame:
    """Score each (`field_name`, `class_token`) candidate and flag the best as `adopted`.

    `cards` is the materialized output of `extract_with_candidate_tokens`. `cards_read` counts cards
    where the token yields a value, `cards_tested` those with a reference value from a card with the
    same id, and `cards_confirmed` those that match one. Each field adopts its most confirmed token
    among those with a match rate above 50%, breaking ties by token name.

    Identical values are pre-aggregated before the join, so a listing on every page adds few rows.
    """
    map_args = ", ".join(f"'{field}', {field}" for field in layout.field_tokens())
    field_values = cards.selectExpr(
        "id", f"explode(map({map_args})) AS (field_name, reading)"
    )
    reference_values = materialize(
        field_values.filter("id IS NOT NULL AND reading <> ''").distinct()
    )
    candidate_counts = (
        cards.selectExpr("id", "explode(readings) AS (field_name, by_token)")
        .selectExpr("id", "field_name", "explode(by_token) AS (class_token, reading)")
        .groupBy("id", *_CANDIDATE_KEYS, "reading")
        .count()
    )
    reference_keys = reference_values.selectExpr(
        "id", "field_name", "true AS tested"
    ).distinct()
    scores = materialize(
        candidate_counts.transform(lookup_join, reference_keys, ["id", "field_name"])
        .transform(
            lookup_join,
            reference_values.withColumn("confirmed", F.lit(True)),
            reference_values.columns,
        )
        .groupBy(*_CANDIDATE_KEYS)
        .agg(
            F.expr("sum(count) AS cards_read"),
            F.expr("sum(if(tested, count, 0)) AS cards_tested"),
            F.expr("sum(if(confirmed, count, 0)) AS cards_confirmed"),
        )
    )
    best_token_expr = F.expr(
        "min(struct(-cards_confirmed, class_token)).class_token AS best"
    )
    best_tokens = (
        scores.filter("2 * cards_confirmed > cards_tested")
        .groupBy("field_name")
        .agg(best_token_expr)
    )
    scores_with_best = materialized_lookup_join(scores, best_tokens, ["field_name"])
    return scores_with_best.selectExpr(
        *scores.columns, "class_token <=> best AS adopted"
    )


def fill_missing_fields(
    cards: DataFrame, adopted_tokens: Iterable[tuple[str, str]]
) -> DataFrame:
    """Fill missing fields in `extract_with_candidate_tokens` output using the adopted tokens."""
    filled_cols = {
        name: F.coalesce(name, F.col("readings")[name][token])
        for name, token in adopted_tokens
    }
    return cards.withColumns(filled_cols).drop("readings")
