"""Maintenance reports for place rules: unmapped places, unused rules and suggested mappings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.geography import (
    PLACE_COLUMNS,
    AMBIGUOUS_NEIGHBORHOOD,
    place_keys,
    street_block,
)
from rentlens.functions.literals import typed_literal
from rentlens.functions.text import normalize_name_literal, normalize_name
from rentlens.operators.cleaning import normalize_text
from rentlens.operators.graph import find_roots
from rentlens.operators.joins import lookup_join
from rentlens.operators.places import (
    CompiledPlaceRules,
    classify_places,
    standardize_places,
    with_place_keys,
)
from rentlens.settings import CAPITAL, PlaceRule, RuleBook
from rentlens.sources.small import create_small_dataframe


def unmapped_places(listings: DataFrame, rules: RuleBook) -> DataFrame:
    """Count listings per unmapped place: `no_comuna` in the capital, `unknown_city` elsewhere."""
    known_cities = {
        normalize_name_literal(rule.rule_text)
        for rule in rules.places
        if (rule.sets_column, rule.rule_kind) == ("city", "set")
        and rule.rule_text is not None
    }
    problem = (
        F.when(F.col("state") == CAPITAL, F.when(F.isnull("comuna"), "no_comuna"))
        .when(normalize_name("city").isin(sorted(known_cities)), None)
        .otherwise("unknown_city")
    )
    return (
        classify_places(
            standardize_places(normalize_text(listings), rules.places), rules
        )
        .withColumns({"problem": problem, **place_keys()})
        .groupBy("problem", *PLACE_COLUMNS)
        .agg(F.count("problem").alias("listings"))
        .filter("listings > 0")
    )


def _place_counts(listings: DataFrame) -> DataFrame:
    return (
        normalize_text(listings)
        .groupBy(*PLACE_COLUMNS)
        .agg(F.count("*").alias("listings"))
    )


def place_rule_hits(listings: DataFrame, rules: Sequence[PlaceRule]) -> DataFrame:
    """Count the rows each rule matches, matches first and changes; zeros indicate unused rules."""

    def build_rule_hits(column: str) -> Column:
        compiled = CompiledPlaceRules(rules, column)
        rule_numbers = typed_literal(
            [r.rule_no for r in compiled.rules], "array<bigint>"
        )
        first_match = compiled.winner()
        is_changed = ~compiled.outcome(first_match).eqNullSafe(F.col(column))
        return F.transform(
            compiled.matches(),
            lambda index: F.struct(
                rule_numbers[index].alias("rule_no"),
                (index == first_match).alias("decided"),
                is_changed.alias("changed"),
            ),
        )

    places = with_place_keys(_place_counts(listings))
    hits = places.select(
        "listings", F.inline(F.concat(*map(build_rule_hits, PLACE_COLUMNS)))
    )
    all_rules = create_small_dataframe(
        listings.sparkSession,
        [(r.rule_no, 0) for r in rules],
        "rule_no bigint, listings bigint",
    )
    return (
        hits.unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule_no")
        .agg(
            F.expr("sum(listings) AS rows_matched"),
            F.expr("sum(if(decided, listings, 0)) AS rows_decided"),
            F.expr("sum(if(decided AND changed, listings, 0)) AS rows_changed"),
        )
    )


def neighborhood_by_block(listings: DataFrame) -> DataFrame:
    """Suggest a neighborhood for capital listings where it is missing or ambiguous.

    The suggestion is the most frequent neighborhood on the listing's street block.
    """
    capital_listings = listings.filter(F.col("state") == CAPITAL).select(
        "id",
        "address",
        street_block("address").alias("block"),
        normalize_name("neighborhood").alias("name"),
    )
    is_ambiguous = F.expr(f"coalesce(name, '') IN ('', '{AMBIGUOUS_NEIGHBORHOOD}')")
    block_modes = (
        capital_listings.filter(~is_ambiguous & F.isnotnull("block"))
        .groupBy("block", "name")
        .agg(F.count("*").alias("votes"))
        .groupBy("block")
        .agg(
            F.expr("min_by(name, struct(-votes, name)) AS suggested"),
            F.expr("max(votes) AS votes"),
            F.expr("sum(votes) AS block_votes"),
        )
    )
    suggestions = lookup_join(
        capital_listings.filter(is_ambiguous), block_modes, ["block"]
    )
    return suggestions.drop("block", "name").fillna(0, ["votes", "block_votes"])


def resolve_place_tree(listings: DataFrame) -> DataFrame:
    """Build the place hierarchy: each place's most frequent parent, its root and its depth.

    Places whose parent chain contains a cycle have no root.
    """
    edges_expr = """inline(array(
        struct(smaller AS place, if(larger NOT IN ('', smaller), larger, NULL) AS parent),
        struct(larger AS place, string(NULL) AS parent)
    ))"""
    parents = (
        _place_counts(listings)
        .selectExpr(
            "lower(city) AS larger", "lower(neighborhood) AS smaller", "listings"
        )
        .selectExpr(edges_expr, "listings")
        .filter("place <> ''")
        .groupBy("place", "parent")
        .agg(F.sum("listings").alias("votes"))
        .groupBy(F.col("place").alias("node"))
        .agg(F.expr("min_by(parent, struct(parent IS NULL, -votes, parent)) AS parent"))
    )
    return find_roots(parents).toDF("place", "parent_place", "root_place", "depth")
