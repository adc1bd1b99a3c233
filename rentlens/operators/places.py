"""Standardize place names and assign states and comunas using first-match rules."""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.geography import PLACE_COLUMNS, AMBIGUOUS_NEIGHBORHOOD
from rentlens.functions.literals import typed_literal
from rentlens.functions.text import normalize_name_literal, normalize_name
from rentlens.settings import (
    CAPITAL,
    SUBURBS,
    AddressRule,
    ComunaRule,
    PlaceRule,
    RuleBook,
)


class CompiledPlaceRules:
    """The place rules for one column, compiled to expressions over rows from `with_place_keys`.

    Nearly all rules match only on an exact city name; these compile to a single map lookup. Rules
    are identified by their index in `rules`, and the lowest matching index takes precedence.
    """

    def __init__(self, rules: Sequence[PlaceRule], column: str):
        self.column = column
        self.rules = sorted(rule for rule in rules if rule.sets_column == column)
        self._by_city = defaultdict(list)
        self._conditions = {}
        for index, rule in enumerate(self.rules):
            pattern = normalize_name_literal(rule.city_pattern)
            if "%" not in pattern and rule.neighborhood_is is None:
                self._by_city[pattern].append(index)
                continue
            condition = F.like("city_key", F.lit(re.sub(r"[\\_]", r"\\\g<0>", pattern)))
            if rule.neighborhood_is is not None:
                condition &= F.equal_null(
                    "neighborhood_key",
                    F.lit(normalize_name_literal(rule.neighborhood_is)),
                )
            self._conditions[index] = F.when(condition, index)

    def matches(self) -> Column:
        """Return the indices of all matching rules."""
        exact_matches = F.try_element_at(
            typed_literal(self._by_city, "map<string, array<int>>"), "city_key"
        )
        conditional_matches = F.array_compact(F.array(*self._conditions.values()))
        return F.concat(F.ifnull(exact_matches, F.array()), conditional_matches)

    def winner(self) -> Column:
        """Return the index of the first matching rule, or null if none matches."""
        first_index_by_city = {
            city: indices[0] for city, indices in self._by_city.items()
        }
        exact_match = F.try_element_at(
            typed_literal(first_index_by_city, "map<string, int>"), "city_key"
        )
        return (
            F.least(exact_match, *self._conditions.values())
            if self._conditions
            else exact_match
        )

    def outcome(self, rule_index: Column) -> Column:
        """Apply the rule at `rule_index` to the column; a null index leaves the value unchanged."""
        kind = F.get(
            typed_literal([rule.rule_kind for rule in self.rules], "array<string>"),
            rule_index,
        )
        text = F.get(
            typed_literal([rule.rule_text for rule in self.rules], "array<string>"),
            rule_index,
        )
        value = F.when(kind == "set", text).when(kind == "old_city", F.col("city"))
        for index, rule in enumerate(self.rules):
            if rule.rule_kind == "remove" and rule.rule_text:
                pattern = "(?iu)" + re.escape(rule.rule_text)
                value = value.when(
                    rule_index == index, F.regexp_replace(self.column, pattern, "")
                )
        return value.otherwise(F.col(self.column))


def with_place_keys(listings: DataFrame) -> DataFrame:
    """Add `city_key` and `neighborhood_key`, the normalized names used for rule matching."""
    return listings.withColumns(
        {f"{column}_key": normalize_name(column) for column in PLACE_COLUMNS}
    )


def standardize_places(listings: DataFrame, rules: Sequence[PlaceRule]) -> DataFrame:
    """Map sub-areas to their locality, and localities to their county or the capital.

    City and neighborhood are both derived from the input values in one pass; rules do not chain.
    """
    rule_sets = {
        f"{column}_rule": CompiledPlaceRules(rules, column) for column in PLACE_COLUMNS
    }
    return (
        with_place_keys(listings)
        .withColumns({name: compiled.winner() for name, compiled in rule_sets.items()})
        .withColumns(
            {
                compiled.column: compiled.outcome(F.col(name))
                for name, compiled in rule_sets.items()
            }
        )
        .drop("city_key", "neighborhood_key", *rule_sets)
    )


def _in_capital() -> Column:
    return normalize_name("city") == normalize_name_literal(CAPITAL)


def assign_state(listings: DataFrame) -> DataFrame:
    """Add `state`: `CAPITAL` for the capital, `SUBURBS` for any other or missing city."""
    return listings.withColumn(
        "state", F.when(_in_capital(), CAPITAL).otherwise(SUBURBS)
    )


def assign_comuna(listings: DataFrame, rules: Sequence[ComunaRule]) -> DataFrame:
    """Add `comuna` for the capital neighborhoods listed in `rules`."""
    comunas = {
        normalize_name_literal(rule.neighborhood): rule.comuna
        for rule in sorted(rules, reverse=True)
    }
    comuna = F.try_element_at(
        typed_literal(comunas, "map<string, string>"), normalize_name("neighborhood")
    )
    return listings.withColumn("comuna", F.when(_in_capital(), comuna))


def patch_by_address(listings: DataFrame, rules: Sequence[AddressRule]) -> DataFrame:
    """Replace the capital's ambiguous `Centro` with the actual neighborhood for known addresses."""
    address = F.lower("address")
    original = F.col("neighborhood")
    overrides = [
        F.when(address.contains(rule.address_text.lower()), rule.neighborhood)
        for rule in sorted(rules)
    ]
    is_ambiguous = _in_capital() & (
        normalize_name("neighborhood") == AMBIGUOUS_NEIGHBORHOOD
    )
    patched = F.when(is_ambiguous, F.coalesce(*overrides, original)).otherwise(original)
    return listings.withColumn("neighborhood", patched)


def classify_places(listings: DataFrame, rules: RuleBook) -> DataFrame:
    """Add state and comuna, then apply address overrides. Overrides do not update the comuna."""
    return patch_by_address(
        assign_comuna(assign_state(listings), rules.comunas), rules.addresses
    )
