"""Detection of reposted listings that exact deduplication misses."""

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.geography import street_block
from rentlens.functions.literals import typed_literal
from rentlens.functions.text import digest, normalize_name, distinct_words
from rentlens.operators.cleaning import duplicate_key
from rentlens.operators.graph import connected_clusters
from rentlens.operators.joins import materialized_lookup_join, lookup_join, salted_join
from rentlens.sources.scratch import materialize

_SIGNATURE_WORDS = 4
_MAX_UNSHARED_WORDS = 4


def repost_clusters(listings: DataFrame) -> DataFrame:
    """Group ids into connected components of duplicates, each labeled with its lowest id.

    An edited listing has rows under several titles, which creates transitive matches. Rows without
    a title or a house number produce no edges, since they would connect unrelated flats.
    """
    listings_with_id = listings.filter("id IS NOT NULL")
    matchable = listings_with_id.filter("title IS NOT NULL AND address RLIKE '[0-9]'")
    fingerprints = matchable.select(
        digest(*duplicate_key()).alias("post"), F.col("id").alias("a")
    )
    id_ranges = fingerprints.groupBy("post").agg(
        F.min("a").alias("b"), F.max("a").alias("highest")
    )
    edges = lookup_join(
        fingerprints, id_ranges.filter("b < highest"), ["post"], "inner"
    )
    return connected_clusters(listings_with_id, edges)


def _signatures(threshold: Fraction) -> Column:
    """Hash `words` (rarest first) into signatures so that similar, unequal sets always share one.

    This is prefix filtering: a set has at most `max_unshared` words that a similar set lacks, so
    their k rarest shared words are among its first `max_unshared + k`. Each k-combination of that
    prefix is a signature. Four rare words keep buckets selective even on a dense street block.
    Very long titles would have too many combinations, so they use single-word signatures instead.
    """
    max_distance = 1 - threshold
    k = min(_SIGNATURE_WORDS, math.ceil(threshold / max_distance))
    index_combinations = [
        list(combinations(range(n + k), k)) for n in range(_MAX_UNSHARED_WORDS + 1)
    ]
    words = F.col("words")
    word_count = F.size("words")
    max_unshared = F.expr(
        f"int(size(words) * {max_distance.numerator}L DIV {max_distance.denominator})"
    )
    combination_hashes = F.transform(
        F.get(
            typed_literal(index_combinations, "array<array<array<int>>>"), max_unshared
        ),
        lambda indices: F.xxhash64("block", *(words[indices[i]] for i in range(k))),
    )
    word_hashes = F.transform(
        F.slice(words, 1, max_unshared + 1), lambda word: F.xxhash64("block", word)
    )
    may_match_long_title = word_count >= math.ceil(
        threshold * (_MAX_UNSHARED_WORDS + 1) / max_distance
    )
    hash_arrays = F.array(
        F.when(word_count >= k, combination_hashes),
        F.when(may_match_long_title, word_hashes),
    )
    return F.flatten(F.array_compact(hash_arrays))


def _similar_title_pairs(titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of distinct titles on the same block with Jaccard similarity >= `threshold`."""
    title_words = titles.select("wording", "block", F.explode("words").alias("word"))
    sorted_words = materialize(
        materialized_lookup_join(
            title_words,
            title_words.groupBy("word").agg(F.count("*").alias("uses")),
            ["word"],
        )
        .groupBy("wording", "block")
        .agg(F.expr("sort_array(collect_list(struct(uses, word))).word AS words"))
    )
    signatures = sorted_words.select(
        F.explode(_signatures(threshold)).alias("signature"),
        F.struct(*sorted_words.columns).alias("a"),
    )
    union_size = "(size(a.words) + size(b.words) - shared)"
    return (
        salted_join(signatures, signatures.withColumnRenamed("a", "b"), ["signature"])
        .filter("a.wording < b.wording AND a.block = b.block")
        .withColumn("shared", F.expr("bigint(size(array_intersect(a.words, b.words)))"))
        .filter(
            f"shared * {threshold.denominator} >= {union_size} * {threshold.numerator}"
        )
        .selectExpr(
            "a.wording", "b.wording AS other", f"shared / {union_size} AS similarity"
        )
        .distinct()
    )


def near_duplicate_pairs(
    listings: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all listing pairs with the same city, street block and bedrooms, and similar titles.

    Titles are compared as word sets by Jaccard similarity. The result is exact. Identical word sets
    are deduplicated first, and only those that share a signature are compared.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    location_keys = {"city": normalize_name("city"), "street": street_block("address")}
    tokenized = materialize(
        listings.filter("id IS NOT NULL AND city IS NOT NULL AND title IS NOT NULL")
        .withColumns({**location_keys, "words": F.sort_array(distinct_words("title"))})
        .filter("street IS NOT NULL")
        .select(
            "id",
            F.struct(*location_keys, "bedrooms").alias("block"),
            digest(*location_keys, "bedrooms", "words").alias("wording"),
            F.expr("transform(words, word -> xxhash64(word)) AS words"),
        )
        .distinct()
    ).filter("size(words) > 0")
    titles = tokenized.groupBy("wording", "block", "words").agg(
        F.count("*").alias("ids")
    )
    exact_matches = titles.filter("ids > 1").selectExpr(
        "wording", "wording AS other", "1D AS similarity"
    )
    matches = _similar_title_pairs(titles, threshold).union(exact_matches)
    matches_with_id = salted_join(
        tokenized.select("wording", "id"), matches, ["wording"]
    )
    return (
        salted_join(
            tokenized.selectExpr("wording AS other", "id AS other_id"),
            matches_with_id,
            ["other"],
        )
        .filter("id <> other_id")
        .selectExpr(
            "least(id, other_id) AS id_a",
            "greatest(id, other_id) AS id_b",
            "similarity",
        )
        .groupBy("id_a", "id_b")
        .agg(F.max("similarity").alias("similarity"))
    )
