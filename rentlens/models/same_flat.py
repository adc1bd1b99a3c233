"""Match ads for the same flat despite small differences in wording, area and price.

This is probabilistic record linkage (Fellegi and Sunter, 1969). Each pair of ads is reduced to a
comparison pattern. The u-probabilities (chance agreement) are estimated from random pairs of ads
with similar area and rent on different street blocks. The m-probabilities (agreement among true
matches) are learned by expectation maximisation on the pattern counts of the candidate pairs.

Candidate pairs share a bucket. The initial blocking key is the street block, and oversized buckets
are recursively split on further features (Bawa, Condie and Ganesan, "LSH forest", 2005). Several
trees split on different features, so a pair separated in one tree can still collide in another. All
ads in a leaf bucket are compared, and matches are clustered transitively. Each bucket's ads are
collected into one row and paired locally, so only the patterns of close pairs are shuffled or
stored.
"""

import math
import random
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.geography import plain_address, street_block
from rentlens.functions.literals import typed_literal
from rentlens.functions.measures import dollar_value
from rentlens.functions.text import digest, first_match, plain_text, distinct_words
from rentlens.operators.cleaning import null_small_area, relabel_currency
from rentlens.operators.graph import connected_clusters
from rentlens.operators.joins import materialized_lookup_join, lookup_join, salted_join
from rentlens.settings import CleaningSettings
from rentlens.sources.scratch import materialize
from rentlens.sources.small import collect_at_most, create_small_dataframe
from rentlens.sources.tables import Table

# Tolerated log differences between two ads for the same flat.
_TOLERANCES = {"area": 0.06, "rent": 0.15, "expenses": 0.1}
# The features each tree splits on at each depth. A repeated feature is split more finely.
_SIZE = ("area", "rent")
_WORD = ("word",)
_COSTS = ("rent", "expenses")
_EVERYTHING = ("door", "floor", "rooms", *[*_SIZE, "expenses", "word"] * 2)
_TREES = (
    *[(_SIZE, ("expenses",), _WORD, _WORD, ("area", "word"), _EVERYTHING)] * 4,
    *[(_SIZE, ("expenses",), ("area", "expenses"), _WORD, _WORD, _EVERYTHING)] * 2,
    *[(_SIZE, _WORD, _WORD, _SIZE, _WORD, _EVERYTHING)] * 2,
    *[(_COSTS, _WORD, _WORD, _COSTS, _WORD, _EVERYTHING)] * 2,
)
_DEPTHS = len(_TREES[0]) + 1
_TITLE_DISTANCE = """1 - try_divide(
    size(array_intersect(a.words, b.words)), size(array_union(a.words, b.words))
)"""
# For each comparison, a distance and the thresholds between its levels. Level 0 is agreement.
_COMPARISONS = {
    "title": (_TITLE_DISTANCE, (0.25, 0.5, 0.7)),
    "door": ("int(a.door <> b.door)", (0,)),
    "floor": ("int(a.floor <> b.floor)", (0,)),
    "layout": ("int(coalesce(a.rooms <> b.rooms, a.bedrooms <> b.bedrooms))", (0,)),
    "area": ("abs(a.area - b.area)", (0.01, 0.03)),
    "rent": ("abs(a.rent - b.rent)", (0.01, 0.07)),
    "expenses": ("abs(a.expenses - b.expenses)", (0.01, 0.05, 0.15)),
}
# An address identifies a building at best, so a match also needs two of these to be non-null.
_OF_THE_FLAT = ("title", "layout", "area", "rent", "expenses")
_LEVELS = _UNKNOWN = 4
_POSSIBLE = np.array(
    [np.arange(_LEVELS) <= len(limits) for _, limits in _COMPARISONS.values()]
)


def _build_match_features(listings: DataFrame, settings: CleaningSettings) -> DataFrame:
    """Return each `id` with an `ad` struct of normalized features for matching."""
    ad = F.struct(
        street_block("address").alias("block"),
        # A house number that ends in 00 only identifies the block.
        F.right(first_match("address", r"\A[^0-9]*+[0-9]++(?<!00)"), F.lit(2)).alias(
            "door"
        ),
        first_match("address", r"(?<=piso )[0-9]+|(?<![0-9])[0-9]++(?=[°º])").alias(
            "floor"
        ),
        F.sort_array(distinct_words(plain_text("title"), r"\p{L}{4,}")).alias("words"),
        "rooms",
        "bedrooms",
        F.ln("area_m2").alias("area"),
        F.ln(dollar_value("price", "currency", settings.ars_per_usd)).alias("rent"),
        F.ln("expenses").alias("expenses"),
    )
    return (
        null_small_area(relabel_currency(listings, settings), settings)
        .withColumn("address", plain_address("address"))
        .select("id", ad.alias("ad"))
    )


def _lsh_path_sql(tree: tuple[tuple[str, ...], ...], seed: int) -> list[str]:
    """Return SQL for each depth's locality-sensitive hash of grid cells and MinHash values."""
    rng, use_counts = random.Random(seed), Counter()

    def build_key_sql(feature: str) -> str:
        use_counts[feature] += 1
        if feature == "word":
            return f"array_min(transform(a.words, word -> hash({rng.getrandbits(31)}, word)))"
        if feature in _TOLERANCES:
            width = 9 * _TOLERANCES[feature] / 3 ** use_counts[feature]
            return f"floor(a.{feature} / {width}D + {rng.random()}D)"
        return f"a.{feature}"

    return [
        f"xxhash64({seed}, {', '.join(map(build_key_sql, features))})"
        for features in tree
    ]


def _compute_comparison_patterns(pairs: DataFrame) -> DataFrame:
    """Compute the comparison levels of ads `a` and `b`, dropping pairs far apart in area or rent."""
    exceeds_tolerance = " OR ".join(
        f"abs(a.{v} - b.{v}) > {_TOLERANCES[v]}" for v in _SIZE
    )
    levels = {
        name: " + ".join(f"int({distance} > {limit})" for limit in limits)
        for name, (distance, limits) in _COMPARISONS.items()
    }
    return (
        pairs.filter(f"({exceeds_tolerance}) IS NOT TRUE")
        .selectExpr(
            "* EXCEPT (a, b)",
            "a.id AS a",
            "b.id AS b",
            *(
                f"coalesce({level}, {_UNKNOWN}) AS {name}"
                for name, level in levels.items()
            ),
        )
        .filter(
            " + ".join(f"int({name} < {_UNKNOWN})" for name in _OF_THE_FLAT) + " >= 2"
        )
    )


def _group_by_bucket(members: DataFrame, max_bucket_size: int) -> DataFrame:
    """Collect the `ads` of each non-singleton `bucket` into one row, or one per ad if `crowded`."""
    sizes = members.groupBy("bucket").agg(
        (F.count("*") > max_bucket_size).alias("crowded")
    )
    return materialize(
        members.join(materialize(sizes.filter("crowded")), "bucket", "left")
        .groupBy("bucket", "tree", "crowded", F.expr("if(crowded, a.offer, NULL)"))
        .agg(F.collect_list("a").alias("ads"))
        .filter("crowded OR size(ads) > 1")
        .select("bucket", "tree", "crowded", "ads")
    )


def _split_buckets(members: DataFrame, depth: int) -> DataFrame:
    """Assign members of buckets at `depth` to child buckets, fanning out to every tree at depth 0."""
    if depth == 0:
        members = members.withColumn(
            "tree", F.expr(f"explode(sequence(0, {len(_TREES) - 1}))")
        )
    cases = " ".join(
        f"WHEN {n} THEN {_lsh_path_sql(tree, n)[depth]}"
        for n, tree in enumerate(_TREES)
    )
    return members.withColumn(
        "bucket", F.expr(f"xxhash64(bucket, CASE tree {cases} END)")
    )


def _iter_bucket_pairs(offers: DataFrame, max_bucket_size: int) -> Iterator[DataFrame]:
    """For each `depth` reached, yield the pairs of offers `a` and `b` that share a leaf bucket."""
    a = F.struct("offer", "id", "ad.*").dropFields("block").alias("a")
    members = offers.select(
        F.xxhash64("ad.block").alias("bucket"), F.lit(0).alias("tree"), a
    )
    for depth in range(_DEPTHS):
        buckets = _group_by_bucket(
            _split_buckets(members, depth - 1) if depth else members, max_bucket_size
        )
        leaf_members = buckets.filter("crowded IS NULL").selectExpr(
            "ads", "explode(ads) AS a"
        )
        yield leaf_members.selectExpr(f"{depth} AS depth", "a", "explode(ads) AS b")
        members = buckets.filter("crowded").selectExpr("bucket", "tree", "ads[0] AS a")
        if members.isEmpty():
            return
    # These buckets are still oversized at the maximum depth, so compare all their pairs.
    pairs = salted_join(members, members.selectExpr("bucket", "a AS b"), ["bucket"])
    yield pairs.selectExpr(f"{depth} AS depth", "a", "b")


def _compare_candidate_pairs(
    ads: DataFrame, offers: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Compare offers that share a bucket, and each repost with the lowest-id ad of its offer."""
    pairs = reduce(DataFrame.union, _iter_bucket_pairs(offers, max_bucket_size)).filter(
        "a.offer < b.offer"
    )
    offer_patterns = (
        _compute_comparison_patterns(
            pairs.selectExpr("*", "a.offer", "b.offer AS other")
        )
        .groupBy("offer", "other", "a", "b", *_COMPARISONS)
        .agg(F.min("depth").alias("depth"))
        .drop("offer", "other")
    )
    content_hash = digest("ad").alias("content")
    first_ad = F.col("ad").withField("id", F.col("id"))
    reposted = offers.filter("reposted").select(
        content_hash, first_ad.alias("a"), first_ad.alias("b")
    )
    ad_hashes = ads.select(F.col("id").alias("b"), content_hash)
    repost_patterns = lookup_join(
        ad_hashes,
        _compute_comparison_patterns(reposted).drop("b"),
        ["content"],
        "inner",
    ).filter("a < b")
    return offer_patterns.unionByName(
        repost_patterns.distinct().drop("content").withColumn("depth", F.lit(0))
    )


def _compare_random_pairs(offers: DataFrame) -> DataFrame:
    """Compare random pairs of ads with similar area and rent on different street blocks."""
    a = F.col("ad").withField("id", F.col("id"))
    cells = offers.withColumn("a", a).selectExpr(
        "id", "ad", f"{_lsh_path_sql((_SIZE,), 0)[0]} AS cell"
    )
    pair_key = F.pmod(F.xxhash64(digest("ad")), F.ceil(F.col("count") / 2))
    pairs = (
        materialized_lookup_join(cells, cells.groupBy("cell").count(), ["cell"])
        .select("id", "ad", "cell", pair_key.alias("draw"))
        # Repartition first: groups of about two rows gain nothing from map-side aggregation.
        .repartition("cell", "draw")
        .withColumns({"a": a, "lot": digest("ad")})
        .groupBy("cell", "draw")
        .agg(F.min_by("a", "lot").alias("a"), F.max_by("a", "lot").alias("b"))
    )
    return _compute_comparison_patterns(
        pairs.filter("a.block <> b.block").selectExpr("0 AS depth", "a", "b")
    )


def _pattern_counts(patterns: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct pattern's depth, one-hot levels (all zero where unknown) and count."""
    max_rows = _DEPTHS * math.prod(
        len(limits) + 2 for _, limits in _COMPARISONS.values()
    )
    counts = patterns.groupBy("depth", *_COMPARISONS).count()
    table = np.array(sorted(collect_at_most(counts, max_rows, "patterns")), np.int64)
    table = table.reshape(-1, len(_COMPARISONS) + 2)
    return table[:, 0], np.eye(_LEVELS + 1)[table[:, 1:-1], :_LEVELS], table[:, -1]


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / (counts * _POSSIBLE).sum(axis=-1, keepdims=True)


def _learn_weights(
    candidates: DataFrame, random_pairs: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate, per depth, the prior log odds of a match and each comparison level's match weight.

    Deep buckets hold similar non-matches, so each depth learns its own u-probabilities on top of
    the random-pair counts. The m-probabilities always keep 20% of the prior that matches mostly
    agree. Otherwise the model would overfit to the many exact reposts and reject pairs with any
    small difference.
    """
    m_prior = _normalize_counts(np.ones(_POSSIBLE.shape) / 10 ** np.arange(_LEVELS))
    _, levels, counts = _pattern_counts(random_pairs)
    random_counts = np.tensordot(counts, levels, 1) + 1
    depths, levels, counts = _pattern_counts(candidates)
    depth_mask = np.eye(_DEPTHS)[depths].T
    matches = non_matches = np.zeros(len(counts))
    for _ in range(100):
        m_probs = _normalize_counts(np.tensordot(matches, levels, 1) + m_prior)
        u_probs = _normalize_counts(
            np.tensordot(depth_mask * non_matches, levels, 1) + random_counts
        )
        weights = np.log((0.8 * m_probs + 0.2 * m_prior) / u_probs)
        # Cap the prior at even odds: being a candidate alone must not favour a match.
        log_odds = np.minimum(
            np.log((depth_mask @ matches + 1) / (depth_mask @ non_matches + 1)), 0
        )
        evidence = (levels * weights[depths]).sum(axis=(1, 2))
        matches = counts / (1 + np.exp(-log_odds[depths] - evidence))
        non_matches = counts - matches
    return log_odds, weights


def match_flats(
    listings: DataFrame,
    output: str,
    settings: CleaningSettings = CleaningSettings(),
    min_probability: float = 0.9,
    max_bucket_size: int = 16,
) -> DataFrame:
    """Return each ad `id` with its cluster's lowest id (`flat_id`) and size (`flat_ads`).

    Buckets with more than `max_bucket_size` distinct ads are split; raising it slightly improves
    recall at the cost of more comparisons. The match weights are written to the `weights` table.
    """
    spark = listings.sparkSession
    listings_with_id = listings.filter("id IS NOT NULL")
    ads = materialize(_build_match_features(listings_with_id, settings)).filter(
        "ad.block IS NOT NULL"
    )
    # An id may map to several offers, so add a surrogate key. Materializing keeps the key stable.
    offers = materialize(
        ads.groupBy("ad")
        .agg(F.min("id").alias("id"), (F.max("id") > F.min("id")).alias("reposted"))
        .withColumn("offer", F.monotonically_increasing_id())
    )
    candidates = materialize(_compare_candidate_pairs(ads, offers, max_bucket_size))
    log_odds, weights = _learn_weights(candidates, _compare_random_pairs(offers))
    names = list(_COMPARISONS)
    weight_rows = [
        (depth, "prior", None, score) for depth, score in enumerate(log_odds)
    ]
    for depth, i, level in np.argwhere(np.broadcast_to(_POSSIBLE, weights.shape)):
        weight_rows.append((depth, names[i], level, weights[depth, i, level]))
    schema = "depth int, comparison string, level int, weight double"
    Table(spark, f"{output}/weights").replace(
        create_small_dataframe(spark, weight_rows, schema)
    )

    score = F.get(typed_literal(log_odds.tolist(), "array<double>"), "depth")
    for name, depth_weights in zip(
        names, np.pad(weights, ((0, 0), (0, 0), (0, 1))).swapaxes(0, 1)
    ):
        score += F.get(
            F.get(
                typed_literal(depth_weights.tolist(), "array<array<double>>"), "depth"
            ),
            name,
        )
    matched_pairs = candidates.filter(
        score >= math.log(min_probability / (1 - min_probability))
    )
    return connected_clusters(listings_with_id, matched_pairs).toDF(
        "id", "flat_id", "flat_ads"
    )
