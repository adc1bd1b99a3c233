import random
import re
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rentlens.llm import queries, queries_sql
from rentlens.llm.collocations import (
    merge_sorted_counts,
    mine_collocations,
    score_phrases,
)
from rentlens.llm.phrase_counts import count_phrases
from rentlens.sources.small import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, run_sql

TEXTS_SCHEMA = "lang string, text string"
COUNTS_SCHEMA = "group string, phrase string, count bigint"
# One word is a prefix of another, and some contain bytes that sort before the space separator.
TEXT_FRAGMENTS = [
    *"aaaA",
    "ab",
    "a\x01",
    "\x00",
    "Ñ",
    "ñ",
    "new york",
    "x y z",
    "p q r s",
    ",",
]


def generate_text_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(["en", "en", "es"]),
            rng.choice(" \t").join(rng.choices(TEXT_FRAGMENTS, k=40)),
        )
        for _ in range(60)
    ]


def all_phrases(rows: list[tuple], max_words: int = 4) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang or "", tuple(words[start:end])] += 1
    return counts


def brute_force_collocations(
    rows: list[tuple], min_count: int, top: int
) -> list[tuple]:
    counts = all_phrases(rows)
    nested = set()
    scored = []
    candidates = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    for (lang, words), count in candidates.items():
        subphrases = {words[i:j] for i, j in combinations(range(len(words) + 1), 2)} - {
            words
        }
        nested |= {
            (lang, subphrase)
            for subphrase in subphrases
            if 100 * count >= 80 * counts[lang, subphrase]
        }
    for lang, words in candidates.keys() - nested:
        count = counts[lang, words]
        split_points = range(1, len(words))
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
        ]
        min_dice_split = min(
            (2_000_000 * count // (split[1] + split[2]), *split) for split in splits
        )
        scored.append((lang, " ".join(words), count, *min_dice_split, counts[lang, ()]))
    ranked, ranks = [], Counter()
    for row in sorted(scored, key=lambda row: (-row[3], -row[2], row[1].encode())):
        ranks[row[0]] += 1
        ranked.append((*row, ranks[row[0]]))
    return [row for row in ranked if row[-1] <= top]


def test_merge_sorted_counts_adds_prefix_counts_and_max_extension_count():
    counts = {"": 20, "a": 9, "ab": 3, "abc": 2, "ac": 5, "b": 4}
    sorted_rows = [
        {"name": name, "length": len(name), "count": n} for name, n in counts.items()
    ]
    assert {
        row["name"]: (row["parts"], row["extension"])
        for row in merge_sorted_counts(sorted_rows)
    } == {
        "": ([], 9),
        "a": ([20], 5),
        "ab": ([20, 9], 2),
        "abc": ([20, 9, 3], 0),
        "ac": ([20, 9], 0),
        "b": ([20], 0),
    }


@pytest.mark.parametrize("sieve_bytes", [8, 100_000])
def test_counts_are_exact_regardless_of_prefilter_size(spark, sieve_bytes):
    rows = generate_text_rows(1)
    docs_df = create_small_dataframe(spark, rows, TEXTS_SCHEMA).repartition(5)
    counts = all_phrases(rows, max_words=5).items()
    expected = [(lang, " ".join(words), n) for (lang, words), n in counts if n >= 4]
    assert_same_rows(count_phrases(docs_df, F.col("lang"), 5, 4, sieve_bytes), expected)


def test_matches_brute_force_when_frequent_word_spans_range_partitions(
    spark, many_partitions
):
    rows = generate_text_rows(2)
    collocations_df = mine_collocations(
        create_small_dataframe(spark, rows, TEXTS_SCHEMA),
        F.col("lang"),
        300,
        min_count=3,
    )
    assert_same_rows(
        collocations_df, brute_force_collocations(rows, min_count=3, top=300)
    )


def test_scoring_is_exact_for_large_counts_tied_splits_and_nesting_threshold(spark):
    max_long = 2**63 - 1
    counts = {"": max_long, "a": max_long, "b": max_long - 1, "a b": max_long - 2}
    counts |= {"x": 100, "y": 101, "z": 101, "x y": 100, "y z": 101, "x y z": 80}
    scored_df = score_phrases(
        create_small_dataframe(
            spark, [("", *row) for row in counts.items()], COUNTS_SCHEMA
        )
    )
    assert_same_rows(
        scored_df.select("phrase", "score", "cut", "left_count", "right_count"),
        [
            ("a b", 999_999, 1, max_long, max_long - 1),
            ("y z", 1_000_000, 1, 101, 101),
            ("x y z", 796_019, 1, 100, 101),
        ],
    )


def test_handles_edge_case_rows(spark):
    long_text = "once more " * 400_000 + "the end. The End"
    rows = [("en", text) for text in (*EDGE_CASE_TEXTS, None, long_text)] + [
        (None, "no lang")
    ] * 2
    docs_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, TEXTS_SCHEMA),
        "group",
        "phrase",
        "words",
        "rank",
        "hash",
    )
    collocations_df = mine_collocations(docs_df, F.col("lang"), min_count=2)
    assert_same_rows(
        collocations_df, brute_force_collocations(rows, min_count=2, top=2000)
    )
    assert mine_collocations(docs_df.limit(0), F.col("lang")).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = run_sql(queries_sql.PHRASE_COLLOCATIONS, sample_dir, documents=documents)
    assert len(expected) > 100
    assert_same_table(queries.phrase_collocations(spark, sample_dir), expected)
