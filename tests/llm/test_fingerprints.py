import struct
from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rentlens.llm import queries
from rentlens.llm.fingerprints import BottomKSketcher, fingerprint_documents, from_hex
from rentlens.sources.small import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus_df,
    get_executed_plan,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

SKETCHES = BottomKSketcher()


def hash_shingles(text: str | None) -> set[int]:
    words = (text or "").lower().encode().split()
    word_hashes = [struct.pack("<Q", xxh64_intdigest(word, 42)) for word in words]
    shingles = (
        word_hashes[i : i + 5]
        for i in range(max(len(word_hashes) - 4, bool(word_hashes)))
    )
    return {
        reduce(lambda seed, w: xxh64_intdigest(w, seed), s, 42) >> 1 for s in shingles
    }


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def estimate_similarity(spark, a: str | None, b: str | None) -> tuple:
    pair_df = create_small_dataframe(spark, [(a, b)], "a string, b string")
    a, b = F.col("a"), F.col("b")
    metrics = (
        SKETCHES.resemblance(a, b),
        SKETCHES.containment(a, b),
        SKETCHES.distinct_count(a),
    )
    return tuple(
        pair_df.withColumns({n: SKETCHES.sketch(n) for n in "ab"})
        .select(*metrics)
        .first()
    )


def test_sketches_hold_bottom_k_hashes_for_edge_case_and_long_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "Same Text",
        "same\ttext",
        generate_text(1, 200_000),
        generate_text(2, 4100),
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, "twice"), (1, "twice")]
    docs = add_conflicting_columns(
        create_corpus_df(spark, rows), "sketch", "fingerprint", "n_shingles"
    )
    actual = (
        fingerprint_documents(docs)
        .withColumn("read", from_hex(F.col("fingerprint")))
        .collect()
    )
    assert_conflicting_columns_preserved(actual)
    expected = [(doc_id, sorted(hash_shingles(text))[:128]) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.sketch) for row in actual], expected)
    assert all(row.read == row.sketch for row in actual)


def test_estimates_are_exact_for_short_texts(spark):
    assert estimate_similarity(
        spark, make_numbered_words(0, 24), make_numbered_words(10, 54)
    ) == (10 / 50, 10 / 20, 20)
    assert estimate_similarity(spark, None, "") == (1, 1, 0)
    assert estimate_similarity(spark, "", "word") == (0, 1, 0)
    assert estimate_similarity(spark, "word", None) == (0, 0, 1)


def test_estimates_are_within_tolerance_for_long_texts(spark):
    estimates = estimate_similarity(
        spark, make_numbered_words(0, 10_004), make_numbered_words(2_000, 20_004)
    )
    assert estimates[0] == pytest.approx(0.4, abs=0.1) and estimates[
        1
    ] == pytest.approx(0.8, abs=0.1)
    assert estimates[2] == pytest.approx(10_000, rel=0.2)


def test_containment_is_null_without_comparable_hashes(spark):
    assert (
        estimate_similarity(
            spark, make_numbered_words(0, 5), make_numbered_words(0, 100_000)
        )[1]
        is None
    )


def test_merged_chunk_sketches_equal_full_text_sketch(spark, many_partitions):
    chunks = [
        (1, make_numbered_words(start, start + 104)) for start in range(0, 5000, 100)
    ]
    docs = fingerprint_documents(
        create_corpus_df(spark, [*chunks, (2, None), (None, "a"), (None, "b")])
    )
    full_sketch = sorted(hash_shingles(make_numbered_words(0, 5004)))[:128]
    expected = [
        (1, full_sketch),
        (2, []),
        (None, sorted(hash_shingles("a") | hash_shingles("b"))),
    ]
    merged_df = SKETCHES.merge_groups(docs, ["doc_id"])
    assert "WindowGroupLimit" in get_executed_plan(merged_df)
    assert_same_rows(merged_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(create_corpus_df(spark, [])).collect() == []


def test_sketch_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(fingerprint_documents(queries.read(spark, sample_dir)))
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert plan.count("split(") == 1
