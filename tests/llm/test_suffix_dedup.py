import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm import queries
from rentlens.llm.suffix_dedup import _sample_suffixes, mark_repeats, remove_repeats
from rentlens.llm.suffix_sort import multikey_quicksort
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_corpus_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return each row's ID, duplicate spans and remaining bytes by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    counts = Counter(h for doc_hashes in window_hashes for h in doc_hashes)
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for start in (start for start, h in enumerate(doc_hashes) if counts[h] > 1):
            duplicate_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        results.append(
            (doc_id, list(zip(boundaries[::2], boundaries[1::2])), kept_bytes)
        )
    return results


def assert_matches_brute_force(
    spark, rows: list, window: int, bucket_suffixes: int, **also
) -> None:
    docs_df = add_conflicting_columns(
        create_corpus_df(spark, rows), "repeated_spans", "kept_bytes"
    )
    marked_rows = mark_repeats(docs_df, window, bucket_suffixes, also).collect()
    assert_conflicting_columns_preserved(marked_rows)
    actual = [
        (r.doc_id, list(map(tuple, r.repeated_spans)), r.kept_bytes)
        for r in marked_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, window))
    for column, min_bytes in also.items():
        actual = [(row.doc_id, list(map(tuple, row[column]))) for row in marked_rows]
        assert_same_rows(
            actual, [row[:2] for row in brute_force_dedup(rows, min_bytes)]
        )


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**64 - 1])] * 4), min_size=1))
def test_multikey_quicksort_matches_builtin_sort(rows):
    assert [rows[i] for i in multikey_quicksort(np.array(rows, np.uint64))] == sorted(
        rows
    )


@pytest.mark.parametrize(
    ("window", "bucket_suffixes", "also"),
    [
        (32, 150, {}),
        (45, 10**6, {}),
        (400, 12, {}),
        (45, 40, {"shorter": 32, "longer": 52}),
    ],
)
def test_duplicates_near_min_length_match_brute_force(
    spark, window, bucket_suffixes, also
):
    rng = random.Random(window)
    source = "".join(rng.choices("ab\0é", k=12 * window))

    def generate_fragment() -> str:
        start = rng.randrange(len(source))
        length = rng.randint(window // 2, window + 5)
        return rng.choice(
            [source[start : start + length], generate_text(rng.random(), 3), "ab" * 17]
        )

    rows = [
        (i, "".join(generate_fragment() for _ in range(rng.randint(0, 8))))
        for i in range(80)
    ]
    assert_matches_brute_force(spark, rows, window, bucket_suffixes, **also)


def test_matches_require_400_bytes_and_do_not_cross_document_boundaries(spark):
    long_text, short_text, split_text = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()
        for seed in (1, 2, 3)
    )
    texts = [
        f"<{long_text[:400]}>",
        f"[{long_text[:400]}]",
        f"<{short_text[:399]}>",
        f"[{short_text[:399]}]",
    ]
    texts += [
        split_text[:600],
        split_text[:300],
        split_text[300:600],
        "z" * 400,
        "y" * 401,
    ]
    marked_rows = (
        mark_repeats(create_corpus_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_bytes.decode() for row in marked_rows] == [
        "<>",
        "[]",
        *texts[2:8],
        "",
    ]


def test_detects_shared_passage_across_bucket_boundaries(spark, many_partitions):
    # The passage alone is too short to be removed. Only IDs 150 apart also share the text around it.
    passage = generate_text(0, 60)[:300]
    rows = [
        (
            i,
            f"{generate_text(i % 150, 12)}{passage}{generate_text(i % 150 + 500, 12)}{i}",
        )
        for i in range(200)
    ]
    assert_matches_brute_force(spark, rows, 400, bucket_suffixes=10)


@pytest.mark.parametrize("also", [{}, {"passages": 250}])
def test_edge_case_long_and_periodic_texts_match_brute_force(spark, also):
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        long_text,
        long_text[30_000:36_000],
        "spam " * 30_000,
        f"x{'spam ' * 81}x",
    ]
    id_edge_cases = [
        (None, generate_text(2, 90)),
        (None, generate_text(3, 90)),
        (1, generate_text(4, 90)),
        (50, generate_text(3, 80)),
    ]
    rows = [*enumerate(texts), *id_edge_cases, *[(60, generate_text(5, 90))] * 5]
    assert_matches_brute_force(spark, rows, 400, bucket_suffixes=50, **also)


def test_suffix_sampling_is_sparse_even_for_periodic_text(spark):
    docs_df = create_corpus_df(
        spark, enumerate([generate_text(1, 20_000), "a" * 100_000])
    )
    suffix_counts = dict(
        _sample_suffixes(docs_df, 400).groupBy("key.doc_id").count().collect()
    )
    assert (
        suffix_counts[0] < len(generate_text(1, 20_000).encode()) / 80
        and suffix_counts[1] < 20
    )


def test_dedup_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    shared_text = generate_text(1, 90)
    duplicate_text = generate_text(2, 90)
    # In UTF-8, "é" and "ĩ" share their last byte; "é" and "ñ" share their first.
    rows = [
        (1, f"aé{shared_text}éb"),
        (2, f"cĩ{shared_text}ñd"),
        (3, duplicate_text),
        (4, f" {duplicate_text}"),
        (5, None),
    ]
    deduped_rows = remove_repeats(
        add_conflicting_columns(create_corpus_df(spark, [*rows, (6, "")]))
    ).collect()
    assert_conflicting_columns_preserved(deduped_rows)
    assert_same_rows(
        [row[:2] for row in deduped_rows], [(1, "ab"), (2, "cd"), (5, None), (6, "")]
    )


def test_handles_empty_input_and_rejects_too_small_min_bytes(spark):
    assert mark_repeats(create_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        mark_repeats(create_corpus_df(spark, []), min_bytes=8)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_dedup(rows, 400), strict=True
        )
    ]
    passage_bytes = [
        sum(end - start for start, end in spans)
        for _, spans, _ in brute_force_dedup(rows, 250)
    ]
    expected = [
        (*row, n_bytes) for row, n_bytes in zip(expected, passage_bytes, strict=True)
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected)
