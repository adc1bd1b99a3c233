import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rentlens.llm import pigeonhole, queries
from rentlens.llm.simhash import (
    _majority_bits,
    drop_near_duplicates,
    near_duplicate_groups,
)
from rentlens.sources.small import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    find_connected_components,
    create_corpus_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def group_by_hamming_distance(values, max_distance: int) -> dict:
    pairs = combinations(set(values), 2)
    return find_connected_components(
        values,
        (p for p in pairs if ((p[0] ^ p[1]) % 2**64).bit_count() <= max_distance),
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    hashed_rows = [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]
    groups = group_by_hamming_distance([simhash for _, simhash in hashed_rows], 3)

    def build_expected_row(doc_id: int | None, simhash: int) -> tuple:
        member_ids = [
            other_id
            for other_id, other_hash in hashed_rows
            if other_hash in groups[simhash]
        ]
        return (
            doc_id,
            f"{simhash:016x}",
            min(set(member_ids) - {None}, default=None),
            len(member_ids),
        )

    return [build_expected_row(*row) for row in hashed_rows]


def generate_clustered_hashes() -> list[int]:
    """Generate hashes by random walks of 1-5 bit flips per step. Half the walks fix the low 16 bits at zero."""
    rng, values = random.Random(5), []
    for walk in range(60):
        mutable_bits = range(16 * (walk % 2), 64)
        value = sum(rng.getrandbits(1) << bit for bit in mutable_bits)
        for _ in range(15):
            value ^= sum(
                1 << bit for bit in rng.sample(mutable_bits, rng.randint(1, 5))
            )
            values.append(value - 2**63)
    return values


@pytest.mark.parametrize(
    ("distance", "parts"), [(3, None), (3, 2), (3, 3), (4, 7), (0, None)]
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, parts):
    values = generate_clustered_hashes()
    values_df = create_small_dataframe(spark, zip(values), "value bigint")
    edges = pigeonhole.find_hamming_edges(
        values_df, distance, parts, tile_size=4
    ).collect()
    assert find_connected_components(values, edges) == group_by_hamming_distance(
        values, distance
    )


def test_allocated_thresholds_have_minimum_cost_for_full_recall():
    costs = np.random.default_rng(1).exponential(size=(50, 3, 5)).cumsum(axis=2)
    valid_allocations = [
        levels for levels in product(range(5), repeat=3) if sum(levels) == 4
    ]
    for row_costs, thresholds in zip(
        costs, pigeonhole.allocate_thresholds(costs), strict=True
    ):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda levels: row_costs[range(3), levels].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(2).integers(2, size=(2000, 64))
    bits[:1000, 1::4] = bits[:1000, [1]]
    groups = pigeonhole.group_bits(np.corrcoef(bits.T), 4)
    assert sorted(groups[0]) == list(range(1, 64, 4))
    assert sorted(bit for group in groups for bit in group) == list(range(64))


def test_value_in_hot_bucket_skips_partition_and_widens_probe_radius_in_another(spark):
    values_df = spark.range(6000).selectExpr(
        "xxhash64(id) & if(id % 2 = 0, -65536, -1) AS value"
    )
    groups = [list(range(start, start + 16)) for start in range(0, 64, 16)]
    entries_df = pigeonhole._build_index_entries(
        values_df, pigeonhole._profile_partitions(values_df, groups, 3), 6000
    )
    probes_df = entries_df.filter("is_probe AND value & 65535 = 0")
    assert probes_df.filter("part = 0").count() == 0
    assert probes_df.count() == 3000 * (17 + 1 + 1)


def test_bit_partition_count_decreases_as_corpus_grows():
    assert [
        pigeonhole.choose_partition_count(n, 3) for n in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]


@pytest.mark.parametrize("n_words", [0, 1, 2, 3, 4, 90_000])
def test_shingles_span_block_boundaries_in_long_text(n_words):
    text = generate_text(1, n_words).replace(" ", " " * 600_000, 3)
    bits = _majority_bits(text.encode(), 3)
    assert sum(
        1 << int(bit) for bit in np.flatnonzero(bits)
    ) == compute_reference_simhash(text)


def generate_edge_case_rows() -> list[tuple]:
    base_text = generate_text(1, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "Two Words",
        "two\x0bwords",
        "É",
        "é",
        generate_text(2, 300_000),
    ]
    near_duplicates = [
        (100 + i, f"{base_text} {generate_text(i, 3 * i)}") for i in range(40)
    ]
    id_edge_cases = [
        (None, base_text),
        (None, generate_text(3, 50)),
        (7, generate_text(4, 50)),
        (7, generate_text(4, 50)),
    ]
    return [
        *enumerate(texts),
        *near_duplicates,
        *id_edge_cases,
        *((200 + i, "the same") for i in range(300)),
    ]


def test_groups_match_brute_force_on_edge_case_rows(spark, many_partitions):
    docs = add_conflicting_columns(
        create_corpus_df(spark, generate_edge_case_rows()),
        "fingerprint",
        "component",
        "component_id",
    )
    assert_same_rows(
        near_duplicate_groups(docs), brute_force_dedup(generate_edge_case_rows())
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (3, text_a),
        (2, text_a.replace(" ", "\n")),
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (None, "x"),
    ]
    actual = drop_near_duplicates(
        add_conflicting_columns(create_corpus_df(spark, [*rows, (8, None), (9, "")]))
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert_same_rows(
        [row[:2] for row in actual], [rows[1], (5, text_b), (None, "x"), (8, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_corpus_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), brute_force_dedup(rows))
