import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlens.llm import queries
from rentlens.llm.packing import (
    _split_into_chunks,
    assemble_sequences,
    pack_best_fit,
    pack_sequences,
)
from rentlens.llm.simhash import near_duplicate_groups
from rentlens.sources.small import create_small_dataframe
from tests.llm.support import generate_text, add_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"
BITS = st.sampled_from([0, 1, 2, 4, 8])


def assert_valid_packing(chunks: list, lengths: dict[int, int], capacity: int) -> int:
    """Assert chunks cover documents and sequences without gaps or overlaps; return the sequence count."""
    tokens_by_doc = defaultdict(int)
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.token_start):
        assert (
            chunk.token_start == tokens_by_doc[chunk.doc_id]
            and chunk.token_start % capacity == 0
        )
        tokens_by_doc[chunk.doc_id] += chunk.n_tokens
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    assert tokens_by_doc == lengths
    for sequence in chunks_by_sequence.values():
        ends = sorted(chunk.sequence_offset + chunk.n_tokens for chunk in sequence)
        assert sorted(chunk.sequence_offset for chunk in sequence) == [0, *ends[:-1]]
        assert ends[-1] <= capacity
        assert (
            len({c.source for c in sequence})
            == len({c.cluster for c in sequence})
            == len(sequence)
        )
    return len(chunks_by_sequence)


def brute_force_best_fit(items: list[tuple], capacity: int) -> list[tuple]:
    """Return the best-fit bin and offset of each `(size, source, cluster)` by trying every bin."""
    bins, placements = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_index)
            for bin_index, bin_items in enumerate([*bins, []])
            if sum(item[0] for item in bin_items) + size <= capacity
            and not any(source & item[1] or cluster & item[2] for item in bin_items)
        ]
        negated_load, bin_index = min(candidates)
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((size, source, cluster))
        placements.append((bin_index, -negated_load))
    return placements


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), min_size=1, max_size=40))
def test_best_fit_matches_brute_force(items):
    assert list(zip(*pack_best_fit(*zip(*items), capacity=10))) == brute_force_best_fit(
        items, 10
    )


def test_packing_matches_brute_force_and_separates_near_duplicates(spark):
    near_duplicates = [
        generate_text(0, 200) + suffix for suffix in ("", " x", "  \n x")
    ]
    texts = [*near_duplicates, *(generate_text(n, 30 * n) for n in range(1, 16))]
    rows = [(n, text, f"s{n:02}") for n, text in enumerate(texts)]
    docs = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )
    groups = dict(
        near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    )
    assert Counter(groups.values())[0] == len(near_duplicates)

    chunks = queries.pack_documents(docs).collect()
    chunks.sort(key=lambda chunk: (groups[chunk.doc_id] != 0, -chunk.n_tokens))
    items = [(c.n_tokens, 1 << c.doc_id, 1 << groups[c.doc_id]) for c in chunks]
    assert [(c.sequence_id, c.sequence_offset) for c in chunks] == brute_force_best_fit(
        items, 2048
    )


def test_best_fit_skips_conflicting_bins():
    assert pack_best_fit([8, 7, 6, 2], [1, 2, 4, 1], [1, 2, 4, 2], 10) == (
        [0, 1, 2, 2],
        [0, 0, 0, 6],
    )


def test_per_source_limit_allows_multiple_chunks_per_bin():
    assert pack_best_fit([1] * 5, [1] * 5, [0] * 5, 10, per_source=2)[0] == [
        0,
        0,
        1,
        1,
        2,
    ]


def test_packing_is_complete_and_deterministic_with_skewed_source_and_cluster(
    spark, many_partitions
):
    rng = random.Random(1)
    rows = [
        (
            i,
            int(rng.lognormvariate(4, 1)) + 1,
            f"s{i % 3 and i % 20}",
            rng.choice([0, i, i]),
        )
        for i in range(3000)
    ]
    docs = create_small_dataframe(spark, rows, SCHEMA)
    chunks = pack_sequences(docs, capacity=128, pool_size=500).collect()
    # Lower bound: no two chunks that are full or from the hot source can share a sequence.
    min_sequences = sum(
        chunk.n_tokens == 128 or chunk.source == "s0" for chunk in chunks
    )
    assert (
        assert_valid_packing(chunks, {row[0]: row[1] for row in rows}, 128)
        < 1.1 * min_sequences
    )
    assert_same_rows(
        pack_sequences(docs.repartition(7), capacity=128, pool_size=500), chunks
    )


def test_numbering_identical_rows_is_distributed_across_tasks(spark, many_partitions):
    docs = spark.range(200_000).selectExpr(
        "NULL doc_id", "5 n_tokens", "'a' source", "1 cluster"
    )
    chunks_df = _split_into_chunks(docs, capacity=10).select(
        "lot", F.spark_partition_id().alias("task")
    )
    chunks_pdf = chunks_df.toArrow().to_pandas()
    assert len(chunks_pdf) == chunks_pdf["lot"].nunique() == 200_000
    assert chunks_pdf["task"].value_counts().max() < 50_000


def test_handles_edge_case_rows(spark):
    empty_rows = [(1, None, "a", 1), (2, 0, "a", 2), (3, -5, "a", 3)]
    rows = [*empty_rows, (4, 20, "a", 4), (None, 5, None, None), (6, 5, None, None)]
    rows += [(7, 2, "b", 7)] * 2
    docs = add_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA),
        "sequence_id",
        "pool",
        "lot",
        "length",
    )
    sequences = defaultdict(list)
    for chunk in pack_sequences(docs, capacity=10).collect():
        sequences[chunk.sequence_id].append(
            (chunk.doc_id or 0, chunk.token_start, chunk.n_tokens)
        )
    assert sorted(sequences.pop(None)) == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
    assert sorted(map(sorted, sequences.values())) == [
        [(0, 0, 5), (6, 0, 5)],
        [(4, 0, 10)],
        [(4, 10, 10)],
        [(7, 0, 2)],
        [(7, 0, 2)],
    ]


def test_assembles_sequences_from_token_ids(spark):
    token_ids = {1: [*range(100, 116)], None: [200, 201, 202], 3: [], 4: None}
    tokens_df = create_small_dataframe(
        spark, token_ids.items(), "doc_id bigint, ids array<int>"
    )
    docs = tokens_df.selectExpr(
        "doc_id", "size(ids) AS n_tokens", "NULL AS source", "NULL AS cluster"
    )
    sequences_df = assemble_sequences(
        pack_sequences(docs, capacity=10), tokens_df, capacity=10
    )
    assert_same_rows(
        sequences_df.drop("sequence_id"),
        [
            (token_ids[1][:10], [1], [0]),
            (token_ids[1][10:] + token_ids[None], [1, None], [0, 6]),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(create_small_dataframe(spark, [], SCHEMA)).collect() == []


def test_query_packs_all_sample_tokens_with_high_fill_rate(spark, sample_dir):
    lengths = dict(
        queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens").collect()
    )
    n_sequences = assert_valid_packing(
        queries.packed_sequences(spark, sample_dir).collect(), lengths, 2048
    )
    assert sum(lengths.values()) > 0.98 * 2048 * n_sequences
