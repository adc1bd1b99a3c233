import math
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from rentlens.llm import queries, queries_sql
from rentlens.llm.cosine_tiles import RotatedVectors
from rentlens.llm.embedding_dedup import _assign_tile_pairs, near_duplicate_vectors
from rentlens.llm.hyperplanes import with_lsh_codes
from rentlens.sources.small import create_small_dataframe
from tests.llm.support import find_connected_components, add_conflicting_columns
from tests.support import assert_same_rows, assert_same_table, own_stages, run_sql

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_random_walks(n_vectors: int, dim: int) -> list[tuple]:
    """Generate random walks with neighbour similarity near the threshold and skewed labels."""
    rng = np.random.default_rng(dim)
    scales, rows = 0.85 ** np.arange(dim), []
    for start in range(0, n_vectors, 10):
        vector = rng.normal(size=dim) * scales
        label = int(rng.choice([0, 0, 0, 1, 2]))
        for step in range(10):
            vector = vector + (step % 4 > 0) * rng.normal(size=dim) * scales * 0.4
            rows.append(((start + step) * 7 % n_vectors, vector.tolist(), label))
    return rows


def brute_force_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    edges = [
        (a, b)
        for (a, u, label_a), (b, v, label_b) in combinations(rows, 2)
        if label_a == label_b
        and np.dot(u, v) / (math.hypot(*u) * math.hypot(*v)) >= threshold
    ]
    components = find_connected_components([row[0] for row in rows], edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    return [
        (i, degrees[i], min(component), i == min(component))
        for i, component in components.items()
    ]


@pytest.mark.parametrize(
    ("length", "threshold", "tile_size"), [(16, 0.93, 20), (3, 0.99, 7)]
)
def test_edges_and_components_match_brute_force(
    spark, many_partitions, length, threshold, tile_size
):
    rows = generate_random_walks(400, length)
    result_df = near_duplicate_vectors(
        create_small_dataframe(spark, rows, SCHEMA), threshold, tile_size, recall=1
    )
    assert_same_rows(result_df, brute_force_dedup(rows, threshold))


def generate_near_threshold_pairs(n_pairs: int) -> list[tuple]:
    """Generate single-label rows where only 2i and 2i + 1 are near-duplicates (cosine 0.9301)."""
    planes = np.linalg.qr(np.random.default_rng(0).normal(size=(n_pairs, 64, 2)))[0]
    pairs = planes @ [[1, 0.9301], [0, math.sqrt(1 - 0.9301**2)]]
    return [
        (i, vector, 0) for i, vector in enumerate(pairs.mT.reshape(-1, 64).tolist())
    ]


def test_finds_all_edges_when_label_spans_many_tiles(spark):
    result_df = near_duplicate_vectors(
        create_small_dataframe(spark, generate_near_threshold_pairs(1000), SCHEMA),
        tile_size=100,
    )
    assert_same_rows(result_df, [(i, 1, i - i % 2, i % 2 == 0) for i in range(2000)])


def test_unrelated_rows_do_not_affect_lsh_matches(spark):
    def collect_first_results(n_vectors: int) -> list:
        vectors_df = create_small_dataframe(
            spark, generate_near_threshold_pairs(1000)[:n_vectors], SCHEMA
        )
        result_df = near_duplicate_vectors(vectors_df, tile_size=100, recall=0.9)
        return result_df.filter("vec_id < 200").collect()

    assert_same_rows(collect_first_results(2000), collect_first_results(200))


def test_exact_search_bounds_shuffle_replication_for_large_label(spark):
    vectors_df = create_small_dataframe(
        spark, generate_near_threshold_pairs(1000), SCHEMA
    )
    nodes_df = vectors_df.selectExpr(
        "vec_id AS node", "label", "64 AS length", "embedding"
    )
    hashed_df = with_lsh_codes(nodes_df, 0.93, 1, tile_size=20)
    assert (
        _assign_tile_pairs(hashed_df, np.eye(64), 0.93, tile_size=20).count()
        <= 8 * 2000
    )


def test_lsh_has_high_recall_without_duplicate_edges_or_false_positives(spark):
    rows = generate_random_walks(600, 16)
    vectors_df = create_small_dataframe(spark, rows, SCHEMA)
    approximate = sorted(
        near_duplicate_vectors(vectors_df, tile_size=16, recall=0.99).collect()
    )
    exact = sorted(brute_force_dedup(rows, 0.93))
    for row, (_, n_links, component_id, _) in zip(approximate, exact, strict=True):
        assert row.n_links <= n_links and exact[row.component_id][2] == component_id
    assert sum(row.n_links for row in approximate) >= 0.98 * sum(
        row[1] for row in exact
    )


def test_lsh_limits_replication_factor_as_label_grows(spark):
    def compute_replication_factor(n_vectors: int) -> float:
        embedding_expr = f"array({', '.join(f'randn({seed * 100})' for seed in range(32))}) AS embedding"
        nodes_df = spark.range(n_vectors).selectExpr(
            "id AS node", "0 AS label", "32 AS length", embedding_expr
        )
        hashed_df = with_lsh_codes(nodes_df, 0.93, 0.99, tile_size=200)
        return (
            _assign_tile_pairs(hashed_df, np.eye(32), 0.93, tile_size=200).count()
            / n_vectors
        )

    assert compute_replication_factor(16 * 1_600) < 2.5 * compute_replication_factor(
        1_600
    )


def test_deduplicates_mixed_length_vectors_without_a_pass_per_length(spark):
    rows, expected = [], []
    for length in range(2, 102):
        group_rows, id_offset = generate_random_walks(
            10 if length > 2 else 30, length
        ), len(rows)
        rows += [(id_offset + i, vector, label) for i, vector, label in group_rows]
        expected += [
            (id_offset + i, n, id_offset + c, is_canonical)
            for i, n, c, is_canonical in brute_force_dedup(group_rows, 0.93)
        ]
    with own_stages(spark) as get_stages:
        result_df = near_duplicate_vectors(
            create_small_dataframe(spark, rows, SCHEMA), tile_size=7, recall=1
        )
        assert_same_rows(result_df, expected)
    assert 0 < len(get_stages()) < 100


def test_blockwise_search_finds_each_pair_once_and_prunes_unrelated_rows():
    vectors = np.random.default_rng(1).normal(size=(1300, 64))
    vectors[1200:] = vectors[5:1200:12] + 0.1
    rotated = RotatedVectors(vectors, np.eye(64))
    indices = np.arange(1300)
    pairs = [
        pair
        for a, b in rotated.similar_pairs(indices, indices, 0.93)
        for pair in zip(a, b)
    ]
    assert sorted(pairs) == list(zip(range(5, 1200, 12), range(1200, 1300)))
    assert len(rotated.contenders(indices[:500], indices[500:1000], 0.93)[0]) == 0


@pytest.mark.parametrize("length", [2, 5, 64, 1024])
@pytest.mark.parametrize("threshold", [-0.5, 0.93, 0.9999])
def test_rounded_bounds_do_not_prune_pairs_just_above_threshold(length, threshold):
    # Only two dimensions are nonzero, so the suffix norms are zero and the bounds are tight.
    rng = np.random.default_rng(length)
    indices = np.arange(2)
    for base_angle in rng.uniform(0, math.tau, 50):
        for margin in (-1e-12, 1e-12):
            angles = base_angle + np.array([0, math.acos(threshold + margin)])
            vectors = np.zeros((2, length))
            vectors[:, 0], vectors[:, 1] = np.cos(angles), np.sin(angles)
            blocks = RotatedVectors(vectors, np.eye(length)).similar_pairs(
                indices, indices, threshold
            )
            assert sum(len(a) for a, _ in blocks) == (margin > 0)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(10, [1.0, 0.0], None), (11, [1.0, 0.0], None), (12, [1.0, 0.0, 0.0], 1)]
    rows += [(13, [1.0, 0.0], 2), (14, [-1.0, 0.0], 1), (None, [0.0, 1.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (None, [1e300, 1.0], 1),
        (4, [1e-300, 0.0], 1),
    ]
    rows += [(5, [2.0], 1), (6, [3.0], 1)]
    expected_matches = [(3, 3, 3, True)] * 2 + [(None, 3, 3, False), (4, 3, 3, False)]
    expected_matches += [(5, 1, 5, True), (6, 1, 5, False)]
    vectors_df = add_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA),
        "node",
        "content",
        "n_links",
        "kept",
    )
    assert_same_rows(
        near_duplicate_vectors(vectors_df), expected_singletons + expected_matches
    )


def test_counts_all_edges_in_large_dense_component(spark):
    vectors_df = spark.range(6000).selectExpr(
        "id AS vec_id",
        "array(1D, if(id < 3000, 0, id / 1e5), 0D, 1D) AS embedding",
        "1 AS label",
    )
    result_df = near_duplicate_vectors(vectors_df, tile_size=1000)
    assert_same_rows(
        result_df.groupBy("n_links", "component_id").count(), [(5999, 0, 6000)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(create_small_dataframe(spark, [], SCHEMA)).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    synthetic_df = create_small_dataframe(
        spark, generate_random_walks(300, 64), SCHEMA.replace("double", "float")
    )
    rekeyed_df = synthetic_df.selectExpr("-1 - vec_id AS vec_id", "embedding", "label")
    table = rekeyed_df.union(queries.read(spark, sample_dir, "embeddings")).toArrow()
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql(queries_sql.EMBEDDING_GROUPS, sample_dir, embeddings=table)
    assert_same_table(queries.embedding_groups(spark, str(tmp_path)), expected)
