import random
import struct

import pytest
from pyspark.errors import AnalysisException
from xxhash import xxh64_intdigest

from rentlens.llm import queries
from rentlens.llm.sharding import assign_shards, build_shard_directory, write_shards
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_corpus_df,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, read_table_rows


def hash_bits(doc_id: int | None, text: str | None) -> str:
    if doc_id is None and text is None:
        return f"{42:064b}"
    key_bytes = text.encode() if doc_id is None else struct.pack("<q", doc_id)
    return f"{xxh64_intdigest(key_bytes, 42):064b}"


def brute_force_shards(
    rows: list[tuple], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    """Return each row with its shard, recursively splitting oversized buckets by hash prefix."""
    size = sum(len((text or "").encode()) for _, text in rows)
    if size <= max_bytes or len({hash_bits(*row) for row in rows}) == 1:
        return [(*row, f"h{prefix}") for row in rows]
    child_prefixes = f"{prefix}0", f"{prefix}1"
    buckets = {
        p: [row for row in rows if hash_bits(*row).startswith(p)]
        for p in child_prefixes
    }
    return [
        row
        for p, bucket in buckets.items()
        for row in brute_force_shards(bucket, max_bytes, p)
    ]


def generate_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(3)
    return [(i, "ñ" * int(rng.paretovariate(1.2) * 10)) for i in range(count)]


@pytest.mark.parametrize("max_bytes", [1, 700, 10**9])
def test_only_oversized_buckets_split(spark, max_bytes):
    edge_case_rows = [
        (None, "a"),
        (None, "b"),
        (None, None),
        (-1, None),
        (-2, ""),
        (-3, "x" * 500_000),
    ]
    rows = generate_skewed_rows(400) + edge_case_rows + [(-4, "y" * 300)] * 3
    docs = add_conflicting_columns(
        create_corpus_df(spark, rows), "shard", "depth", "prefix", "hashed"
    )
    directory_df = build_shard_directory(docs, max_bytes)
    sharded_rows = assign_shards(docs, directory_df).collect()
    assert_conflicting_columns_preserved(sharded_rows)
    assert_same_rows(
        [(r.doc_id, r.text, r.shard) for r in sharded_rows],
        brute_force_shards(rows, max_bytes),
    )
    for shard in directory_df.collect():
        rows_in_shard = [row for row in sharded_rows if row.shard == shard.shard]
        size = sum(len((row.text or "").encode()) for row in rows_in_shard)
        assert (shard.n_docs, shard.n_bytes, shard.oversized) == (
            len(rows_in_shard),
            size,
            size > max_bytes,
        )


def test_null_ids_do_not_create_oversized_shards(spark):
    rows = [(i if i % 3 else None, f"text number {i}") for i in range(600)]
    shards = build_shard_directory(create_corpus_df(spark, rows), 500).collect()
    assert sum(shard.n_docs for shard in shards) == len(rows)
    assert max(shard.n_bytes for shard in shards) <= 500


def test_corpus_growth_only_splits_existing_shards(spark):
    def get_shard_assignments(count: int) -> dict:
        docs = create_corpus_df(spark, generate_skewed_rows(count))
        return dict(
            assign_shards(docs, build_shard_directory(docs, 3000))
            .drop("text")
            .collect()
        )

    before = get_shard_assignments(200)
    after = get_shard_assignments(400)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())


def test_write_shards_writes_all_rows_and_rejects_overwrite(
    spark, tmp_path, many_partitions
):
    rows = generate_skewed_rows(300)
    written_df, directory_df = write_shards(
        create_corpus_df(spark, rows), str(tmp_path), 5000
    )
    assert_same_rows(written_df, brute_force_shards(rows, 5000))
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.glob("documents/*/*.parquet")
    )
    assert partition_dirs == sorted(
        f"shard={row.shard}" for row in directory_df.collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(create_corpus_df(spark, []), str(tmp_path), 5000)


def test_empty_input_produces_no_shards(spark, tmp_path):
    written_df, directory_df = write_shards(
        create_corpus_df(spark, []), str(tmp_path), 100
    )
    assert written_df.collect() == directory_df.collect() == []


@pytest.mark.parametrize("shard_bytes", [queries.SHARD_BYTES, 200_000])
def test_query_assigns_shards_to_all_sample_documents(
    spark, sample_dir, monkeypatch, shard_bytes
):
    monkeypatch.setattr(queries, "SHARD_BYTES", shard_bytes)
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    sharded_rows = brute_force_shards(rows, queries.SHARD_BYTES)
    expected = [
        (doc_id, len(text.encode()), shard) for doc_id, text, shard in sharded_rows
    ]
    result_df = queries.document_shards(spark, sample_dir)
    assert_same_rows(result_df.select("doc_id", "n_bytes", "shard"), expected)
