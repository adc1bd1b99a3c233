"""Pack documents into training sequences using conflict-constrained best-fit decreasing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). A sequence has at most one chunk per duplicate cluster and, by default, source.

Chunks are hash-partitioned by id into pools of bounded size, and each task packs one pool at a
time. This spreads a large source or cluster across all pools. Texts are never shuffled.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.joins import lookup_join
from rentlens.sources.scratch import materialize

_CHUNK_SCHEMA = (
    "doc_id bigint, source string, cluster string, token_start bigint, n_tokens int"
)
_POOL_BITS = 24
_COPIES_PER_RUN = 4096


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
    per_source: int = 1,
) -> tuple[list[int], list[int]]:
    """Pack items in the given order and return each item's bin and offset within it.

    An item's source and cluster are bitmaps with at most one bit set. Open bins are sorted by
    remaining capacity. The search starts at the first bin the item fits in and scans forward until
    it finds one whose bitmaps contain neither of the item's bits. A source's bit is set on a bin
    once the bin holds `per_source` items from that source.
    """
    source_counts = Counter()
    open_bins = []
    bin_sources = []
    bin_clusters = []
    bins = []
    offsets = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            remaining, bin_id = open_bins[i]
            if not (bin_sources[bin_id] & source or bin_clusters[bin_id] & cluster):
                del open_bins[i]
                break
        else:
            remaining, bin_id = capacity, len(bin_sources)
            bin_sources.append(0)
            bin_clusters.append(0)
        source_counts[bin_id, source] += 1
        if source_counts[bin_id, source] >= per_source:
            bin_sources[bin_id] |= source
        bin_clusters[bin_id] |= cluster
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return bins, offsets


def _to_bitmaps(names: pa.ChunkedArray) -> list[int]:
    indices = names.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if index is None else 1 << index for index in indices]


def _sort_for_packing(pool: pa.Table) -> pa.Table:
    """Sort chunks by descending length, with the pool's largest source and cluster first.

    Those chunks each need a separate bin anyway, and packing them late would leave their bins
    half empty.
    """

    def in_largest_group(name: str) -> pa.ChunkedArray:
        sizes = pool.group_by(name).aggregate([(name, "count")])
        largest = sizes.sort_by([(f"{name}_count", "descending"), (name, "ascending")])[
            name
        ][0]
        return pc.equal(pool[name], largest).fill_null(False)

    is_priority = pc.or_(in_largest_group("source"), in_largest_group("cluster"))
    sort_keys = [(name, "descending") for name in ("early", "n_tokens", "lot")]
    return (
        pool.append_column("early", is_priority)
        .sort_by(sort_keys)
        .drop_columns("early")
    )


def _split_into_chunks(docs: DataFrame, capacity: int) -> DataFrame:
    """Split rows into chunks of at most `capacity` tokens, each with its own `lot` hash.

    To give duplicate rows distinct hashes, they are counted and then numbered in small batches
    distributed across tasks.
    """
    copy_numbers = (
        f"sequence(first_copy, least(first_copy + {_COPIES_PER_RUN - 1}, count))"
    )
    starts = f"sequence(0, greatest(length - 1, 0), {capacity})"
    return (
        docs.selectExpr(
            "bigint(doc_id) AS doc_id",
            "string(source) AS source",
            "string(cluster) AS cluster",
            "greatest(bigint(n_tokens), 0) AS length",
        )
        .groupBy("doc_id", "source", "cluster", "length")
        .count()
        .selectExpr(
            "*", f"explode(sequence(1, count, {_COPIES_PER_RUN})) AS first_copy"
        )
        .repartition("doc_id", "source", "cluster", "length", "first_copy")
        .selectExpr("*", f"explode({copy_numbers}) AS copy_no")
        .selectExpr("*", f"explode({starts}) AS token_start")
        .selectExpr(
            "doc_id",
            "source",
            "cluster",
            "token_start",
            f"int(least(length - token_start, {capacity})) AS n_tokens",
            "xxhash64(doc_id, source, cluster, length, copy_no, token_start) AS lot",
        )
    )


def pack_sequences(
    docs: DataFrame, capacity: int = 2048, pool_size: int = 2000, per_source: int = 1
) -> DataFrame:
    """Return one row per document chunk, with its assigned `sequence_id` and `sequence_offset`.

    `docs` must have `doc_id`, `n_tokens`, `source` and `cluster`; other columns are ignored. A
    chunk covers `n_tokens` tokens of its document from `token_start`. Long documents are split into
    full sequences plus a remainder. A row with a null, zero or negative length yields one empty
    chunk with a null sequence. A null source or cluster never conflicts, so an all-null column
    disables that constraint. Rows with null ids and duplicate rows are all packed. Ties are broken
    by row hash, so the result does not depend on input order or partitioning.

    Sequence ids are unique but not consecutive. Larger pools pack slightly more tightly but are
    slower. A source with very many short documents leaves sequences underfilled unless you raise
    `per_source`, the maximum number of chunks per source in a sequence.
    """
    if capacity < 1 or not 0 < pool_size < 1 << (_POOL_BITS - 1):
        raise ValueError(
            "capacity and pool_size must be positive, and pool_size below 2^23"
        )

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = _sort_for_packing(pool)
        conflicts = _to_bitmaps(pool["source"]), _to_bitmaps(pool["cluster"])
        bins, offsets = pack_best_fit(
            pool["n_tokens"].to_pylist(), *conflicts, capacity, per_source
        )
        base_id = key[0].as_py() << _POOL_BITS
        return (
            pool.drop_columns(["lot", "pool"])
            .append_column(
                "sequence_id", pa.array([base_id + b for b in bins], pa.int64())
            )
            .append_column("sequence_offset", pa.array(offsets, pa.int32()))
        )

    chunks = materialize(_split_into_chunks(docs, capacity))
    non_empty_chunks = chunks.filter("n_tokens > 0")
    n_pools = max(ceil(non_empty_chunks.count() / pool_size), 1)
    packed = (
        non_empty_chunks.withColumn("pool", F.pmod("lot", F.lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(
            pack_pool, f"{_CHUNK_SCHEMA}, sequence_id bigint, sequence_offset int"
        )
    )
    return packed.unionByName(
        chunks.filter("n_tokens = 0").drop("lot"), allowMissingColumns=True
    )


def assemble_sequences(
    chunks: DataFrame, tokens: DataFrame, capacity: int = 2048
) -> DataFrame:
    """Return the token `ids` of each `sequence_id`, with the `doc_ids` and `starts` of its chunks.

    `tokens` maps each `doc_id` to its array of `ids`, and `capacity` must match the value used for
    packing. Each `doc_id`, including null, must identify a single text; if there are several, a
    chunk uses the smallest `ids` array of matching length. `ids` is null for a sequence with any
    chunk missing from `tokens`. Sequences are not padded.
    """
    join_keys = ["doc_id", "token_start", "n_tokens"]
    starts = f"sequence(1, greatest(size(ids), 1), {capacity})"
    slices = f"transform({starts}, start -> slice(ids, start, {capacity}))"
    chunk_tokens = (
        tokens.selectExpr("doc_id", f"posexplode({slices})")
        .selectExpr("doc_id", f"bigint(pos) * {capacity}", "size(col)", "col")
        .toDF(*join_keys, "ids")
        .groupBy(*join_keys)
        .agg(F.min("ids").alias("ids"))
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("sequence_offset", "doc_id", "ids"))
    )
    return (
        lookup_join(chunks.filter("sequence_id IS NOT NULL"), chunk_tokens, join_keys)
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("own"))
        .selectExpr(
            "sequence_id", "flatten(own.ids)", "own.doc_id", "own.sequence_offset"
        )
        .toDF("sequence_id", "ids", "doc_ids", "starts")
    )
