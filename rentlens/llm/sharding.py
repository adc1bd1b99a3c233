"""Size-bounded sharding with extendible hashing (Fagin et al., 1979), using only DataFrame functions.

A shard holds the documents whose id hashes start with its prefix. It is split on the next bit only
while it exceeds the size limit, so corpus growth changes shard boundaries only through splits. The
hash ignores sources and duplicate content, so neither can skew a shard. The directory is a
distributed table, computed from 16 bytes per document.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.corpus import unique_column_name
from rentlens.sources.scratch import materialize

_HASH_BITS = 63
# Hash rows with a null id by their text; otherwise no split could ever separate them.
_HASH_SQL = "shiftrightunsigned(if(doc_id IS NULL, xxhash64(text), xxhash64(bigint(doc_id))), 1)"
_BITS_PER_PASS = 8


def _hash_prefix_sql(depth: int, hash_sql: str = "hashed") -> str:
    return f"shiftright({hash_sql}, {_HASH_BITS - depth})"


def _split_buckets(
    doc_sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the non-empty buckets produced by splits at depths `min_depth` to `max_depth`."""
    aggregations = [
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    sibling_window = "OVER (PARTITION BY depth, shiftright(prefix, 1))"
    parent_splits = f"sum(n_bytes) {sibling_window} > {max_bytes}"
    parent_splits += (
        f" AND min(lowest) {sibling_window} < max(highest) {sibling_window}"
    )
    return (
        doc_sizes.selectExpr(
            "*", "1 AS n_docs", "hashed AS lowest", "hashed AS highest"
        )
        .groupBy(F.expr(f"{_hash_prefix_sql(max_depth)} AS cell"))
        .agg(*aggregations)
        .selectExpr("*", f"explode(sequence({min_depth}, {max_depth})) AS depth")
        .groupBy("depth", F.expr(f"shiftright(cell, {max_depth} - depth) AS prefix"))
        .agg(*aggregations)
        .withColumn("splits", F.expr(f"n_bytes > {max_bytes} AND lowest < highest"))
        .withColumn("reached", F.expr(f"depth = 0 OR {parent_splits}"))
        .filter("reached")
    )


def build_shard_directory(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return each non-empty shard's name (`shard`), `depth`, hash `prefix`, `n_docs` and `n_bytes`.

    A shard name is "h" followed by the prefix bits. Sizes are UTF-8 bytes of text, or 0 for null.
    Rows with the same id always share a shard, as do rows with a null id and the same text. A shard
    exceeds `max_bytes` only if one such group, or a single long text, does; it then holds nothing
    else and is flagged `oversized`.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    doc_sizes = materialize(
        docs.selectExpr(
            f"{_HASH_SQL} AS hashed",
            "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        )
    )
    n_docs, n_bytes = doc_sizes.agg(F.count("*"), F.sum("n_bytes")).first()
    # The first pass goes slightly deeper than a uniform distribution needs, so it usually suffices.
    min_depth = 0
    max_depth = min(n_docs, (n_bytes or 0) // max_bytes).bit_length() + 3
    passes = []
    while True:
        passes.append(
            materialize(_split_buckets(doc_sizes, min_depth, max_depth, max_bytes))
        )
        pending = passes[-1].filter(f"splits AND depth = {max_depth}").select("prefix")
        if pending.isEmpty():
            break
        doc_sizes = materialize(
            doc_sizes.join(
                pending, F.expr(f"prefix = {_hash_prefix_sql(max_depth)}"), "semi"
            )
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)

    return materialize(
        reduce(DataFrame.union, passes)
        .filter("NOT splits")
        .selectExpr(
            "concat('h', lpad(bin(prefix), depth, '0')) AS shard",
            "depth",
            "prefix",
            "n_docs",
            "n_bytes",
            f"n_bytes > {max_bytes} AS oversized",
        )
    )


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each row's `shard` from the corpus's shard directory, replacing any column of that name.

    The directory is indexed by enough leading bits to give about one slot per shard. A shallower
    shard spans several slots, and the few deeper ones share a slot.
    """
    index_bits = directory.count().bit_length()
    slot_col = unique_column_name(docs, "slot")
    entries_col = unique_column_name(docs, "entries")
    first_slot = _hash_prefix_sql(
        index_bits, f"shiftleft(prefix, {_HASH_BITS} - depth)"
    )
    n_slots = f"shiftleft(1L, greatest({index_bits} - depth, 0))"
    slot_index = materialize(
        directory.withColumn(
            slot_col,
            F.expr(f"explode(sequence({first_slot}, {first_slot} + {n_slots} - 1))"),
        )
        .groupBy(slot_col)
        .agg(F.collect_list(F.struct("depth", "prefix", "shard")).alias(entries_col))
    )
    matches_sql = f"filter({entries_col}, e -> e.prefix = shiftright({_HASH_SQL}, {_HASH_BITS} - e.depth))"
    return (
        docs.withColumn(slot_col, F.expr(_hash_prefix_sql(index_bits, _HASH_SQL)))
        .join(slot_index, slot_col, "left")
        .withColumn("shard", F.expr(f"get({matches_sql}, 0).shard"))
        .drop(slot_col, entries_col)
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Write all rows to `<output_dir>/documents/shard=<name>`; return the stored rows and directory.

    `<output_dir>/directory` is written last and acts as the completion marker. Neither path may
    already exist. An empty corpus has no shards. See `build_shard_directory` for edge cases.
    """
    directory = build_shard_directory(docs, max_bytes)
    sharded_docs = assign_shards(docs, directory)
    sharded_docs.hint("rebalance", "shard").write.parquet(
        f"{output_dir}/documents", partitionBy="shard"
    )
    directory.write.parquet(f"{output_dir}/directory")
    spark = docs.sparkSession
    return (
        spark.read.schema(sharded_docs.schema).parquet(f"{output_dir}/documents"),
        spark.read.schema(directory.schema).parquet(f"{output_dir}/directory"),
    )
