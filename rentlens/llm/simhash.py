"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Texts are read once, and only their 64-bit fingerprints are shuffled. Exact duplicates share a
fingerprint, so a group of any size is a single value in the exact search done by `pigeonhole`.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rentlens.llm.batches import apply_arrow_kernel
from rentlens.llm.corpus import row_key, unique_column_name, to_utf8_bytes
from rentlens.llm.pigeonhole import find_hamming_edges
from rentlens.operators.graph import connected_clusters, with_components
from rentlens.operators.joins import lookup_join
from rentlens.sources.scratch import materialize

_SEED = 42
_TEXT_BLOCK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def _shingle_blocks(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield a text's shingles block by block, to avoid tokenizing a long text all at once."""
    words, n_words = [], 0
    for block in _TEXT_BLOCK_PATTERN.finditer(text):
        new_words = block[0].lower().split()
        words, n_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, n_words + len(new_words)
        yield zip(*(islice(words, i, None) for i in range(shingle_words)))
    if 0 < n_words < shingle_words:
        yield [words]


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    bit_counts = np.zeros(64, np.uint32)
    n_shingles = 0
    for shingles in _shingle_blocks(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
        n_shingles = n_shingles + len(hashes)
    return bit_counts > n_shingles // 2


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a bigint fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts with no words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = np.array(
            [_majority_bits(text, shingle_words) for text in texts.to_pylist()]
        )
        return pa.array(np.packbits(bits, bitorder="little").view("<i8"))

    return apply_arrow_kernel(compute_fingerprints, "bigint", to_utf8_bytes(text))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the `key`, fingerprint `value` and connected `component` of every row."""
    fingerprints = materialize(
        docs.select(row_key(), simhash("text", shingle_words).alias("value"))
    )
    return with_components(
        fingerprints, "value", find_hamming_edges(fingerprints, max_distance)
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint`, `component_id` and `component_size`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Null texts and texts with no words have fingerprint 0
    and match like any other; long texts are not truncated. Every duplicate row is returned and
    counted. Rows with a null id also match, and a component of only such rows has a null
    `component_id`. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_stats = members.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(members, component_stats, ["component"]).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(value), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
    )


def with_clusters(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Add `cluster` to materialized rows: the smallest fingerprint `value` in each row's component."""
    edges = find_hamming_edges(fingerprints, max_distance)
    clusters = connected_clusters(fingerprints.selectExpr("value AS id"), edges)
    cluster_lookup = clusters.selectExpr("id AS value", "cluster_id AS cluster")
    return lookup_join(fingerprints, cluster_lookup, ["value"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the `near_duplicate_groups`.

    The row with the smallest id is kept, with null ids ordered last. Ties between rows with the
    same id and text are broken arbitrarily.
    """
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy_no")
    members = _assign_components(docs, shingle_words, max_distance)
    canonical_keys = materialize(
        members.groupBy("component").agg(min_key.alias(key_col)).select(key_col)
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(canonical_keys, key_col, "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )
