"""Random hyperplane LSH for generating cosine similarity candidates (Charikar, 2002).

A random hyperplane separates two vectors with probability angle / pi, regardless of the data. The
number of hash tables needed for a target recall can therefore be computed without any training.
"""

from math import acos, ceil, log1p, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm import ragged
from rentlens.llm.batches import apply_arrow_kernel
from rentlens.llm.cosine_tiles import rescale_vectors
from rentlens.sources.scratch import materialize

_MAX_BITS = 31
_MAX_TABLES = 64


def required_table_count(n_bits: int, threshold: float, recall: float) -> int | None:
    """Return the number of `n_bits`-bit tables needed to reach `recall` for pairs at `threshold`."""
    collision_prob = (1 - acos(threshold) / pi) ** n_bits
    if recall == 1 or not 2**-_MAX_BITS < collision_prob < 1:
        return None
    return ceil(log1p(-recall) / log1p(-collision_prob))


def _compute_lsh_codes(n_bits: int, n_tables: int) -> Column:
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        codes = np.zeros((len(dims), n_tables), np.int32)
        for dim in np.unique(dims):
            row_indices = np.flatnonzero(dims == dim)
            vectors = ragged.from_lists(embeddings.take(row_indices))[0].astype(
                np.float64
            )
            vectors = rescale_vectors(vectors.reshape(-1, dim))
            for table in range(n_tables):
                planes = np.random.default_rng(table).normal(size=(dim, n_bits))
                codes[row_indices, table] = (vectors @ planes > 0) @ (
                    1 << np.arange(n_bits)
                )
        return ragged.to_lists(codes.ravel(), np.arange(len(codes) + 1) * n_tables)

    return apply_arrow_kernel(hash_embeddings, "array<int>", F.col("embedding"))


def with_lsh_codes(
    nodes: DataFrame, threshold: float, recall: float, tile_size: int
) -> DataFrame:
    """Add `codes`, the LSH bucket of each node's `embedding` in every hash table.

    Codes depend only on the vector and the arguments, so other rows never affect whether two nodes
    collide. Each table has about `tile_size` buckets, or fewer if that would require too many
    tables. Falls back to a single bucket if no index saves work at this `recall` (e.g. 1).
    """
    for n_bits in range(min((tile_size - 1).bit_length(), _MAX_BITS), 0, -1):
        n_tables = required_table_count(n_bits, threshold, recall)
        if n_tables and n_tables <= min(_MAX_TABLES, 2**n_bits - 1):
            return materialize(
                nodes.withColumn("codes", _compute_lsh_codes(n_bits, n_tables))
            )
    return nodes.withColumn("codes", F.lit([0]))
