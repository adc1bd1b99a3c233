"""Exact Hamming-distance matching of 64-bit values, using the generalised pigeonhole principle.

Split the bits into m partitions, and give partition i a threshold t[i] >= -1 such that the
thresholds sum to d - m + 1. Two values within distance d then differ by at most t[i] bits in some
partition i (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation finds
all matches, so each value uses the thresholds that minimise its estimated candidate count: it skips
partitions where its bucket is skewed, and searches a larger radius in the others.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.forest import union_components
from rentlens.llm import ragged
from rentlens.llm.batches import sum_over_batches
from rentlens.operators.joins import materialized_lookup_join
from rentlens.sources.scratch import materialize

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 40
# Candidate counts are estimated from exact histograms over chunks of this many bits.
_HISTOGRAM_BITS = 8
_PROBES_PER_BATCH = 1 << 18


class BitPartition(NamedTuple):
    """A set of bit positions and the distribution of the indexed values over them."""

    bits: list[int]
    # For each chunk of bits, the fraction of values at each distance from each pattern.
    shares: list[np.ndarray]

    def candidate_shares(self, bit_rows: np.ndarray) -> np.ndarray:
        """Estimate the fraction of indexed values within each threshold (from 0) of each value."""
        pmf = np.zeros((len(bit_rows), self.shares[0].shape[1]))
        pmf[:, 0] = 1
        for chunk, table in zip(_chunk_bits(self.bits), self.shares, strict=True):
            chunk_pmf = table[_extract_pattern(bit_rows, chunk)]
            prev_pmf = pmf.copy()
            for distance in range(pmf.shape[1]):
                pmf[:, distance] = (
                    prev_pmf[:, : distance + 1] * chunk_pmf[:, distance::-1]
                ).sum(1)
        return pmf.cumsum(axis=1)


def _unpack_bits(batch: pa.RecordBatch) -> np.ndarray:
    as_bytes = batch["value"].to_numpy().astype("<i8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, 64)


def _chunk_bits(bits: list[int]) -> list[list[int]]:
    return [bits[i : i + _HISTOGRAM_BITS] for i in range(0, len(bits), _HISTOGRAM_BITS)]


def _extract_pattern(bit_rows: np.ndarray, chunk: list[int]) -> np.ndarray:
    return bit_rows[:, chunk] @ (1 << np.arange(len(chunk)))


def _build_masks(bit_sets: list) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(comb(width, distance) for distance in range(threshold + 1))


def choose_partition_count(n_values: int, max_distance: int) -> int:
    """Return the lowest-cost partition count. Larger inputs need wider partitions for small buckets."""

    def estimate_cost(count: int) -> float:
        width = 64 // count
        n_probes = sum(
            _hamming_ball_size(width, (max_distance - i) // count) for i in range(count)
        )
        return n_probes * (_PROBE_COST + n_values / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(correlation: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily group the most correlated bits into partitions of equal width.

    Correlated bits cause bucket skew. Grouping them confines the skew to one partition.
    """
    abs_corr = np.abs(correlation)
    np.fill_diagonal(abs_corr, 0)
    unassigned, partitions = list(range(64)), []
    for n_remaining in range(n_partitions, 0, -1):
        bits = []
        for _ in range(len(unassigned) // n_remaining):
            bits.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each value's lowest-cost thresholds with full recall, using dynamic programming.

    `costs[value, partition, t + 1]` is the cost of threshold t, from -1 to the distance d. For
    each value, t + 1 summed over all partitions must equal d + 1.
    """
    n_values, n_partitions, n_levels = costs.shape
    min_costs, choices = costs[:, 0], []
    for partition in range(1, n_partitions):
        options = np.full((n_values, n_levels, n_levels), np.inf)
        for level in range(n_levels):
            options[:, level:, level] = (
                min_costs[:, : n_levels - level] + costs[:, partition, [level]]
            )
        choices.append(options.argmin(axis=2))
        min_costs = options.min(axis=2)
    remaining = np.full(n_values, n_levels - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[np.arange(n_values), remaining])
        remaining = remaining - allocated[-1]
    return np.column_stack([remaining, *reversed(allocated)]) - 1


def _bit_correlation(values: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of values and the correlation matrix of their bits."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        bits = np.column_stack([_unpack_bits(batch), np.ones(len(batch))])
        return bits.T @ bits

    gram = sum_over_batches(values, compute_gram_matrix, (65, 65))
    means = gram / max(gram[64, 64], 1)
    covariance = means[:64, :64] - np.outer(means[64, :64], means[64, :64])
    stddevs = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return int(gram[64, 64]), covariance / np.outer(stddevs, stddevs)


def _profile_partitions(
    values: DataFrame, bit_groups: list[list[int]], max_distance: int
) -> list[BitPartition]:
    chunks = [chunk for bits in bit_groups for chunk in _chunk_bits(bits)]
    patterns = np.arange(1 << _HISTOGRAM_BITS)

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        rows = _unpack_bits(batch)
        return np.array(
            [
                np.bincount(_extract_pattern(rows, c), minlength=len(patterns))
                for c in chunks
            ]
        )

    counts = sum_over_batches(values, compute_histograms, (len(chunks), len(patterns)))
    distances = np.bitwise_count(patterns[:, None] ^ patterns)
    counts_by_distance = [
        counts @ (distances == distance) for distance in range(max_distance + 1)
    ]
    tables = iter(np.stack(counts_by_distance, axis=2) / max(counts[0].sum(), 1))
    return [
        BitPartition(bits, [next(tables) for _ in _chunk_bits(bits)])
        for bits in bit_groups
    ]


def _build_index_entries(
    values: DataFrame, partitions: list[BitPartition], n_values: int
) -> DataFrame:
    """Emit an index entry per value and `part`, plus a probe entry per `pattern` it searches."""

    def estimate_costs(partition: BitPartition, bit_rows: np.ndarray) -> np.ndarray:
        candidates = n_values * partition.candidate_shares(bit_rows)
        probes = [
            _hamming_ball_size(len(partition.bits), t)
            for t in range(candidates.shape[1])
        ]
        return np.pad(
            candidates + _PROBE_COST * np.array(probes, float), ((0, 0), (1, 0))
        )

    def emit_entries(part: int, selected: np.ndarray, radius: int, is_probe: bool):
        bits = partitions[part].bits
        flip_masks = _build_masks(
            [subset for n in range(radius + 1) for subset in combinations(bits, n)]
        )
        for chunk in np.array_split(
            selected, len(selected) * len(flip_masks) // _PROBES_PER_BATCH + 1
        ):
            patterns = ((chunk & _build_masks([bits]))[:, None] ^ flip_masks).ravel()
            yield pa.record_batch(
                {
                    "part": np.full(len(patterns), part, np.int32),
                    "pattern": patterns,
                    "value": np.repeat(chunk, len(flip_masks)),
                    "is_probe": np.full(len(patterns), is_probe),
                }
            )

    def index_and_probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_values, bit_rows = batch["value"].to_numpy(), _unpack_bits(batch)
            costs = np.stack(
                [estimate_costs(partition, bit_rows) for partition in partitions],
                axis=1,
            )
            for part, thresholds in enumerate(allocate_thresholds(costs).T):
                yield from emit_entries(part, batch_values, 0, is_probe=False)
                for radius in np.unique(thresholds[thresholds >= 0]):
                    yield from emit_entries(
                        part, batch_values[thresholds == radius], radius, is_probe=True
                    )

    schema = "part int, pattern bigint, value bigint, is_probe boolean"
    return values.mapInArrow(index_and_probe, schema)


def _build_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Collect `indexed` and `probing` arrays per bucket, splitting skewed buckets into a tile grid."""
    skewed_buckets = (
        entries.groupBy("part", "pattern")
        .agg(
            F.expr(f"ceil(count_if(NOT is_probe) / {tile_size}) AS height"),
            F.expr(f"ceil(count_if(is_probe) / {tile_size}) AS width"),
        )
        .filter("height > 1 OR width > 1")
    )
    grid_dims = {name: F.greatest(name, F.lit(1)) for name in ("height", "width")}
    row = "pmod(xxhash64(value), height)"
    column = "pmod(xxhash64(value), width)"
    row_tiles = f"sequence({row} * width, {row} * width + width - 1)"
    column_tiles = f"sequence({column}, height * width - 1, width)"
    return (
        materialized_lookup_join(entries, skewed_buckets, ["part", "pattern"])
        .withColumns(grid_dims)
        .withColumn(
            "tile", F.expr(f"explode(if(is_probe, {column_tiles}, {row_tiles}))")
        )
        .groupBy("part", "pattern", "tile")
        .agg(
            F.expr("collect_list(value) FILTER (WHERE NOT is_probe) AS indexed"),
            F.expr("collect_list(value) FILTER (WHERE is_probe) AS probing"),
        )
        # Each edge is found from both endpoints, so only the probe from the larger value is needed.
        .filter("array_min(indexed) < array_max(probing)")
        .select("indexed", "probing")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = (ragged.from_lists(batch[name]) for name in ("indexed", "probing"))
        edges = [np.empty((2, 0), np.int64)]
        for indexed, probing in zip(
            *(np.split(v, offsets[1:-1]) for v, offsets in sides), strict=True
        ):
            is_match = (
                np.bitwise_count((indexed[:, None] ^ probing).view(np.uint64))
                <= max_distance
            )
            index_pos, probe_pos = np.nonzero(is_match & (indexed[:, None] < probing))
            if len(index_pos):
                nodes, node_ids = np.unique(
                    np.concatenate([indexed, probing]), return_inverse=True
                )
                roots = union_components(
                    np.arange(len(nodes)),
                    node_ids[index_pos],
                    node_ids[len(indexed) + probe_pos],
                )
                edges.append(np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]])
        yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])


def find_hamming_edges(
    values: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `max_distance`.

    `values` has one non-null bigint column, `value`. Each task compares about `tile_size` by
    `tile_size` values at a time and emits a spanning forest of the matches instead of all pairs.
    The number of bit partitions defaults to the lowest-cost choice. Neither it nor `tile_size`
    affects the resulting components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    values = materialize(values.select("value").distinct())
    n_values, correlation = _bit_correlation(values)
    bit_groups = group_bits(
        correlation, n_partitions or choose_partition_count(n_values, max_distance)
    )
    entries = materialize(
        _build_index_entries(
            values, _profile_partitions(values, bit_groups, max_distance), n_values
        )
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _verify_candidates(batches, max_distance)

    return _build_tiles(entries, tile_size).mapInArrow(verify, "a bigint, b bigint")
