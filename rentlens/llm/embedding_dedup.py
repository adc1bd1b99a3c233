"""Near-duplicate detection for embeddings using tiled cosine comparison on principal axes.

Identical vectors are first deduplicated into one weighted node. Each label's nodes are then
partitioned along the first principal axis into tiles of bounded size, regardless of the label's
row count. A task compares two tiles, and receives a node only if the other tile is close enough on
that axis. Tasks emit link counts and a spanning forest instead of all pairs, so a dense cluster
costs no more to shuffle than a sparse one.

That axis prunes few pairs, so comparisons are quadratic in the number of nodes per label. Callers
that can accept lower recall can opt into the LSH buckets from `hyperplanes`, which are then tiled
instead.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.forest import union_components
from rentlens.llm import ragged
from rentlens.llm.batches import apply_arrow_kernel, sum_over_batches
from rentlens.llm.cosine_tiles import RotatedVectors, normalize_vectors
from rentlens.llm.hyperplanes import with_lsh_codes
from rentlens.operators.graph import with_components
from rentlens.operators.joins import materialized_lookup_join, lookup_join
from rentlens.sources.scratch import materialize

# The first principal coordinate, in [-1, 1], is binned into slices of width 1 / _SLICES.
_SLICES = 256
# Distance tolerance on that axis, so rounding error in the rotation cannot drop a matching pair.
_TOLERANCE = 1e-9
# A node is shuffled once per tile, so beyond _FEW_TILES tiles they grow, up to _TILE_VALUES values.
_FEW_TILES, _TILE_VALUES = 8, 1 << 21
_BUCKET_COLUMNS = ["label", "length", "table_no", "code"]
_VALID_VECTOR_FILTER = """
    label IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x <> 0)
"""


def _to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    return ragged.from_lists(embeddings)[0].astype(np.float64).reshape(-1, dim)


def _second_moments(vectors: np.ndarray) -> np.ndarray:
    """Sum the unit vectors' second moments, uncentred so rotating onto the axes preserves cosines."""
    unit_vectors = normalize_vectors(vectors)
    return unit_vectors.T @ unit_vectors


def _sorted_eigenvectors(moments: np.ndarray) -> np.ndarray:
    return np.linalg.eigh(moments)[1][:, ::-1].copy()


def _principal_axes(nodes: DataFrame) -> np.ndarray:
    """Compute the principal axes of the vectors with the most common dimension.

    Returns an empty matrix if no two vectors share a dimension. Axes for other dimensions, such as
    those of truncated vectors, are computed in the task that compares them. This takes one pass
    and ships one matrix, regardless of how many distinct dimensions there are.
    """
    dim_counts = nodes.groupBy("length").count().filter("count > 1")
    if not (most_common := dim_counts.orderBy(F.desc("count"), "length").first()):
        return np.empty((0, 0))
    dim = most_common.length

    def second_moments(batch: pa.RecordBatch) -> np.ndarray:
        return _second_moments(_to_matrix(batch["embedding"], dim))

    vectors = nodes.filter(f"length = {dim}").select("embedding")
    return _sorted_eigenvectors(sum_over_batches(vectors, second_moments, (dim, dim)))


def _assign_tile_pairs(
    nodes: DataFrame, axes: np.ndarray, threshold: float, tile_size: int
) -> DataFrame:
    """Assign each node a `tile` and replicate it for each candidate (`low_tile`, `high_tile`)."""

    def first_coordinate(embeddings: pa.Array) -> pa.Array:
        matches_dim = embeddings.value_lengths().to_numpy() == len(axes)
        coordinates = np.zeros(len(embeddings))
        if matches_dim.any():
            unit_vectors = normalize_vectors(
                _to_matrix(embeddings.filter(matches_dim), len(axes))
            )
            coordinates[matches_dim] = unit_vectors @ axes[:, 0]
        return pa.array(coordinates)

    coordinate = apply_arrow_kernel(first_coordinate, "double", F.col("embedding"))
    sliced = materialize(nodes.withColumn("slice", F.floor(coordinate * _SLICES)))
    sliced = sliced.selectExpr("*", "posexplode(codes) AS (table_no, code)")

    # Matching unit vectors are at most sqrt(2 - 2 cos) apart, which bounds the gap on any axis.
    radius = ceil(sqrt(2 - 2 * threshold + _TOLERANCE) * _SLICES)
    slice_window = Window.partitionBy(_BUCKET_COLUMNS).orderBy("slice")

    def running_count(offset: int):
        frame = slice_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("count").over(frame), F.lit(0))

    ranks = {
        "before": running_count(-1),
        "low": running_count(-radius - 1),
        "end": running_count(radius),
    }
    target_size = F.ceil(running_count(Window.unboundedFollowing) / _FEW_TILES)
    width = F.greatest(
        F.lit(tile_size), F.least(target_size, F.expr(f"{_TILE_VALUES} DIV length"))
    )
    slices = (
        sliced.groupBy(*_BUCKET_COLUMNS, "slice")
        .count()
        .withColumns({**ranks, "width": width})
    )
    return (
        materialized_lookup_join(
            sliced, slices.filter("end - low > 1"), [*_BUCKET_COLUMNS, "slice"], "inner"
        )
        .selectExpr(
            *nodes.columns,
            "table_no",
            "code",
            "(before + pmod(xxhash64(node), count)) DIV width AS tile",
            "explode(sequence(low DIV width, (end - 1) DIV width)) AS other",
        )
        .selectExpr(
            "*", "least(tile, other) AS low_tile", "greatest(tile, other) AS high_tile"
        )
        .drop("other")
    )


def _compare_tiles(nodes: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return each linked `node` per tile pair, with its union-find root `leader` and `n_links`."""
    axes = _principal_axes(nodes)

    def compare_tiles(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        dim, table_no, _, low_tile, high_tile = (part.as_py() for part in key[1:])
        rows = rows.sort_by("tile")
        node_ids, tiles, weights = (
            rows[name].to_numpy() for name in ("node", "tile", "copies")
        )
        matrix = _to_matrix(rows["embedding"].combine_chunks(), dim)
        local_axes = (
            axes if dim == len(axes) else _sorted_eigenvectors(_second_moments(matrix))
        )
        vectors = RotatedVectors(matrix, local_axes)
        row_indices = np.flatnonzero(tiles == low_tile), np.flatnonzero(
            tiles == high_tile
        )
        n_links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        codes = ragged.from_lists(rows["codes"].combine_chunks())[0].reshape(
            len(rows), -1
        )
        for a, b in vectors.similar_pairs(*row_indices, threshold):
            # Count each pair only in the first LSH table where it collides.
            for prev_codes in codes.T[:table_no]:
                is_new_pair = prev_codes[a] != prev_codes[b]
                a, b = a[is_new_pair], b[is_new_pair]
            np.add.at(n_links, a, weights[b])
            np.add.at(n_links, b, weights[a])
            roots = union_components(roots, a, b)
        matches = pa.table(
            {"node": node_ids, "leader": node_ids[roots], "n_links": n_links}
        )
        return matches.append_column("first_id", rows["first_id"]).filter(n_links > 0)

    return (
        _assign_tile_pairs(nodes, axes, threshold, tile_size)
        .groupBy(*_BUCKET_COLUMNS, "low_tile", "high_tile")
        .applyInArrow(
            compare_tiles, "node bigint, leader bigint, n_links bigint, first_id bigint"
        )
    )


def _resolve_components(matches: DataFrame) -> DataFrame:
    """Return each linked `node` with its link count to other nodes' rows (`others`) and component."""
    linked = matches.groupBy("node", "first_id").agg(F.sum("n_links").alias("others"))
    members = with_components(
        linked, "node", matches.selectExpr("node AS a", "leader AS b")
    )
    components = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return materialized_lookup_join(members, components, ["component"]).select(
        "node", "others", "component_id"
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    tile_size: int = 4096,
    recall: float = 1,
) -> DataFrame:
    """Find near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    `vectors` must have `vec_id`, `embedding` and `label`; other columns are ignored. Two rows are
    linked if they share a label and their double-precision cosine similarity is at least
    `threshold`. `n_links` counts the other directly linked rows, `component_id` is the smallest id
    in the connected component, and `kept` is true if that id is the row's own.

    A row has no links if its label is null, or its vector is null, empty, all zeros, or has a null
    or non-finite element. Vectors of different dimensions are never linked. Duplicate rows are
    linked to each other and all returned. A row with a null id can be linked, and is kept only if
    its component has no non-null id. Each task holds two tiles of about `tile_size` vectors. For
    large labels, tiles grow to at most two million values, which reduces shuffle volume without
    affecting results.

    By default the search is exact at any scale, at a cost quadratic in the distinct vectors per
    label. A `recall` below 1 uses an LSH index for all labels, regardless of size. A pair exactly
    at the threshold is then found with that probability, and more similar pairs with higher
    probability. Pairs below the threshold are never linked.
    """
    if not (-1 <= threshold <= 1 and 0 < recall <= 1):
        raise ValueError(
            "threshold must be from -1 to 1, and recall above 0 and at most 1"
        )
    content_expr = (
        f"if({_VALID_VECTOR_FILTER}, struct(label, embedding), NULL) AS content"
    )
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", content_expr)
    valid_rows = df.filter("content IS NOT NULL")
    # Join rows back to their nodes on a 128-bit hash to avoid shuffling the vectors.
    digest = F.struct(F.xxhash64("content"), F.xxhash64(F.lit(1), "content")).alias(
        "digest"
    )
    # Input ids may not be unique, so assign surrogate ids. Materialize to keep them stable on retry.
    nodes = materialize(
        valid_rows.groupBy("content")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .select("copies", "first_id", digest, "content.*")
        .withColumns(
            {"length": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
    )
    hashed_nodes = with_lsh_codes(nodes.drop("digest"), threshold, recall, tile_size)
    linked = _resolve_components(
        materialize(_compare_tiles(hashed_nodes, threshold, tile_size))
    )

    node_lookup = nodes.select("digest", "node", "copies", "first_id")
    rows_with_nodes = lookup_join(
        valid_rows.select("vec_id", digest), node_lookup, ["digest"]
    )
    results = materialized_lookup_join(rows_with_nodes, linked, ["node"]).selectExpr(
        "vec_id",
        "copies - 1 + coalesce(others, 0) AS n_links",
        "coalesce(component_id, first_id) AS component_id",
    )
    invalid_rows = df.filter("content IS NULL").selectExpr("vec_id", "0L", "vec_id")
    return results.union(invalid_rows).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )
