"""Find tree roots and connected components in a logarithmic number of iterations."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions.forest import union_components
from rentlens.operators.joins import lookup_join
from rentlens.session import configured
from rentlens.sources.scratch import materialize

_BATCHES_PER_CHUNK = 100


def find_roots(parents: DataFrame) -> DataFrame:
    """Add `root` and `depth` to `node`/`parent` rows; both are null if the path enters a cycle.

    Uses pointer jumping: each iteration advances a node to its ancestor's ancestor. Depths are
    contiguous, so once an iteration resolves no new nodes, all remaining nodes lead into cycles.
    """
    state = materialize(
        parents.selectExpr(
            "node",
            "parent",
            "coalesce(parent, node) AS ancestor",
            "if(parent IS NULL, 0L, 1L) AS steps",
            "parent IS NULL AS at_root",
            "parent IS NULL AS just_arrived",
        )
    )
    while not state.filter("just_arrived").isEmpty():
        ancestor_state = state.selectExpr(
            "node AS ancestor", "struct(ancestor, steps, at_root) AS ahead"
        )
        state = materialize(
            lookup_join(state, ancestor_state, ["ancestor"], "inner").selectExpr(
                "node",
                "parent",
                "ahead.ancestor",
                "steps + ahead.steps AS steps",
                "ahead.at_root",
                "ahead.at_root AND NOT at_root AS just_arrived",
            )
        )
    return state.selectExpr(
        "node",
        "parent",
        "if(at_root, ancestor, NULL) AS root",
        "if(at_root, int(steps), NULL) AS depth",
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `leader`: the lowest-ranked node connected to it within any one chunk.

    With seed 0, nodes are ranked by id, so a star centred on its lowest id collapses in one step.
    Each task processes its edges in fixed-size chunks, so memory use is independent of component
    size and node degree.
    """

    def resolve_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints, ranks = (
                np.concatenate([batch[name] for name in names for batch in chunk])
                for names in (("a", "b"), ("lot_a", "lot_b"))
            )
            _, first_indices, inverse = np.unique(
                ranks, return_index=True, return_inverse=True
            )
            nodes, (a, b) = endpoints[first_indices], np.split(inverse, 2)
            leader_indices = union_components(np.arange(len(nodes)), a, b)
            yield pa.record_batch({"node": nodes, "leader": nodes[leader_indices]})

    def rank_sql(node_col: str) -> str:
        # Hashing a single 64-bit value is a bijection, so ranks never collide.
        return f"xxhash64({seed}, {node_col})" if seed else node_col

    return (
        edges.selectExpr(
            "a", "b", f"{rank_sql('a')} AS lot_a", f"{rank_sql('b')} AS lot_b"
        )
        .mapInArrow(resolve_chunks, "node bigint, leader bigint")
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, {rank_sql('leader')}) AS leader"))
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_edges.distinct())


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    mapping = leaders.selectExpr(f"node AS {column}", "leader AS moved_to")
    remapped = lookup_join(df, mapping, [column]).withColumn(
        column, F.coalesce("moved_to", column)
    )
    return remapped.select(df.columns)


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add `component`, a representative node of the connected component containing `node_col`.

    `edges` has the bigint columns `a` and `b`. The graph is contracted onto randomly ranked
    leaders until no edges remain (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). It shrinks by a constant factor per iteration, even for a path graph.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while not edges.isEmpty():
        # Use full-size scan splits: the more edges a task reads, the more it can contract.
        with configured(edges.sparkSession, {"spark.sql.files.minPartitionNum": 1}):
            leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = _deduplicate_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders), "b", leaders
            )
        )

    members = df.withColumn("component", F.col(node_col))
    if contractions:
        final_leaders = contractions.pop()
        for leaders in reversed(contractions):
            final_leaders = _replace_with_leaders(leaders, "leader", final_leaders)
        members = _replace_with_leaders(members, "component", final_leaders)
    return materialize(members)


def connected_clusters(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct `id` with `cluster_id` (its component's lowest id) and `cluster_size`."""
    members = with_components(ids.select("id").distinct(), "id", edges)
    clusters = members.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).drop("component")
