import random
from itertools import pairwise

import pytest

from rentlens import schemas
from rentlens.operators.graph import connected_clusters, find_roots
from tests.support import assert_same_rows, create_df


@pytest.mark.usefixtures("many_partitions")
def test_finds_connected_components_of_chain_star_and_isolated_nodes(spark):
    ids = random.Random(0).sample(range(-(10**6), 10**6), 1_200)
    chain = ids[:700]
    star = ids[700:1_100]
    pair = ids[1_100:1_102]
    isolated_nodes = ids[1_102:]
    edges = [*pairwise(chain), *((star[0], node) for node in star), pair, pair[::-1]]
    nodes_df = create_df(
        spark, [{"id": node} for node in ids + chain], schemas.struct(id=schemas.LONG)
    )
    edge_schema = schemas.struct(a=schemas.LONG, b=schemas.LONG)
    edges_df = create_df(
        spark, [{"a": a, "b": b} for a, b in edges], edge_schema
    ).repartition(16)
    components = [chain, star, pair, *([node] for node in isolated_nodes)]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_same_rows(connected_clusters(nodes_df, edges_df), expected)


def test_find_roots_resolves_deep_path_and_returns_null_for_cycles(spark):
    path = {node: node - 1 if node else None for node in range(70)}
    cyclic_graph = {100: 101, 101: 102, 102: 100, 103: 100, 104: 104}
    rows = [
        {"node": node, "parent": parent}
        for node, parent in (path | cyclic_graph).items()
    ]
    roots_df = find_roots(
        create_df(spark, rows, schemas.struct(node=schemas.INT, parent=schemas.INT))
    )
    rooted_rows = [(node, parent, 0, node) for node, parent in path.items()]
    assert_same_rows(
        roots_df, rooted_rows + [(*edge, None, None) for edge in cyclic_graph.items()]
    )
