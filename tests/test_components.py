import random
from itertools import pairwise
from unittest.mock import patch

from tests.support import create_df
from tillbook.operators import components
from tillbook.operators.components import connected_components


def labels(spark, edges) -> dict:
    edges_df = create_df(spark, "a bigint, b bigint", *edges)
    return dict(connected_components(edges_df, "a", "b").collect())


def test_components_match_union_find_reference(spark):
    rng = random.Random(5)
    edges = [(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(80)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(members)
        for node, members in component_by_node.items()
        if node != min(members)
    }
    assert labels(spark, [*edges, *edges[:9], (99, 99), (98, None)]) == expected


def test_long_chain_converges_in_few_iterations(spark):
    with patch.object(
        components, "materialize", wraps=components.materialize
    ) as materialize_spy:
        result = labels(spark, pairwise(range(512)))
    assert result == dict.fromkeys(range(1, 512), 0)
    assert materialize_spy.call_count <= 11
