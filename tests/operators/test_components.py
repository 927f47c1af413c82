import random
from itertools import pairwise

import pytest

from sluicework.operators.components import connected_components
from sluicework.operators.frames import create_small_dataframe
from tests.support import assert_rows_equal

RNG = random.Random(3)
GRAPHS = {
    "long chain": list(pairwise(RNG.sample(range(200), 200))),
    "hub, loners and repeats": [(50, n) for n in range(40, 90)]
    + [(1, 1), (2, 3), (3, 2), (2, 3), (89, 7)],
    "random": [(RNG.randrange(300), RNG.randrange(300)) for _ in range(170)],
    "no edges": [],
}


def brute_force_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in components.items()]


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_match_brute_force(spark, graph):
    edges_df = create_small_dataframe(spark, GRAPHS[graph], "a int, b int")
    assert_rows_equal(
        connected_components(edges_df, "a", "b"), brute_force_components(GRAPHS[graph])
    )
