import random

import pytest

from wickwork.operators.components import connected_components


def _make_graphs() -> dict[str, list[tuple[int, int]]]:
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(200), 200)
    return {
        "long chain": list(zip(shuffled_nodes, shuffled_nodes[1:], strict=False)),
        "hub with the greatest id": [(999, leaf) for leaf in range(100)],
        "loops and repeats": [(1, 2), (2, 1), (1, 2), (3, 3), (4, 5), (5, 6), (6, 4)],
        "random": [(rng.randrange(300), rng.randrange(300)) for _ in range(200)],
    }


@pytest.mark.parametrize("name", _make_graphs())
def test_labels_each_node_with_min_id_in_its_component(spark, name):
    edges = _make_graphs()[name]
    components = {}
    for src, dst in edges:
        if src != dst:
            component = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(component, component))

    edges_df = spark.createDataFrame(edges, "a INT, b INT")
    actual = connected_components(edges_df, "a", "b").collect()
    assert sorted(actual) == sorted(
        (node, min(component)) for node, component in components.items()
    )
