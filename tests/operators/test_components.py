import random
from collections import defaultdict

import pytest

from crosstally.operators.components import connected_components
from tests.support.graphs import reference_connected_components

EDGE_COLUMNS = {"left": "string", "right": "string"}


@pytest.mark.parametrize("edges_at_a_time", [2, 10_000])
def test_components_match_reference_regardless_of_batch_size(
    rows, configure, edges_at_a_time
):
    rng = random.Random(0)
    chain = [(f"c{i}", f"c{i + 1}") for i in range(150)]
    star = [("", f"s{i}") for i in range(150)]
    sparse = [(f"r{rng.randrange(90)}", f"я{rng.randrange(90)}") for _ in range(80)]
    edges = rng.sample(chain + star + sparse * 2, 460)
    edges_df = rows.of(EDGE_COLUMNS, [*edges, ("alone", "alone")]).repartition(3)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_at_a_time)})

    nodes_by_label = defaultdict(list)
    for node, label in connected_components(edges_df, batches_at_a_time=1).collect():
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_empty_graph_has_no_components(rows):
    assert connected_components(rows.of(EDGE_COLUMNS, [])).isEmpty()
