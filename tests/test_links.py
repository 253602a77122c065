"""Test link prediction on a graph whose hub vertex is salted across partitions."""

import re

from tests.helpers import (
    EDGES_SCHEMA,
    at,
    frame,
    get_physical_plan,
    random_graph,
    rows,
    settings,
)
from weftline.models.links import predict_links
from weftline.plans.sizing import TASK_ROWS_SETTING


def test_candidates_are_shuffled_by_salted_source_without_changing_links(spark):
    graph = random_graph(9, n_vertices=30, n_edges=40) + [
        (vertex, -7) for vertex in range(30)
    ]
    edges = frame(
        spark,
        [(*edge, at(n % 9)) for n, edge in enumerate(graph)],
        f"{EDGES_SCHEMA}, arrived_at timestamp",
    )
    expected = rows(predict_links(edges, k=2))
    with settings(spark, {TASK_ROWS_SETTING: "40"}):
        salted_df = predict_links(edges, k=2)
        assert re.search(
            r"hashpartitioning\(src#\w+, lane#", get_physical_plan(salted_df)
        )
        assert not re.search(
            r"hashpartitioning\(src#\w+, dst#", get_physical_plan(salted_df)
        )
        assert rows(salted_df) == expected
