"""Tests for community detection on a skewed graph whose hub vertex is salted."""

import re

from tests.helpers import (
    LARGE_DATA_CONF,
    EDGES_SCHEMA,
    frame,
    random_graph,
    rows,
    settings,
)
from weftline.operators.graph.communities import detect_communities


def test_salting_hub_preserves_communities_without_shuffling_by_label(
    spark, stored_plans
):
    edges_df = frame(
        spark,
        random_graph(4, n_vertices=40, n_edges=60)
        + [(-7, vertex) for vertex in range(40)],
        EDGES_SCHEMA,
    )
    unsalted_result = rows(detect_communities(edges_df, tolerance=1))
    with settings(spark, LARGE_DATA_CONF):
        assert rows(detect_communities(edges_df, tolerance=1)) == unsalted_result
    assert re.search(r"hashpartitioning\(src#\w+, lane#", "".join(stored_plans))
    assert not re.search(r"hashpartitioning\(src#\w+, label#", "".join(stored_plans))
