"""Tests for the iterative linear ordering of graph vertices."""

import random
import re

from tests.helpers import EDGES_SCHEMA, frame, rows
from weftline.operators.graph import acyclic
from weftline.operators.graph.structure import symmetrize_edges
from weftline.plans.snapshots import snapshot


def test_only_hub_edges_are_shuffled_twice(spark, monkeypatch, stored_plans):
    """Use a low slot count so that most vertices have several neighbours in the same slot."""
    monkeypatch.setattr(acyclic, "_SLOTS", 32)
    rng = random.Random(0)
    edges = snapshot(
        symmetrize_edges(
            frame(
                spark,
                {tuple(rng.sample(range(40), 2)) for _ in range(250)},
                EDGES_SCHEMA,
            )
        )
    )
    order_without_hubs = rows(acyclic._order_vertices(edges, 0.2).frame)
    assert not re.search(r"hashpartitioning\(src#\w+, slot#", "".join(stored_plans))
    for hub_threshold in (12, 0):
        monkeypatch.setattr(acyclic, "_HUB_ARCS", hub_threshold)
        assert rows(acyclic._order_vertices(edges, 0.2).frame) == order_without_hubs
