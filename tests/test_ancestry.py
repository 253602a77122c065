"""Tests for root finding by pointer jumping, checked against sequential parent traversal."""

import random
from datetime import timedelta

import pytest

from tests.helpers import at, frame, timestamps_to_hours, spy_row_counts, rows
from tests.test_time_joins import EVENTS_SCHEMA
from weftline.operators.graph import activity, ancestry

NODES_SCHEMA = "node bigint, parent bigint"


def test_finds_roots_in_forest_with_hub_and_missing_parents(spark, any_size):
    rng = random.Random(4)
    parents = {
        node: rng.choice([7, 7, None, -1, *rng.choices(range(node), k=3)])
        for node in range(8, 400)
    }
    parents |= {node: node - 1 if node else None for node in range(8)}

    def find_root(node, depth=0):
        return (
            (node, depth)
            if parents.get(node) is None
            else find_root(parents[node], depth + 1)
        )

    roots_df = ancestry.roots(frame(spark, parents.items(), NODES_SCHEMA))
    assert rows(roots_df) == [(node, *find_root(node)) for node in sorted(parents)]


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    lookup_row_counts = spy_row_counts(monkeypatch, ancestry, "lookup")
    chain_df = spark.range(1000).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent"
    )
    assert rows(ancestry.roots(chain_df)) == [(node, 0, node) for node in range(1000)]
    assert len(lookup_row_counts) == 10 and lookup_row_counts == sorted(
        lookup_row_counts, reverse=True
    )


def test_rejects_cycles_and_accepts_empty_input(spark):
    with pytest.raises(ValueError, match="3 nodes lead into a circle"):
        ancestry.roots(
            frame(spark, [(1, 2), (2, 1), (3, 2), (4, None), (5, 4)], NODES_SCHEMA)
        )
    assert rows(ancestry.roots(frame(spark, [], NODES_SCHEMA))) == []


def test_traces_origins_through_cycles_but_not_gaps_over_max_age(spark):
    events = [(1, 2, 0), (2, 1, 1), (1, 2, 2), (1, 2, 2), (2, 3, 2), (3, 4, 30)]
    edges_df = frame(
        spark, [(*edge, at(hour)) for *edge, hour in events], EVENTS_SCHEMA
    )
    origins = rows(
        timestamps_to_hours(activity.origins(edges_df, max_age=timedelta(days=1)))
    )
    assert [row[3:] for row in origins] == [
        (1, 2, 0, 0),
        (1, 2, 0, 2),
        (1, 2, 0, 1),
        (1, 2, 0, 1),
        (3, 4, 30, 0),
    ]
