"""Tests for cubes, rollups and grouping sets, checked against brute-force counts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col

from tests.helpers import frame, in_order, get_physical_plan, rows
from weftline.operators.tables.subtotals import cube, rollup, subtotals
from weftline.queries import indexing

DIMENSIONS = ["a", "b", "c"]
INPUT_SCHEMA = "a string, b int, c boolean, id bigint, words array<string>"


def compute_subtotals(df, groupings):
    return subtotals(df, DIMENSIONS, groupings, ids=array("id"), words=col("words"))


@pytest.mark.parametrize(
    "groupings",
    [cube(DIMENSIONS), rollup(DIMENSIONS), [("c", "a"), ("a", "c"), ("c",)]],
)
def test_subtotals_match_brute_force(spark, groupings):
    rng = random.Random(4)

    def random_words():
        return [
            rng.choice(["the", "", None, str(rng.randrange(150))])
            for _ in range(rng.randrange(6))
        ]

    input_rows = [
        (
            *map(
                rng.choice,
                (
                    ["x", "X", "", None],
                    [1, 2, None],
                    [True, None],
                    [*range(60), None],
                    [random_words(), None],
                ),
            ),
        )
        for _ in range(120)
    ] * 2
    groups = defaultdict(list)
    for grouping_id in {
        sum(4 >> n for n, name in enumerate(DIMENSIONS) if name not in grouping)
        for grouping in groupings
    }:
        for row in input_rows:
            groups[
                grouping_id,
                *(None if grouping_id & 4 >> n else row[n] for n in range(3)),
            ].append(row)

    def count_total_and_distinct(items):
        non_null = [item for item in items if item is not None]
        return len(non_null), len(set(non_null))

    assert rows(
        compute_subtotals(frame(spark, input_rows, INPUT_SCHEMA), groupings)
    ) == in_order(
        (
            *key,
            *count_total_and_distinct(row[3] for row in group),
            *count_total_and_distinct(word for row in group for word in row[4] or []),
        )
        for key, group in groups.items()
    )


def test_includes_zero_count_groups_and_grand_total_for_empty_input(spark):
    assert rows(
        compute_subtotals(frame(spark, [], INPUT_SCHEMA), cube(DIMENSIONS))
    ) == [(7, None, None, None, 0, 0, 0, 0)]
    assert rows(compute_subtotals(frame(spark, [("x",)], INPUT_SCHEMA), [["a"]])) == [
        (3, "x", None, None, 0, 0, 0, 0)
    ]
    with pytest.raises(ValueError, match="groupings"):
        compute_subtotals(frame(spark, [], INPUT_SCHEMA), [["id"]])


def test_corpus_cube_scans_input_once(spark, data_dir):
    assert (
        get_physical_plan(indexing.corpus_cube(spark, f"{data_dir}/sf0.001")).count(
            "FileScan"
        )
        == 1
    )
