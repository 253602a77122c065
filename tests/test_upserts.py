"""Tests for batch upserts into incrementally maintained tables."""

from math import log10

import pytest

from tests.comparison import assert_same_rows, connect
from tests.helpers import EDGES_SCHEMA, SETS_SCHEMA, TEXTS_SCHEMA, at, frame, rows
from weftline import cli
from weftline.jobs.cycle_table import CycleTable
from weftline.jobs.editable_index import EditableIndex
from weftline.jobs.similar_pairs_table import SimilarPairsTable
from weftline.queries.upkeep_sql import INDEX_UPSERT

EDITS_SCHEMA = (
    "edit_id bigint, doc_id bigint, edit_kind string, text string, edited_at timestamp"
)


def test_latest_edit_wins_regardless_of_arrival_order(spark, tmp_path):
    index = EditableIndex(spark, str(tmp_path))
    index.build(
        frame(
            spark,
            [
                (1, "old"),
                (1, "older"),
                (2, "gone"),
                (3, "kept"),
                (3, "kept"),
                (4, "wiped"),
            ],
            TEXTS_SCHEMA,
        )
    )
    first_batch = [
        (5, 1, "put", "new kept", at(9)),
        (4, 1, "put", "tied", at(9)),
        (6, 2, "delete", None, at(9)),
    ]
    invalid_edits = [(9, 3, "PUT", "x", at(9)), (10, 3, None, "x", at(9))]
    second_batch = [
        (7, 2, "put", "stale", at(8)),
        (8, 4, "put", None, at(9)),
        *invalid_edits,
    ]
    for batch_name, edits in [
        ("a", first_batch),
        ("b", second_batch),
        ("b", second_batch),
        ("resent", first_batch + second_batch),
    ]:
        index.apply(frame(spark, edits, EDITS_SCHEMA), batch_name)

    expected = [("kept", 1, 1, 3), ("kept", 3, 2, 3), ("new", 1, 1, 1)]
    expected_with_weights = [
        (*row, pytest.approx(row[2] * log10(4 / row[3]))) for row in expected
    ]
    assert rows(index.postings()) == expected_with_weights
    assert rows(index.read("quarantine").select("edit_id")) == [(9,), (10,)]
    index.compact()
    assert index.store.latest().table("postings").n_rows == 3
    assert rows(index.postings(["kept"])) == expected_with_weights[:2]


def test_vertex_set_is_attributed_to_batch_that_closes_its_first_cycle(spark, tmp_path):
    cycle_table = CycleTable(spark, str(tmp_path), k=3)
    second_batch_df = frame(
        spark, [(2, 1), (3, 2), (1, 3), (4, 2), (1, 2), (4, 4), (None, 1)], EDGES_SCHEMA
    )
    cycle_table.merge(
        frame(spark, [(1, 2), (2, 3), (3, 1), (3, 4)], EDGES_SCHEMA), "first"
    )
    cycle_table.merge(second_batch_df, "second")
    cycle_table.merge(second_batch_df, "second")
    assert rows(cycle_table.first_closed_by("second")) == [((2, 3, 4), 1)]
    assert rows(cycle_table.read("vertex_sets")) == [
        ((1, 2, 3), 2, "first"),
        ((2, 3, 4), 1, "second"),
    ]
    assert cycle_table.read("edges").count() == 8
    with pytest.raises(ValueError, match="was built with"):
        CycleTable(spark, str(tmp_path), k=4)


def test_similar_pairs_reflect_upserted_records(spark, tmp_path):
    pairs_table = SimilarPairsTable(spark, str(tmp_path), threshold=0.5)

    def apply_batch(r, s, batch_name):
        pairs_table.apply(
            *(
                frame(spark, side, f"{SETS_SCHEMA}, arrived_at timestamp")
                for side in (r, s)
            ),
            batch_name,
        )

    initial_records = [
        (1, [1, 2], at(5)),
        (2, [3, 4], at(5)),
        (3, [5, 6], at(5)),
        (4, [7], at(5)),
    ]
    apply_batch(initial_records, initial_records, "first")
    emptied = (1, None, at(6))
    tied = (2, [9], at(5))
    stale = (3, [0], at(4))
    inserted = (9, [7, 8], at(6))
    for _ in range(2):
        apply_batch([emptied, tied, stale], [inserted], "second")
    assert rows(pairs_table.pairs()) == [
        (2, 2, 0.666667),
        (3, 3, 1.0),
        (4, 4, 1.0),
        (4, 9, 0.5),
    ]


def test_update_index_cli_matches_reference_sql(spark, data_dir, tmp_path):
    tables_dir = f"{data_dir}/sf0.001"
    output_dir = str(tmp_path / "postings")
    args = [
        "update-index",
        str(tmp_path / "store"),
        "monday",
        f"{tables_dir}/doc_edits.parquet",
    ]
    assert (
        cli.main(
            [
                *args,
                "--documents",
                f"{tables_dir}/corpus_docs.parquet",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_dir).drop("df").toArrow(),
        connect(tables_dir),
        INDEX_UPSERT,
    )
