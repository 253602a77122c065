"""Test version resolution when a batch upserts a record whose id already exists."""

from tests.helpers import SETS_SCHEMA, at, frame, rows
from weftline.jobs.similar_pairs_table import SimilarPairsTable
from weftline.operators.sets.catalog import prepare_side

RECORDS_SCHEMA = f"{SETS_SCHEMA}, arrived_at timestamp"


def test_change_detection_does_not_materialize_existing_records(
    spark, tmp_path, as_if_large, stored_plans
):
    table = SimilarPairsTable(spark, str(tmp_path), 0.5)
    existing = [
        (1, [1], at(0)),
        (2, [2], at(5)),
        (3, [3], at(9)),
        (4, [4], None),
        (5, [5], at(0)),
        (6, [6], at(0)),
    ]
    table.apply(
        frame(spark, existing, RECORDS_SCHEMA),
        frame(spark, [], RECORDS_SCHEMA),
        "first",
    )
    incoming = [
        (1, [10], at(5)),
        (2, [20], at(5)),
        (3, [30], at(6)),
        (4, [40], None),
        (5, [50], None),
        (7, [70], at(7)),
    ]
    stored_plans.clear()
    changes = table._changes(
        prepare_side(frame(spark, incoming, RECORDS_SCHEMA), "R", "arrived_at"),
        table.store.latest(),
    )
    expected = [
        (1, (10,), True),
        (2, (2, 20), True),
        (4, (4, 40), True),
        (7, (70,), False),
    ]
    assert rows(changes.select("id", "tokens", "was_stored")) == expected
    assert "FileScan" not in "".join(stored_plans)
