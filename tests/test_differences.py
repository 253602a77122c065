"""Tests for multiset table diffs and inverted index change sets."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from tests.helpers import TEXTS_SCHEMA, at, frame, in_order, get_physical_plan, rows
from weftline.jobs import index_changes
from weftline.operators.tables import differences
from weftline.sources.store import TableStore
from weftline.sources.tables import SCHEMAS

PAIRS_SCHEMA = "`a.b` int, place int"


def random_rows(seed):
    rng = random.Random(seed)
    return [tuple(rng.choices([None, *range(5)], k=2)) for _ in range(60)] + [
        (9, 9)
    ] * 5000 * seed


def test_multiset_operations_match_python_counters(spark):
    before = Counter(random_rows(1))
    after = Counter(random_rows(2))
    old_df, new_df = (
        frame(spark, counter.elements(), PAIRS_SCHEMA) for counter in (before, after)
    )
    changes = differences.change_set(old_df, new_df.select("place", "`a.b`"))
    deltas = {"added": after - before, "removed": before - after}
    assert rows(changes) == in_order(
        (*row, change, n) for change in deltas for row, n in deltas[change].items()
    )
    assert rows(differences.find_common_rows(old_df, new_df)) == in_order(
        (*row, n) for row, n in (before & after).items()
    )
    assert rows(differences.patch(old_df, changes)) == rows(new_df)
    assert differences.verify_changes(old_df, changes, new_df)
    assert not differences.verify_changes(
        old_df, changes.where("place IS NOT NULL"), new_df
    )
    with pytest.raises(PySparkException, match="not there"):
        differences.patch(old_df.limit(0), changes).collect()


def test_validation_detects_null_position_and_microsecond_differences(spark):
    for schema, old_row, new_row in [
        (PAIRS_SCHEMA, (1, None), (None, 1)),
        ("t timestamp", (at(0),), (at(0) + timedelta(0, 0, 1),)),
    ]:
        old_df = frame(spark, [old_row], schema)
        new_df = frame(spark, [new_row], schema)
        assert not differences.verify_changes(
            old_df, differences.change_set(old_df, old_df), new_df
        )
    assert differences.verify_changes(
        old_df.limit(0), differences.change_set(old_df, old_df), new_df.limit(0)
    )


@pytest.fixture
def texts_and_edits(spark):
    texts = [
        (1, "a a b"),
        (1, "a a b"),
        (1, "a"),
        (2, "Fox hen"),
        (3, "gone"),
        (4, "stays"),
        (5, "emptied"),
    ]
    edits = [(1, 1, "put", "b A a c", 1), (2, 2, "put", "hen\nfox", 1)]
    edits += [(3, 3, "put", "back", 2), (4, 3, "delete", "x", 2)]
    edits += [
        (5, 4, "PUT", "x", 1),
        (6, 5, "put", None, 1),
        (7, 6, "put", "new", 3),
        (8, 6, "delete", None, 2),
    ]
    return frame(spark, texts, TEXTS_SCHEMA), frame(
        spark, [(*edit, at(t)) for *edit, t in edits * 2], SCHEMAS["doc_edits"]
    )


def test_index_changes_match_expected_postings(
    spark, any_size, tmp_path, texts_and_edits
):
    changes = index_changes.publish_changes(*texts_and_edits, str(tmp_path))
    added = [("c", 1, 1), ("new", 6, 1)]
    removed = [("a", 1, 1), ("a", 1, 2), ("b", 1, 1), ("emptied", 5, 1), ("gone", 3, 1)]
    assert rows(changes) == sorted(
        [(*row, "added", 1) for row in added]
        + [(*row, "removed", 1) for row in removed]
    )
    old_postings = index_changes.texts_to_postings(texts_and_edits[0])
    unchanged = [
        ("a", 1, 2),
        ("b", 1, 1),
        ("fox", 2, 1),
        ("hen", 2, 1),
        ("stays", 4, 1),
    ]
    assert rows(differences.patch(old_postings, changes)) == sorted(unchanged + added)
    assert "Exchange" not in get_physical_plan(old_postings)


def test_changes_that_fail_validation_are_not_published(
    spark, tmp_path, texts_and_edits, monkeypatch
):
    original_change_set = differences.change_set
    monkeypatch.setattr(
        differences,
        "change_set",
        lambda old, new: original_change_set(old, new).where("term != 'gone'"),
    )
    with pytest.raises(index_changes.InvalidChangesError):
        index_changes.publish_changes(*texts_and_edits, str(tmp_path))
    assert TableStore(spark, str(tmp_path)).latest().number == 0
