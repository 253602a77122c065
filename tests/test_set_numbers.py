"""Test that per-token join rows identify sets by numeric id rather than by digest."""

import re

import pytest

from tests.helpers import SETS_SCHEMA, at, frame, rows
from weftline.jobs.similar_pairs_table import SimilarPairsTable
from weftline.streaming.sets import WindowedSimilarityJoin

DIGEST_PLAN_PATTERN = re.compile(
    r"windowspecdefinition\(set_key#|hashpartitioning\(a_key#\w+, b_key#"
)


def test_micro_batch_joins_on_numeric_set_id(spark, tmp_path, stored_plans):
    records = frame(
        spark, [(1, [1, 2, 3], at(0))], f"{SETS_SCHEMA}, arrived_at timestamp"
    )
    job = WindowedSimilarityJoin(spark, str(tmp_path))
    job.apply(job.prepare(records, records), 0)
    assert rows(job.result().drop("matched_at")) == [(1, 1, 1.0)]
    assert not DIGEST_PLAN_PATTERN.search("".join(stored_plans))


def test_upsert_batch_joins_on_numeric_set_id(spark, tmp_path, stored_plans):
    records = frame(
        spark, [(1, [1, 2, 3], at(0))], f"{SETS_SCHEMA}, arrived_at timestamp"
    )
    table = SimilarPairsTable(spark, str(tmp_path), 0.5)
    table.apply(records, records, "first")
    assert rows(table.pairs()) == [(1, 1, 1.0)]
    assert not DIGEST_PLAN_PATTERN.search("".join(stored_plans))
