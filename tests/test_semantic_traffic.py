"""Test shuffles and materialization in the document embedding pipeline."""

import re

import numpy as np
import pytest

from tests.helpers import (
    LARGE_DATA_CONF,
    TEXTS_SCHEMA,
    frame,
    get_physical_plan,
    rows,
    settings,
)
from weftline.operators.text import index
from weftline.plans.snapshots import snapshot


def test_postings_are_counted_and_weighted_with_one_shuffle(spark):
    texts = [(i % 20, f"a a b{i % 3} c{i}") for i in range(30)] + [
        (None, "a c1"),
        (99, None),
    ]
    docs = index.tokenize(frame(spark, texts, TEXTS_SCHEMA))
    expected = rows(index.tf_idf(docs))
    with settings(spark, LARGE_DATA_CONF):
        postings = index.tf_idf(docs)
        assert not re.search(
            r"hashpartitioning\(term#\w+, doc_id#", get_physical_plan(postings)
        )
        assert rows(postings) == expected
