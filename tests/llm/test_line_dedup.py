"""Tests for line deduplication, checked against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from tests.helpers import LARGE_DATA_CONF, rows, settings
from tests.llm import brute_force
from tests.llm.samples import INTERNAL_COLUMN_NAMES, documents, random_prose
from weftline.llm.line_dedup import dedup_lines, drop_repeated_lines


def random_edited_documents(seed, max_length):
    """Generate documents by sampling from a few base lines and applying up to three random edits per line."""
    rng = random.Random(seed)
    base_lines = [
        "".join(rng.choices("ab é😀", k=length))
        for length in (1, 2, 3, 7, 8, 9, 16, max_length - 1, max_length)
    ]

    def make_line():
        text = rng.choice(base_lines)
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "a", "中"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    return [
        (doc_id * 7 - 50, "\n".join(make_line() for _ in range(6)))
        for doc_id in rng.sample(range(60), 60)
    ]


@pytest.mark.parametrize(
    "max_edits, min_chars, longest, size",
    [(0, 1, 20, {}), (1, 1, 64, {}), (1, 8, 48, LARGE_DATA_CONF), (2, 3, 25, {})],
)
def test_matches_brute_force(spark, stored_plans, max_edits, min_chars, longest, size):
    docs = random_edited_documents(max_edits + min_chars, longest)
    expected = brute_force.dedup_lines(docs, max_edits, min_chars)
    assert any(row[4] for row in expected) == bool(max_edits)
    with settings(spark, size):
        assert (
            rows(dedup_lines(documents(spark, docs), max_edits, min_chars)) == expected
        )
    assert not any(
        keyword in plan
        for plan in stored_plans
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )


def test_edge_case_rows(spark):
    long_text = random_prose(1, 60_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n\n "),
        (4, "twice\n\nown"),
        (4, "twice\n\nown"),
        (None, "twice\nlast"),
    ]
    docs += [
        (5, "tie\nleft"),
        (5, "tie\nright"),
        (6, long_text),
        (7, f"{long_text[:200_000]}#{long_text[200_000:]}\nend"),
    ]
    result = rows(dedup_lines(documents(spark, docs)))
    blank_doc_rows = [(1, None, 0, 0, 0), (2, "", 0, 0, 0), (3, " \n\n ", 0, 0, 0)]
    assert result[:6] == [
        (None, "last", 2, 1, 0),
        *blank_doc_rows,
        *[(4, "twice\n\nown", 2, 0, 0)] * 2,
    ]
    assert sorted(row[3] for row in result[6:8]) == [0, 1]
    assert result[8:] == [(6, long_text, 1, 0, 0), (7, "end", 2, 0, 1)]


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark):
    """All lines are within one edit of each other, so enumerating matches would produce 200 million pairs."""
    docs = [
        (doc_id, f"Visitor number {chr(0x4E00 + doc_id)} was here")
        for doc_id in range(20_000)
    ]
    assert rows(drop_repeated_lines(documents(spark, [*docs, (-1, None)]))) == [
        (-1, None, *INTERNAL_COLUMN_NAMES),
        (*docs[0], *INTERNAL_COLUMN_NAMES),
    ]


def test_empty_input(spark):
    assert rows(dedup_lines(documents(spark, []))) == []
