"""Test document version history and document frequency changes against a sequential replay of the edits."""

import random
from collections import Counter

from tests.helpers import TEXTS_SCHEMA, at, frame, timestamps_to_hours, in_order, rows
from weftline.jobs.index_history import (
    document_frequency_changes,
    get_corpus_as_of,
    build_version_history,
)
from weftline.plans.snapshots import snapshot

EDITS_SCHEMA = (
    "edit_id bigint, doc_id bigint, edit_kind string, text string, edited_at timestamp"
)
HOURS = range(60)


def random_text(rng):
    return rng.choice(
        [None, "", *[" ".join(rng.choices("aaaabbcdefg", k=rng.randrange(1, 5)))] * 6]
    )


def replay_edits(texts, edits, hour):
    """Return the records after applying all edits up to and including ``hour``."""
    for _, doc_id, kind, text, edit_hour in sorted(
        edits, key=lambda edit: (edit[4], edit[0])
    ):
        if edit_hour <= hour and kind in ("put", "delete"):
            texts = [record for record in texts if record[0] != doc_id] + [
                (doc_id, text)
            ] * (kind == "put")
    return in_order(texts)


def test_history_matches_edit_replay(spark, any_size):
    rng = random.Random(7)
    texts = [(rng.randrange(12), random_text(rng)) for _ in range(20)]
    ids = [0] * 12 + [*range(3, 15)]
    kinds = ["put"] * 5 + ["delete", "patch", None]
    edits = [
        (n, rng.choice(ids), rng.choice(kinds), random_text(rng), rng.choice(HOURS))
        for n in range(200)
    ]
    edit_rows = [(*edit[:4], at(edit[4])) for edit in edits + edits[:20]]
    history = snapshot(
        build_version_history(
            frame(spark, texts, TEXTS_SCHEMA), frame(spark, edit_rows, EDITS_SCHEMA)
        )
    ).frame

    for hour in (-1, 0, 17, HOURS[-1]):
        assert rows(get_corpus_as_of(history, at(hour))) == replay_edits(
            texts, edits, hour
        )

    expected, previous = [], Counter()
    for hour in (-1, *HOURS):
        current = Counter(
            term
            for _, text in replay_edits(texts, edits, hour)
            for term in set((text or "").split())
        )
        changed_terms = [
            term for term in current | previous if current[term] != previous[term]
        ]
        expected += [
            (
                term,
                hour if hour >= 0 else None,
                current[term] - previous[term],
                current[term],
            )
            for term in changed_terms
        ]
        previous = current
    assert rows(timestamps_to_hours(document_frequency_changes(history))) == in_order(
        expected
    )


def test_history_handles_empty_edits_or_empty_initial_corpus(spark):
    texts = frame(spark, [(1, "a a"), (1, "a a")], TEXTS_SCHEMA)
    edits = frame(spark, [(1, 5, "put", "b", at(3))], EDITS_SCHEMA)
    assert rows(
        document_frequency_changes(build_version_history(texts, edits.limit(0)))
    ) == [("a", None, 2, 2)]
    assert rows(
        timestamps_to_hours(
            document_frequency_changes(build_version_history(texts.limit(0), edits))
        )
    ) == [("b", 3, 1, 1)]
