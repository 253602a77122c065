"""Tests for phrase search and contamination detection against a brute-force reference."""

import random

import pytest

from tests.helpers import frame, rows
from tests.llm import brute_force
from tests.llm.samples import (
    INTERNAL_COLUMN_NAMES,
    ITEMS_SCHEMA,
    documents,
    random_prose,
)
from weftline.llm import decontamination


def random_texts(seed, n_texts, longest):
    rng = random.Random(seed)
    vocabulary = ["a", "A", "b", "c1", "é", "É", "rare"]
    word_lists = (
        rng.choices(vocabulary, [9, 3, 8, 4, 2, 2, 1], k=rng.randrange(longest))
        for _ in range(n_texts)
    )
    return [
        (i, "".join(word + rng.choice(" _-\n") for word in words))
        for i, words in enumerate(word_lists)
    ]


def test_contamination_matches_brute_force(spark, any_size, stored_plans):
    docs = random_texts(1, 60, longest=40)
    items = [*random_texts(2, 14, longest=12), (99, "a b unknown")]
    result = decontamination.contamination(
        documents(spark, docs), documents(spark, items, ITEMS_SCHEMA), window=4
    )
    assert rows(result) == brute_force.contamination(docs, items, width=4)
    assert not any(
        keyword in plan
        for plan in stored_plans
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )


@pytest.mark.parametrize("slop, n_lists", [(0, 1), (2, 3)])
def test_finds_phrases_in_persisted_index(spark, tmp_path, slop, n_lists):
    docs = random_texts(3, 30, longest=40)
    phrases = random_texts(4, 12, longest=6)
    decontamination.write_index(documents(spark, docs), str(tmp_path / "index"))
    index = decontamination.read_index(spark, str(tmp_path / "index"))
    result = decontamination.find_phrases(
        documents(spark, docs),
        frame(spark, phrases, ITEMS_SCHEMA),
        slop,
        n_lists,
        index,
    )
    assert rows(result) == sorted(
        (doc_id, item_id, positions[0], positions)
        for doc_id, text in docs
        for item_id, phrase in phrases
        if phrase
        for positions in brute_force.phrase_matches(
            *map(brute_force.search_words, (text, phrase)), slop
        )
    )


def test_search_scans_postings_once_and_pushes_down_term_filter(
    spark, tmp_path, stored_plans
):
    docs = documents(
        spark, [(doc_id, random_prose(doc_id, 300)) for doc_id in range(30)]
    )
    decontamination.write_index(docs, str(tmp_path / "index"))
    index = decontamination.read_index(spark, str(tmp_path / "index"))
    phrase = " ".join(random_prose(7, 300).split()[50:56])
    stored_plans.clear()
    result = decontamination.find_phrases(
        docs, frame(spark, [(1, phrase)], ITEMS_SCHEMA), index=index
    )
    assert rows(result.drop("positions")) == [(7, 1, 50)]
    scans = [
        line
        for plan in stored_plans
        for line in plan.splitlines()
        if "<term:bigint,doc_id" in line
    ]
    assert len(scans) == 1 and "EqualTo(term" in scans[0]


def test_detects_fully_contaminated_long_documents(spark):
    words = [f"w{i}" for i in range(150_000)]
    items = [
        (start, " ".join(words[start : start + 50_000]))
        for start in range(0, len(words), 50_000)
    ]
    docs = [(1, " ".join(words)), (2, " ".join(words[::-1])), (3, "la " * 100_000)]
    result = decontamination.contamination(
        documents(spark, docs), frame(spark, [*items, (7, "La " * 12)], ITEMS_SCHEMA)
    )
    full_match_row = (1, 150_000, 150_000, ("0", "100000", "50000"))
    assert rows(result) == [
        full_match_row,
        (2, 150_000, 0, ()),
        (3, 100_000, 100_000, ("7",)),
    ]


def test_handles_edge_case_rows(spark):
    long_text = random_prose(1, 60_000)
    docs = [
        (None, "Zz yy"),
        (1, None),
        (2, ""),
        (3, "zz, YY"),
        (3, "zz, YY"),
        (4, "qq"),
        (4, "zz x yy"),
        (5, long_text),
    ]
    items = [
        (10, "zz yy"),
        (9, "ZZ YY"),
        (9, "ZZ YY"),
        (None, "qq"),
        (7, None),
        (8, "..."),
        (6, long_text[-300:]),
    ]
    result = decontamination.contamination(
        documents(spark, docs), documents(spark, items, ITEMS_SCHEMA)
    )
    assert rows(result) == brute_force.contamination(docs, items)
    clean_docs = decontamination.drop_contaminated(
        documents(spark, docs), documents(spark, items, ITEMS_SCHEMA)
    )
    assert rows(clean_docs) == [
        (*row, *INTERNAL_COLUMN_NAMES) for row in [(1, None), (2, ""), (4, "zz x yy")]
    ]


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "a")])
    items = frame(spark, [(1, "a")], ITEMS_SCHEMA)
    assert rows(decontamination.contamination(docs, items.limit(0))) == [(1, 1, 0, ())]
    assert rows(decontamination.contamination(docs.limit(0), items)) == []
