"""Tests for the corpus pipeline, using synthetic documents with a known defect for each stage."""

from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from tests.helpers import frame, rows
from tests.llm.samples import ITEMS_SCHEMA, documents, random_prose, token_ids
from weftline.plans.snapshots import snapshot

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LEAKED_PASSAGE = random_prose(900, 25)
CLEAN_DOCS = {
    doc_id: f"{random_prose(doc_id, 150)}\n{random_prose(-doc_id - 1000, 60)}"
    for doc_id in range(20)
} | {20: random_prose(20, 9000)}
DIRTY_DOCS = {
    30: random_prose(30, 200).upper(),
    31: None,
    32: "",
    33: CLEAN_DOCS[1],
    34: f"{random_prose(34, 100)}\n{CLEAN_DOCS[2].splitlines()[0]}!",
    35: CLEAN_DOCS[3].replace("\n", " some more\n") + " at the end",
    36: f"{random_prose(36, 80)} {LEAKED_PASSAGE} {random_prose(37, 80)}",
    37: f"{CLEAN_DOCS[4]}\n{random_prose(38, 19)}",
    38: f"{CLEAN_DOCS[5]}\n{random_prose(39, 20)}",
}


@pytest.fixture
def folder(spark, tmp_path):
    frame(spark, [(1, LEAKED_PASSAGE), (2, None)], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, folder, word_tokenizer):
    values = [
        (doc_id, text, "en", None, text and len(text) or None)
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    docs = input_df = documents(
        spark,
        [*values, values[0], (None, random_prose(40, 99), None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    remaining_ids = {None, *CLEAN_DOCS, *DIRTY_DOCS}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{30, 31, 32}, {33, 37}, {35}, {36}]
    ):
        docs, remaining_ids = (
            snapshot(stage(spark, docs, folder)).frame,
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == input_df.dtypes
        assert {doc_id for (doc_id,) in rows(docs.select("doc_id"))} == remaining_ids

    expected_texts = {
        None: random_prose(40, 99),
        **CLEAN_DOCS,
        34: random_prose(34, 100),
        38: random_prose(39, 20),
    }
    assert rows(docs.select("doc_id", "text", "n_chars")) == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    packed = (
        corpus_pipeline.pack(spark, docs, folder).orderBy("doc_id", "start").collect()
    )
    assert b"".join(chunk.ids for chunk in packed) == b"".join(
        token_ids(word_tokenizer, expected_texts.values())
    )


def test_end_to_end_run_packs_expected_documents(spark, folder, word_tokenizer):
    values = [
        (doc_id, text, "en", "made up", len(text or ""))
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    frame(spark, values * 2, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    tokens_by_doc = defaultdict(bytes)
    for chunk in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        tokens_by_doc[chunk.doc_id] += chunk.ids
    expected_texts = {**CLEAN_DOCS, 34: random_prose(34, 100), 38: random_prose(39, 20)}
    assert tokens_by_doc == dict(
        zip(expected_texts, token_ids(word_tokenizer, expected_texts.values()))
    )


def test_failed_run_resumes_from_checkpoint_unless_input_changed(
    spark, folder, monkeypatch
):
    started_stages = []

    def make_suffix_stage(name, suffix):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.withColumn("text", concat("text", suffix))

        return name, stage

    def run_pipeline(last_suffix):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_suffix_stage("one", lit("1")), make_suffix_stage("two", last_suffix)],
        )
        return rows(
            corpus_pipeline.run_with_checkpoints(
                spark, folder, f"{folder}/stages"
            ).select("text")
        )

    frame(spark, [(1, "a")], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline(raise_error("stopped").cast("string"))
    assert run_pipeline(lit("2")) == run_pipeline(lit("2")) == [("a12",)]
    assert started_stages == ["one", "two", "two"]

    frame(spark, [(2, "b")], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet", mode="append"
    )
    assert run_pipeline(lit("2")) == [("a12",), ("b12",)]


def test_empty_input(spark, folder, tokenizer_dir):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert rows(packed) == [] and "sequence_id" in packed.columns
