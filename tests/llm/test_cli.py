"""End-to-end CLI tests, from synthetic pages to token ids."""

import pytest

from tests.helpers import TEXTS_SCHEMA, frame, rows
from tests.llm.samples import ITEMS_SCHEMA, PAGES_SCHEMA, random_prose, token_ids
from weftline.llm import cli


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that reads and writes under ``tmp_path`` without changing the session configuration."""
    monkeypatch.setattr(cli, "get_session", lambda name: spark)

    def run_command(command, source, target, *options):
        return cli.main(
            [command, str(tmp_path / source), str(tmp_path / target), *options]
        )

    return run_command


def test_commands_chain_end_to_end(spark, tmp_path, run, byte_tokenizer):
    texts = [
        random_prose(1, 60),
        random_prose(2, 60),
        random_prose(1, 60),
        "too short",
        random_prose(3, 60),
    ]
    pages = [
        (page_id, f"http://made.up/{page_id}", f"<nav>menu</nav><p>{text}")
        for page_id, text in enumerate(texts)
    ]
    frame(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages"))
    frame(spark, [(1, random_prose(3, 12))], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "items")
    )
    tokenizer_args = ["--tokenizer", byte_tokenizer, "--end-id", "2"]
    commands = {
        "write-warc": ["--date", "2025-03-01T00:00:00Z"],
        "read-warc": [],
        "extract-text": [],
        "filter-quality": [],
        "dedup-documents": [],
        "dedup-lines": ["--max-edits", "0"],
        "decontaminate": ["--benchmark", str(tmp_path / "items")],
        "dedup-passages": [],
        "write-tokens": tokenizer_args,
        "read-tokens": [],
    }
    for source, (command, options) in zip(["pages", *commands], commands.items()):
        assert run(command, source, command, *options) == 0
    assert (
        run("pack", "dedup-passages", "pack", *tokenizer_args)
        == run("score", "dedup-passages", "score")
        == 0
    )

    def read_table(name):
        return spark.read.parquet(str(tmp_path / name))

    expected = token_ids(byte_tokenizer, texts[:2])
    assert rows(read_table("read-tokens").select("doc_id", "ids")) == list(
        enumerate(expected)
    )
    assert rows(read_table("pack").selectExpr("4 * sum(n_tokens)")) == [
        (len(b"".join(expected)),)
    ]
    assert rows(read_table("score").select("doc_id", "n_tokens")) == [(0, 61), (1, 61)]


def test_invalid_arguments_fail_without_writing_output(spark, tmp_path, run, capsys):
    frame(spark, [(1, "text")], TEXTS_SCHEMA).write.parquet(str(tmp_path / "docs"))
    assert run("dedup-lines", "docs", "docs") == 1
    assert "already exists" in capsys.readouterr().err
    assert (
        run("dedup-lines", "missing", "out")
        == run("dedup-documents", "docs", "out", "--threshold", "2")
        == 1
    )
    assert [path.name for path in tmp_path.iterdir()] == ["docs"]
