"""Test writing the text index with a skewed term and seeking in it through the data source."""

import zlib
from io import BytesIO

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.datasource import EqualTo, GreaterThan, In

from tests.helpers import (
    LARGE_DATA_CONF,
    frame,
    read_output_files,
    spy_row_counts,
    rows,
    settings,
    write_files,
)
from weftline import cli
from weftline.sources import index_files, text_output
from weftline.sources.index_files import IndexFolder, SortedFile, exclusive_upper_bound
from weftline.sources.index_source import IndexReader

TERMS = ["a", "a\tb", "a\x01", "a,1", "ab", "b", "é", "ｚ", "😀", "long" * 3000]
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "40000"}


class CountingFile:
    def __init__(self, content):
        self._stream, self.n_read = BytesIO(content), 0

    def size(self):
        return len(self._stream.getbuffer())

    def read_at(self, n_bytes, offset):
        self._stream.seek(offset)
        self.n_read += n_bytes
        return self._stream.read(n_bytes)


@given(
    st.lists(st.sampled_from(["", *TERMS]), max_size=30),
    st.sets(st.sampled_from(["", "c", *TERMS])),
    st.data(),
)
@hypothesis_settings(deadline=None, max_examples=200)
def test_arbitrary_splits_return_each_matching_line_once(
    indexed_terms, query_terms, data
):
    lines = [
        (term, f"{term}\t{doc_id},0.5\n".encode())
        for doc_id, term in enumerate(sorted(indexed_terms, key=str.encode))
    ]
    content = b"".join(line for _, line in lines)
    offsets = sorted(
        {
            0,
            len(content),
            *data.draw(st.lists(st.integers(0, len(content)), max_size=4)),
        }
    )
    key_ranges = sorted(
        (term.encode(), exclusive_upper_bound(term.encode())) for term in query_terms
    )
    chunks = [
        b"".join(SortedFile(CountingFile(content)).pieces(*split, key_ranges))
        for split in zip(offsets, offsets[1:])
    ]
    assert b"".join(chunks) == b"".join(
        line for term, line in lines if term in query_terms
    )


def test_lookup_reads_small_fraction_of_one_file(spark, tmp_path, monkeypatch):
    postings = spark.range(1_000_000).selectExpr(
        "concat('t', id % 50000) AS term", "id AS doc_id", "id / 7 AS weight"
    )
    text_output.write_inverted_index(postings, str(tmp_path / "index"), 4, n_docs=20)
    opened_files = []

    def spy_sorted_file(file):
        opened_files.append(CountingFile(file.read()))
        return SortedFile(opened_files[-1])

    monkeypatch.setattr(index_files, "SortedFile", spy_sorted_file)
    reader = IndexReader(IndexFolder(str(tmp_path / "index")))
    weight_filter = GreaterThan(("weight",), 1.0)
    assert reader.pushFilters(
        [In(("term",), ("t4", "t49")), weight_filter, EqualTo(("term",), "t49")]
    ) == [weight_filter]
    assert (
        sum(
            batch.num_rows
            for split in reader.partitions()
            for batch in reader.read(split)
        )
        == 20
    )
    (file,) = opened_files
    assert file.n_read < 64_000 < file.size() / 100


def test_lookup_without_layout_requires_success_marker_and_searches_all_files(
    spark, tmp_path
):
    path = write_files(
        tmp_path / "index",
        {"part-00000": "fox\t1,0.5\nhen\t2,1.0E-4", "part-00001": "ant\tx y,0.0\n"},
    )
    assert cli.main(["lookup", path, "fox"]) == 1
    write_files(tmp_path / "index", {"_SUCCESS": ""})
    assert (
        cli.main(["lookup", path, "Hen ant", "fo", "--output", str(tmp_path / "found")])
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "found"))) == [
        ("ant", "x\ty", 0.0),
        ("hen", "2", 1e-4),
    ]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_hot_term_is_written_in_few_sorted_chunks(spark, tmp_path, monkeypatch, kind):
    chunk_counts = spy_row_counts(monkeypatch, text_output, "_with_sorted_pieces")
    postings = spark.range(-10_000, 20_000).selectExpr(
        "if(id % 100 = 0, string(id % 7), 'the') AS term",
        f"{kind}(id) AS doc_id",
        "0.5D AS weight",
    )
    with settings(spark, LARGE_DATA_CONF):
        text_output.write_inverted_index(
            postings.repartition(5), str(tmp_path / "index"), 2
        )
    assert chunk_counts[0] < 300 + 60
    sorted_postings = sorted((term, int(doc_id)) for term, doc_id, _ in rows(postings))
    expected = [
        [
            f"{term}\t{n},0.5"
            for term, n in sorted_postings
            if zlib.crc32(term.encode()) % 2 == part
        ]
        for part in (0, 1)
    ]
    assert read_output_files(tmp_path / "index") == expected
