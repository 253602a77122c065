"""Tests for the WARC archive format, deterministic output and commit protocol."""

import gzip
import hashlib
import io
import random
import re

import pytest
from pyspark.errors import PySparkException

from tests.helpers import frame, rows
from tests.llm import brute_force
from tests.llm.samples import PAGES_SCHEMA, documents, random_prose
from weftline.llm import shards, warc, warc_records

SITE_PAGES = [
    (
        n * 3,
        f"http://made.up/{n}",
        "<p>copy" if n % 3 == 0 else f"<p>{random_prose(n, 80)}",
    )
    for n in range(90)
]
EMPTY_SHA1 = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def archives(folder):
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def test_pages_round_trip_with_duplicates_as_revisits_of_max_id(
    spark, tmp_path, any_size
):
    warc.write_warc(documents(spark, SITE_PAGES, PAGES_SCHEMA), str(tmp_path / "out"))
    expected = []
    for page_id, url, html in SITE_PAGES:
        record_fields = (
            ("revisit", 261, None)
            if html == "<p>copy" and page_id != 261
            else ("response", None, html.encode())
        )
        expected.append(
            (
                page_id,
                url,
                len(html.encode()),
                warc_records.sha1_base32(html.encode()),
                *record_fields,
            )
        )
    records_df = warc.read_warc(spark, str(tmp_path / "out"))
    columns = [
        "page_id",
        "url",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert rows(records_df.select(columns)) == expected
    response_df = records_df.where("page_id = 261").select("record_id")
    assert rows(records_df.select("refers_to_record").dropna().distinct()) == rows(
        response_df
    )


def test_records_for_random_pages_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    payloads = [
        None,
        "",
        "a",
        "é",
        "ab",
        *(random_prose(seed, 5) for seed in range(40)),
    ]
    pages = [
        (page_id, "http://made.up", rng.choice(payloads))
        for page_id in rng.sample(range(-300, 300), 120)
    ]
    warc.write_warc(
        documents(spark, pages, PAGES_SCHEMA),
        str(tmp_path / "out"),
        min_revisit_bytes=2,
    )
    records_df = warc.read_warc(spark, str(tmp_path / "out"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert rows(records_df.select(columns)) == brute_force.archive_records(
        pages, min_revisit_bytes=2
    )


def test_large_payloads_are_read_in_small_batches():
    pages = [{"payload": bytes(1_500_000)}] * 5 + [{"payload": None}] * 3
    assert list(map(len, warc._batch_pages(iter(pages)))) == [2, 2, 4]


def test_restored_pages_match_input(spark, tmp_path, any_size):
    pages = [
        *SITE_PAGES,
        SITE_PAGES[1],
        (None, "http://x.test", "<p>copy"),
        (1, "http://x.test", ""),
        (2, "http://x.test", None),
    ]
    warc.write_warc(documents(spark, pages, PAGES_SCHEMA), str(tmp_path / "out"))
    assert rows(warc.restore_pages(spark, str(tmp_path / "out"))) == rows(
        frame(spark, pages, PAGES_SCHEMA).fillna("")
    )


def test_files_are_sorted_size_limited_deterministic_and_in_manifest(spark, tmp_path):
    write_options = {"n_shards": 3, "file_bytes": 4000}
    manifest_df = warc.write_warc(
        frame(spark, SITE_PAGES, PAGES_SCHEMA).coalesce(1),
        str(tmp_path / "a"),
        **write_options,
    )
    warc.write_warc(
        frame(spark, SITE_PAGES[::-1], PAGES_SCHEMA).repartition(5),
        str(tmp_path / "b"),
        **write_options,
    )
    files = archives(tmp_path / "a")
    assert files == archives(tmp_path / "b")
    assert {name[:12] for name in files} == {
        "pages-000000",
        "pages-000001",
        "pages-000002",
    }
    assert len(files) > 6 and max(map(len, files.values())) <= 4000
    expected_manifest = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert rows(manifest_df.select("file", "n_bytes", "sha256")) == expected_manifest

    decompressed = gzip.decompress(b"".join(files.values()))
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert list(map(int, re.findall(rb"\nPage-ID: (\d+)", decompressed))) == [
        page[0] for page in SITE_PAGES
    ]


def test_handles_nulls_duplicates_header_injection_and_large_payloads(spark, tmp_path):
    # Simulate header injection through both the payload and the URL.
    forged_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [
        (None, None, None),
        (1, "http://a/é b\r\nX: y", ""),
        *[(2, "u", forged_headers)] * 2,
        (3, "", "x" * 3_000_000),
    ]
    warc.write_warc(documents(spark, pages, PAGES_SCHEMA), str(tmp_path / "out"))
    records_df = warc.read_warc(spark, str(tmp_path / "out"))
    assert rows(
        records_df.select("page_id", "url", "record_type", "refers_to", "payload_bytes")
    ) == [
        (None, "about:blank", "revisit", 1, 0),
        (1, "http://a/%C3%A9%20b%0D%0AX:%20y", "response", None, 0),
        (2, "u", "response", None, len(forged_headers)),
        (2, "u", "revisit", 2, len(forged_headers)),
        (3, "about:blank", "response", None, 3_000_000),
    ]
    assert rows(records_df.where("page_id = 1").select("payload_digest")) == [
        (EMPTY_SHA1,)
    ]
    assert records_df.select("record_id").distinct().count() == 5


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")]
    warc.write_warc(
        frame(spark, pages, PAGES_SCHEMA), str(tmp_path / "out"), min_revisit_bytes=3
    )
    assert rows(
        warc.read_warc(spark, str(tmp_path / "out"))
        .select("page_id", "refers_to")
        .dropna()
    ) == [(3, 4)]


def test_read_rejects_corrupt_record():
    record = gzip.decompress(
        warc_records.build_warcinfo_record("name", "2025-03-01T00:00:00Z")
    )
    with pytest.raises(ValueError, match="damaged"):
        list(
            warc_records.read_pages(
                io.BytesIO(record.replace(b"software", b"hardware"))
            )
        )


def test_failed_job_commits_nothing(spark, tmp_path):
    def write_files(folder):
        with folder.create("first.bin") as stream:
            stream.write(b"whole")
        return spark.range(1).selectExpr(
            "int(raise_error('stopped for the test')) AS n"
        )

    with pytest.raises(PySparkException, match="stopped for the test"):
        shards.commit_shards(spark, str(tmp_path / "out"), write_files)
    with pytest.raises(FileNotFoundError, match="never committed"):
        warc.read_warc(spark, str(tmp_path / "out"))


def test_task_retries_leave_one_complete_file(spark, tmp_path):
    def write_files(folder):
        with pytest.raises(OSError), folder.create("only.bin") as stream:
            stream.write(b"half")
            raise OSError("lost for the test")
        assert not (tmp_path / "out" / "only.bin").exists()
        for _ in range(2):
            with folder.create("only.bin") as stream:
                stream.write(b"whole")
        return spark.range(1)

    shards.commit_shards(spark, str(tmp_path / "out"), write_files)
    assert sorted(file.name for file in (tmp_path / "out").iterdir()) == [
        "manifest.parquet",
        "only.bin",
    ]
    assert (tmp_path / "out" / "only.bin").read_bytes() == b"whole"


def test_handles_empty_input(spark, tmp_path):
    warc.write_warc(documents(spark, [], PAGES_SCHEMA), str(tmp_path / "out"))
    assert rows(warc.read_warc(spark, str(tmp_path / "out"))) == []
