"""Tests for the file-based jobs, loaders and CLI. Malformed input lines are synthetic."""

import shutil
from math import log10

import pytest

from tests.helpers import read_output_files, rows, settings, write_files
from weftline import cli
from weftline.jobs import loading, validation
from weftline.sources import text_output

DOCUMENT_FILES = {
    "a.txt": "10 Fox hen\r\n\r\n2 fox  fox\r\n",
    "b.txt": " no id\n02 fox\nDOC-1 fox a\tb\n7\n  \nx\t,y hen",
}
EDGE_FILES = {
    "a.txt": "id src dst\n0 1 2\r\n +2 003 extra\nx 3 1\n\n",
    "b.txt": "1 1 3\n2 3 2\n3 2 1\n4 2\n5 1  2\n6 1 2\n",
}
R_FILES = {"r.txt": "10 7 8 \r\n2 1 2 3 4\n2 1 2 3\n3\n4 1,2\n\n"}
S_FILES = {"s.txt": "2 3 2 1 1\n-1 +7 08\n5 9223372036854775808\n6 1\t2\n7  1\n"}


def read_quarantine(spark, path):
    return rows(spark.read.parquet(str(path)).select("file_name", "line", "reason"))


def test_index_job_writes_index_and_quarantine(spark, tmp_path):
    output = tmp_path / "index"
    assert (
        cli.main(
            ["index", write_files(tmp_path / "in", DOCUMENT_FILES), str(output), "1"]
        )
        == 0
    )
    (lines,) = read_output_files(output)
    expected_keys = [
        "a\tb\tdoc-1",
        "fox\t02",
        "fox\t2",
        "fox\t10",
        "fox\tdoc-1",
        "hen\t10",
        "hen\tx ,y",
    ]
    assert [line.rpartition(",")[0] for line in lines] == expected_keys
    weights = {
        row[:2]: row[2]
        for row in rows(text_output.read_inverted_index(spark, str(output)))
    }
    assert weights["fox", "2"] == pytest.approx(2 * log10(6 / 4))
    assert weights["a\tb", "doc-1"] == pytest.approx(log10(6))
    assert weights["hen", "x\t,y"] == pytest.approx(log10(3))
    assert read_quarantine(spark, output / "_quarantine") == [
        ("b.txt", "  ", "blank"),
        ("b.txt", " no id", "no_id"),
    ]


def test_keep_empty_flag_indexes_empty_term(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.txt": "1 a  b \n"})
    output = str(tmp_path / "index")
    assert cli.main(["index", source, output, "0"]) == 1
    assert cli.main(["index", source, output, "1", "--keep-empty"]) == 0
    assert rows(text_output.read_inverted_index(spark, output)) == [
        ("", "1", 0.0),
        ("a", "1", 0.0),
        ("b", "1", 0.0),
    ]


def test_interrupted_job_leaves_no_output(spark, tmp_path):
    output = tmp_path / "out"
    with pytest.raises(KeyboardInterrupt), text_output.staged_output(
        spark, str(output)
    ) as staging_path:
        spark.range(3).selectExpr("string(id)").write.text(staging_path)
        assert not output.exists()
        raise KeyboardInterrupt
    assert list(tmp_path.iterdir()) == []


def test_relative_frequency_output_is_globally_sorted(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.txt": "a b a c\r\n\r\n", "b.txt": "B, 2nd c!\nsolo"}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert cli.main(["relative-frequency", source, str(tmp_path / "out")]) == 0
    part_files = read_output_files(tmp_path / "out")
    assert len(part_files) > 1
    assert sum(part_files, []) == [
        "a c 0.5",
        "a a 0.25",
        "a b 0.25",
        f"b c {2 / 3}",
        f"b a {1 / 3}",
    ]
    assert cli.main(["relative-frequency", source, str(tmp_path / "out")]) == 1


def test_count_cycles_prints_count_and_quarantines_invalid_lines(
    spark, tmp_path, capsys
):
    source = write_files(tmp_path / "in", EDGE_FILES)
    assert (
        cli.main(["count-cycles", source, "3", "--quarantine", str(tmp_path / "bad")])
        == 0
    )
    assert capsys.readouterr().out == "1\n"
    assert read_quarantine(spark, tmp_path / "bad") == [
        ("a.txt", "", "blank"),
        ("a.txt", "id src dst", "bad_number"),
        ("b.txt", "4 2", "too_few_fields"),
        ("b.txt", "5 1  2", "bad_number"),
    ]


def test_similarity_join_writes_pairs_and_quarantine(spark, tmp_path):
    r_path = write_files(tmp_path / "r", R_FILES)
    s_path = write_files(tmp_path / "s", S_FILES)
    assert (
        cli.main(["similarity-join", r_path, s_path, str(tmp_path / "out"), "0.5"]) == 0
    )
    assert sum(read_output_files(tmp_path / "out"), []) == [
        "(2,2)\t0.75",
        "(2,2)\t1.0",
        "(10,-1)\t1.0",
    ]
    assert len(read_quarantine(spark, tmp_path / "out" / "_quarantine")) == 5


def test_load_is_idempotent_across_source_directories(spark, tmp_path):
    table = loading.EdgeTable(spark, str(tmp_path / "store"))
    landing_dir = write_files(tmp_path / "in", {"a.txt": EDGE_FILES["a.txt"]})
    assert table.load(landing_dir) == 1
    assert table.load(write_files(tmp_path / "in", EDGE_FILES)) == 1
    assert table.load(str(shutil.copytree(landing_dir, tmp_path / "again"))) == 0
    table.compact()
    assert rows(table.read("edges")) == [
        (1, 2, 2),
        (1, 3, 1),
        (2, 1, 1),
        (2, 3, 1),
        (3, 1, 1),
        (3, 2, 1),
    ]
    assert table.read("quarantine").count() == 4
    with pytest.raises(loading.ChangedFileError):
        table.load(write_files(tmp_path / "other", {"a.txt": "0 8 9\n"}))


def test_load_rejects_changed_file_with_same_name_and_size(spark, tmp_path):
    table = loading.EdgeTable(spark, str(tmp_path / "store"))
    original_dir, changed_dir = (
        write_files(tmp_path / line[2], {"edges.txt": line})
        for line in ("0 1 2\n", "0 3 4\n")
    )
    with pytest.raises(loading.ChangedFileError):
        table.load([original_dir, changed_dir])
    assert table.load(original_dir) == 1
    with pytest.raises(loading.ChangedFileError, match="edges.txt"):
        table.load(changed_dir)
    assert rows(table.read("edges")) == [(1, 2, 1)]


def test_break_cycles_removes_only_cycle_edges(spark, tmp_path):
    source = write_files(
        tmp_path / "in", {"a.txt": "0 1 2\r\n0 2 1\n0 2 3\n0 3 3\nbad\n"}
    )
    output = str(tmp_path / "out")
    assert cli.main(["break-cycles", source, output, "--strict"]) == 1
    assert [cli.main(["break-cycles", source, output]) for _ in range(2)] == [0, 1]
    kept_edges, removed_edges = (
        rows(spark.read.parquet(f"{output}/{name}")) for name in ("kept", "removed")
    )
    assert sorted(kept_edges + removed_edges) == [
        (1, 2, True),
        (2, 1, True),
        (2, 3, False),
    ]
    assert [on_cycle for *_, on_cycle in removed_edges] == [True]


def test_load_handles_special_characters_in_file_names(spark, tmp_path):
    file_name = "50% a+b [1].txt"
    table = loading.DocumentTable(spark, str(tmp_path / "store"))
    table.load(
        write_files(
            tmp_path / "in", {file_name: "X1 Some  Text \n\n7\n", "empty.txt": ""}
        )
    )
    assert rows(table.read("documents")) == [
        (file_name, "7", ""),
        (file_name, "x1", "Some  Text "),
    ]


def test_loaded_files_are_tracked_per_join_side(spark, tmp_path):
    table = loading.SetTable(spark, str(tmp_path / "store"))
    source = write_files(tmp_path / "in", {"a.txt": "1 3 2 3\n"})
    assert [table.load(source, side) for side in "RSR"] == [1, 1, 0]
    assert rows(table.read("records")) == [("R", 1, (2, 3)), ("S", 1, (2, 3))]


def test_file_report_numbers_lines_across_input_splits(spark, tmp_path):
    source = write_files(
        tmp_path,
        {
            "long.txt": "0 1 2\n" * 700 + "oops\n" + "0 1 2\n" * 50 + "\n",
            "short.txt": "x\n",
        },
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert rows(
            validation.build_file_report(spark, source, "edges").drop("kind")
        ) == [
            ("long.txt", "blank", 1, 752),
            ("long.txt", "ok", 750, 1),
            ("long.txt", "too_few_fields", 1, 701),
            ("short.txt", "too_few_fields", 1, 1),
        ]


def test_query_command_writes_parquet_output(spark, data_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "vertex_degrees",
                f"{data_dir}/sf0.001",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
