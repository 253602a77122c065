"""Test that each built-in query with a SQL equivalent returns the same rows and has an efficient physical plan."""

from importlib import import_module

import pytest

from tests.comparison import assert_same_rows, connect
from tests.helpers import get_physical_plan
from weftline.queries.registry import QUERIES

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, stored_plans, name):
    folder = f"{data_dir}/sf0.001"
    result = QUERIES[name](spark, folder)
    assert_same_rows(result.toArrow(), connect(folder), SQL_STATEMENTS[name])
    plans = "".join([*stored_plans, get_physical_plan(result)])
    assert [operator for operator in UNWANTED_OPERATORS if operator in plans] == []


def test_scans_prune_unused_columns(spark, data_dir, capsys):
    QUERIES["vertex_degrees"](spark, f"{data_dir}/sf0.001").explain("formatted")
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in capsys.readouterr().out
    QUERIES["document_frequency"](spark, f"{data_dir}/sf0.001").explain("formatted")
    assert "ReadSchema: struct<text:string>" in capsys.readouterr().out


def test_term_filter_is_pushed_down_to_published_files(spark, data_dir, capsys):
    QUERIES["tf_idf_table"](spark, f"{data_dir}/sf0.001").where("term = 'fox'").explain(
        "formatted"
    )
    assert "EqualTo(term,fox)" in capsys.readouterr().out
