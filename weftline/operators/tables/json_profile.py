"""Profile the paths and types in a column of JSON strings with an unknown schema.

A document is well formed if it is exactly one JSON value (RFC 8259) and no object in it has duplicate keys. Every
value, including containers, has a path: ``$`` for the root, then ``.name`` for an object member and ``[]`` for an
array element. Paths with the same string form are treated as one, and string values are never parsed further.

Documents are parsed as VARIANT and traversed breadth-first within each row, so only counts are shuffled.
Spark's parser has limits that JSON does not, such as 1,000 nesting levels or digits. Documents that it rejects
fall back to Python's parser, which also supplies the error message for malformed ones.
"""

import json
import sys
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    expr,
    flatten,
    greatest,
    lit,
    map_entries,
    md5,
    regexp_replace,
    schema_of_variant,
    sequence,
    size,
    split,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from weftline.functions.arrays import with_pushdown_barrier, elements
from weftline.functions.columns import named
from weftline.plans.snapshots import snapshot

MISSING = "missing"
MALFORMED = "malformed"

# Matches an unpaired surrogate escape, which VARIANT cannot represent.
_LONE_SURROGATE = r"(?i)\\ud[89ab]..(?!\\ud[c-f])|(?<![^\\]\\ud[89ab]..)\\ud[c-f]"
_ALL_BUT_BRACKETS = r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++'
_PYTHON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


class JsonProfile(NamedTuple):
    """``paths`` has ``path, json_type, n_values, n_rows``. ``malformed`` has the invalid rows, with a ``reason``."""

    paths: DataFrame
    malformed: DataFrame


def profile_json(rows: DataFrame, column: str) -> JsonProfile:
    """For each path and type in ``column``, count the values and the rows that contain at least one.

    The types are ``object``, ``array``, ``string``, ``number``, ``boolean`` and ``null``. A null input counts as
    one value of type ``missing`` at ``$``, and an invalid document as one of type ``malformed``.
    """
    documents = rows.select(struct("*").alias("row"), named(column).alias("text"))
    parsed = with_pushdown_barrier(documents, "value", _parse_variant(col("text")))
    needs_fallback = col("text").isNotNull() & col("value").isNull()
    path_types = when(col("text").isNull(), lit([f"{MISSING} $"])).otherwise(
        _walk(col("value"), col("text"))
    )
    native_results = parsed.where(~needs_fallback).select(path_types.alias("found"))

    fallback_udf = arrow_udf(_object_pairs_hook, "found array<string>, reason string")
    fallback_results = snapshot(
        parsed.where(needs_fallback).select("row", fallback_udf("text").alias("review"))
    ).frame
    malformed = fallback_results.where("review.reason IS NOT NULL").select(
        "row.*", "review.reason"
    )
    return JsonProfile(
        _profile_in_python(
            native_results.union(fallback_results.select("review.found"))
        ),
        malformed,
    )


def _parse_variant(text: Column) -> Column:
    """Parse ``text`` as a VARIANT, returning null on failure.

    Spark ignores trailing content after the first value. To detect it, the text is parsed as the first element of a
    two-element array. The second is a sentinel that the text cannot contain: its own digest.
    """
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    is_representable = ~text.contains("\\u") | ~text.rlike(_LONE_SURROGATE)

    def unwrap(pair: Column) -> Column:
        return when(
            try_variant_get(pair, "$[1]", "string") == sentinel,
            variant_get(pair, "$[0]", "variant"),
        )

    return when(is_representable, transform(array(wrapped), unwrap)[0])


def _walk(value: Column, text: Column) -> Column:
    """Return a ``"<type> <path>"`` entry for ``value`` and every value nested in it."""

    def visit_level(state: Column, _: Column) -> Column:
        next_level = flatten(transform(state["level"], _children))
        return _make_traversal_state(
            next_level,
            concat(state["found"], transform(state["level"], _describe_node)),
        )

    initial_state = _make_traversal_state(array(_make_node(lit("$"), value)), array())
    return aggregate(
        sequence(lit(0), _count_path_types(text)), initial_state, visit_level
    )["found"]


def _make_traversal_state(level: Column, found: Column) -> Column:
    node_schema = "struct<path: string, value: variant, members: map<string, variant>, items: array<variant>>"
    return struct(level, found).cast(
        f"struct<level: array<{node_schema}>, found: array<string>>"
    )


def _make_node(path: Column, value: Column) -> Column:
    members = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    return struct(
        path.alias("path"),
        value.alias("value"),
        members.alias("members"),
        items.alias("items"),
    )


def _children(node: Column) -> Column:
    path = node["path"]
    members = transform(
        map_entries(node["members"]),
        lambda member: _make_node(
            concat(path, lit("."), member["key"]), member["value"]
        ),
    )
    items = transform(
        node["items"], lambda item: _make_node(concat(path, lit("[]")), item)
    )
    return coalesce(members, items, array())


def _describe_node(node: Column) -> Column:
    scalar_types = create_map(
        *map(lit, ["STRING", "string", "BOOLEAN", "boolean", "VOID", "null"])
    )
    json_type = (
        when(node["members"].isNotNull(), "object")
        .when(node["items"].isNotNull(), "array")
        .otherwise(
            coalesce(scalar_types[schema_of_variant(node["value"])], lit("number"))
        )
    )
    return concat(json_type, lit(" "), node["path"])


def _count_path_types(text: Column) -> Column:
    """Return the maximum nesting depth of a well-formed JSON document."""

    def update_depths(depths: Column, bracket: Column) -> Column:
        current_depth = depths[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(current_depth, greatest(current_depth, depths[1]))

    brackets = split(regexp_replace(text, _ALL_BUT_BRACKETS, ""), "")
    return aggregate(brackets, lit([0, 0]), update_depths)[1]


def _profile_in_python(found: DataFrame) -> DataFrame:
    """Count values and rows per path and type.

    Each row's distinct entries are appended to its full list, so a single pass computes both counts.
    """
    with_length = with_pushdown_barrier(found, "found", col("found")).withColumn(
        "length", size("found")
    )
    exploded = elements(
        with_length, concat("found", array_distinct("found")), "finding"
    )
    counts = exploded.groupBy("finding").agg(
        expr("count_if(index < length) AS n_values"),
        expr("count_if(index >= length) AS n_rows"),
    )
    parts = split("finding", " ", 2)
    return counts.select(
        parts[1].alias("path"), parts[0].alias("json_type"), "n_values", "n_rows"
    )


def _object_pairs_hook(texts: pa.Array) -> pa.Array:
    results = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        try:
            value = json.loads(
                text.decode(),
                object_pairs_hook=_reject_constant,
                parse_int=float,
                parse_constant=_collect_path_types,
            )
            results.append({"found": _findings(value)})
        except (ValueError, RecursionError) as error:
            results.append({"found": [f"{MALFORMED} $"], "reason": str(error)})
    return pa.array(
        results, pa.struct({"found": pa.list_(pa.string()), "reason": pa.string()})
    )


def _reject_constant(members: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(unique_members := dict(members)) < len(members):
        raise ValueError("An object repeats a name")
    return unique_members


def _collect_path_types(constant: str) -> None:
    raise ValueError(f"{constant} is not a JSON number")


def _findings(root: Any) -> list[bytes]:
    nodes = [("$", root)]
    for path, value in nodes:
        if isinstance(value, dict):
            nodes.extend((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            nodes.extend((f"{path}[]", item) for item in value)
    return [
        f"{_PYTHON_TYPES[type(value)]} {path}".encode(errors="replace")
        for path, value in nodes
    ]


# Pickle the fallback parser by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
