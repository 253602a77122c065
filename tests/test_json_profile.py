"""Test JSON profiling. The malformed inputs are synthetic."""

import json
import random
from collections import Counter

from tests.comparison import connect
from tests.helpers import frame, rows
from weftline import cli
from weftline.operators.tables import json_profile
from weftline.operators.tables.json_profile import profile_json
from weftline.queries import upkeep
from weftline.sources.store import TableStore

EVENTS_SCHEMA = "event_id bigint, props string"
FIELD_NAMES = ["a", "A", "b", "a.b", "b[]", "", " ", '"[{', "\\", "é", "😀", "ｚ"]
SCALARS = {
    "string": ["", "x", '{"a": [1]}', "\\", "]", "12", "null"],
    "number": [0, -1, 1.5, 1e300, 10**50],
    "boolean": [True, False],
    "null": [None],
}
MALFORMED_JSON = [
    *[
        "",
        " ",
        "nul",
        "NaN",
        "-Infinity",
        "01",
        "1.",
        "[1,]",
        "{'a': 1}",
        '"a\tb"',
        '"\\x"',
        "\ufeff1",
        "/**/1",
        "\f1",
    ],
    *['{"a": 1} x', "{}{}", "1 2", "1,2", "[1]]", "1]", "[1", '"a', '1,"x"]'],
    *['{"a": 1, "a": 1}', '[{"b": {"c": 1, "\\u0063": 2}}]'],
]


def random_value(rng, path, path_types, depth=0):
    """Generate a random JSON value, appending each of its (path, type) pairs to ``path_types``."""
    json_type = rng.choice([*SCALARS, *["object", "array"] * max(4 - depth, 0)])
    path_types.append((path, json_type))
    if json_type == "object":
        names = rng.sample(FIELD_NAMES, rng.randrange(4))
        return {
            name: random_value(rng, f"{path}.{name}", path_types, depth + 1)
            for name in names
        }
    if json_type == "array":
        return [
            random_value(rng, f"{path}[]", path_types, depth + 1)
            for _ in range(rng.randrange(4))
        ]
    return rng.choice(SCALARS[json_type])


def profile_texts(spark, texts):
    return profile_json(
        frame(spark, enumerate(texts), EVENTS_SCHEMA).repartition(3), "props"
    )


def test_profiles_all_paths_and_types_without_fallback(spark, monkeypatch):
    rng = random.Random(5)
    texts = []
    n_values = Counter()
    n_rows = Counter()
    for i in range(400):
        value = random_value(rng, "$", path_types := [])
        texts.append(
            f" {json.dumps(value, ensure_ascii=i % 2, indent=i % 3 or None)}\r\n"
        )
        n_values.update(path_types)
        n_rows.update(set(path_types))
    snapshots = []
    original_snapshot = json_profile.snapshot
    monkeypatch.setattr(
        json_profile,
        "snapshot",
        lambda df: snapshots.append(original_snapshot(df)) or snapshots[-1],
    )
    assert rows(profile_texts(spark, texts).paths) == sorted(
        (*key, n, n_rows[key]) for key, n in n_values.items()
    )
    assert snapshots[0].n_rows == 0


def test_colliding_paths_count_each_row_once(spark):
    paths = profile_texts(spark, ['{"a.b": 1, "a": {"b": 2}}'] * 2).paths
    assert rows(paths) == [
        ("$", "object", 2, 2),
        ("$.a", "object", 2, 2),
        ("$.a.b", "number", 4, 2),
    ]


def test_json_exceeding_variant_limits_is_not_malformed(spark):
    nested_texts = ["[" * depth + "]" * depth for depth in (900, 1200)]
    long_texts = ["9" * 5000, '{"%s": 1e999}' % ("k" * 60_000)]
    profile = profile_texts(
        spark, [*nested_texts, *long_texts, '[{"\\ud800": 1, "\\ud801": 2}]']
    )
    expected = {
        ("$" + "[]" * depth, "array"): 1 + (depth < 900) + (depth == 0)
        for depth in range(1200)
    }
    expected |= {
        ("$", "number"): 1,
        ("$", "object"): 1,
        ("$." + "k" * 60_000, "number"): 1,
    }
    expected |= {("$[]", "object"): 1, ("$[].?", "number"): 2}
    assert {row[:2]: row[2] for row in rows(profile.paths)} == expected
    assert rows(profile.malformed) == []


def test_malformed_rows_are_counted_and_quarantined_with_reason(spark, tmp_path):
    source_path = str(tmp_path / "events")
    store_path = str(tmp_path / "store")
    frame(
        spark, enumerate([*MALFORMED_JSON, None, "null"]), EVENTS_SCHEMA
    ).write.parquet(source_path)
    assert cli.main(["profile-json", source_path, "props", store_path]) == 0
    latest_version = TableStore(spark, store_path).latest()
    n = len(MALFORMED_JSON)
    assert rows(latest_version.read("paths")) == [
        ("$", "malformed", n, n),
        ("$", "missing", 1, 1),
        ("$", "null", 1, 1),
    ]
    quarantined = rows(latest_version.read("quarantine"))
    assert [row[:2] for row in quarantined] == list(enumerate(MALFORMED_JSON))
    assert (
        all(reason for *_, reason in quarantined)
        and "repeats a name" in quarantined[-1][2]
    )


def test_empty_input_returns_empty_profile(spark):
    assert [rows(df) for df in profile_texts(spark, [])] == [[], []]


def test_event_props_profile_counts_every_event(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    key_counts_sql = "SELECT '$.' || name, count(*) FROM (SELECT unnest(json_keys(props)) AS name FROM events) GROUP BY ALL"
    expected = (
        connect(folder)
        .sql(f"SELECT '$', count(*) FROM events UNION ALL {key_counts_sql}")
        .fetchall()
    )
    assert set(
        rows(upkeep.event_props_profile(spark, folder).groupBy("path").sum("n_rows"))
    ) >= set(expected)
