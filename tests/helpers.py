"""Shared test utilities and synthetic data generators."""

import io
import random
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weftline.plans.sizing import TASK_ROWS_SETTING

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    TASK_ROWS_SETTING: "40",
}
EDGES_SCHEMA = "src bigint, dst bigint"
SETS_SCHEMA = "id bigint, tokens array<bigint>"
TEXTS_SCHEMA = "doc_id bigint, text string"


@contextmanager
def settings(spark, overrides):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def frame(spark, data, schema):
    """Create a JVM-backed DataFrame from literal rows via Arrow, which is much faster than a Python-backed one."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def rows(df):
    """Collect rows as tuples sorted ascending with nulls first, converting arrays to tuples."""
    tuples = (
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in df.collect()
    )
    return in_order(tuples)


def in_order(records):
    """Sort tuples in ascending order with nulls first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df):
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def spy_row_counts(monkeypatch, target, name):
    """Patch function ``name`` on ``target`` and return a list that records the row count of each result."""
    row_counts, original = [], getattr(target, name)

    def record_row_count(*args, **kwargs):
        df = original(*args, **kwargs)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(target, name, record_row_count)
    return row_counts


def at(hours):
    """Return the timestamp ``hours`` hours after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def timestamps_to_hours(df):
    """Convert each timestamp column to an offset in hours, the inverse of :func:`at`."""
    ts_cols = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {
            name: (unix_micros(name) - int(at(0).timestamp() * 1e6)) / 3.6e9
            for name in ts_cols
        }
    )


def write_files(directory: Path, contents):
    """Create ``directory`` and write text files to it, preserving line endings."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def read_output_files(directory: Path):
    """Return the lines of each part file, ordered by file name."""
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(directory.glob("part-*"))
    ]


def random_graph(seed, n_vertices, n_edges):
    """Generate edges with a hub, duplicates, self-loops, null endpoints and ids that collide in their low 32 bits."""
    rng = random.Random(seed)
    ids = [vertex // 2 - 2 + (vertex % 2 << 32) for vertex in range(n_vertices)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(n_edges)]
    hub_edges = [
        rng.sample([ids[3], neighbour], 2)
        for neighbour in rng.sample(ids, n_vertices // 3)
    ]
    return (
        edges
        + edges[:3]
        + [tuple(edge) for edge in hub_edges]
        + [(900, 900), (None, 901), (ids[0], None)]
    )


def random_collections(seed, n_records=70):
    """Generate two collections with near and exact duplicates, a frequent token, duplicate ids and edge cases."""
    rng = random.Random(seed)
    originals = [
        rng.sample(range(1, 60), rng.choice([1, 2, 3, 5, 8, 20])) for _ in range(14)
    ]

    def make_variant():
        sampled_tokens = [
            token for token in rng.choice(originals) if rng.random() < 0.9
        ]
        return (
            sampled_tokens
            + rng.sample(range(60), rng.choice([0, 0, 1, 2]))
            + [0] * (rng.random() < 0.3)
        )

    edge_cases = [(200, None), (201, []), (202, [None]), (203, [5, 5, None, 7])]
    copies = [(300 + i, originals[0]) for i in range(8)]
    return [
        [(rng.randrange(n_records), make_variant()) for _ in range(n_records)]
        + edge_cases
        + copies * 2
        for _ in "rs"
    ]
