"""Row keys and join helpers for tables whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from weftline.plans import sizing
from weftline.plans.snapshots import Snapshot, as_snapshot

KEY_COLUMNS = ["_id", "_tie"]
KEY_SCHEMA = "_id bigint, _tie bigint"

MAX_ID = 2**63 - 1

# Bit offsets into a key's hash. Each selects one bit to set in the key's 64-bit Bloom filter word.
_BLOOM_BIT_SHIFTS = (40, 46, 52, 58)
_BLOOM_KEYS_PER_WORD = 4


def sortable_id(id_column: str) -> Column:
    """Return the first of the ``KEY_COLUMNS``: the id, with nulls mapped to ``MAX_ID`` so they sort last."""
    return coalesce(col(id_column).cast("bigint"), lit(MAX_ID)).alias("_id")


def build_key_columns(id_column: str, *content_columns: str) -> list[Column]:
    """Build the ``KEY_COLUMNS``. Keys are never null, and are equal only for rows with the same id and content."""
    return [
        sortable_id(id_column),
        xxhash64(col(id_column).cast("bigint"), *content_columns).alias("_tie"),
    ]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS``, ``doc_id``, non-null ``text``, and the input as a ``row`` struct to avoid name clashes."""
    return docs.select(
        *build_key_columns("doc_id", "text"),
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        struct("*").alias("row"),
    )


def digest(content: Column | str) -> Column:
    """Return a 128-bit content hash, wide enough to make collisions negligible across trillions of values."""
    return struct(
        xxhash64(content).alias("high"), xxhash64(lit(1), content).alias("low")
    )


def join_findings(
    df: DataFrame,
    findings: DataFrame | Snapshot,
    how: str = "inner",
    on: list[str] = KEY_COLUMNS,
) -> DataFrame:
    """Sort-merge join ``df`` to at most one finding per row. Findings grow with the corpus, so are never broadcast.

    Only exact duplicate rows can create a hot key, which Spark's skew join handles.
    """
    return df.join(as_snapshot(findings).frame.hint("merge"), on, how)


def split_by_bloom_filter(
    df: DataFrame, findings: Snapshot, on: str = "_tie"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match a finding and rows that definitely do not.

    ``on`` is a column of 64-bit hashes. A Bloom filter of the findings' hashes is broadcast. Its size is capped at
    the per-task row limit; beyond that, more findings only increase the false positive rate.
    """
    n_words = min(
        findings.n_rows // _BLOOM_KEYS_PER_WORD + 1,
        sizing.max_rows_per_task(df.sparkSession),
    )
    word_index = pmod(on, lit(n_words)).alias("_word")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({on}, {shift}) & 63))"
            for shift in _BLOOM_BIT_SHIFTS
        )
    )
    bloom_filter = findings.frame.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.where(might_match).select(df.columns), joined.where(
        ~might_match
    ).select(df.columns)


def bloom_join(df: DataFrame, findings: Snapshot) -> DataFrame:
    """Run an inner :func:`join_findings`, using a Bloom filter to drop most unmatched rows before the shuffle."""
    return join_findings(split_by_bloom_filter(df, findings)[0], findings)
