"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines are within one edit if deleting at most one character from each, at the same position, makes them
equal. Each deletion variant is hashed with its position, so all lines sharing a key are within the edit
distance limit, and each only needs comparing with the earliest. This avoids all-pairs comparison in a group.

A line has as many variants as characters, and nearly all of them are unique. Variants are therefore
generated coarse to fine: a whole span is deleted first, and the deletions inside that span are emitted
only if another line has the same remainder. This pruning introduces no false negatives.

Only built-in Spark functions are used.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    first,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from weftline.llm.keys import (
    KEY_COLUMNS,
    join_findings,
    digest,
    bloom_join,
    with_row_key,
)
from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot, advance_snapshot, snapshot

# The number of refinement levels from a whole line down to single characters.
_LEVELS = 3
# Segment lengths are rounded down to a multiple of this, so that most lines need keys for only one length.
_SEGMENT_STEP = 4


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 10) -> DataFrame:
    """Deduplicate lines across the corpus, returning ``doc_id, text, n_lines, n_exact, n_near`` per row.

    Texts are split on line feeds, and lines are ordered by document and then by line number. A line is
    removed if it equals an earlier input line, or if both have at least ``min_chars`` characters and are
    within a Levenshtein distance of ``max_edits``. Each edit beyond the first multiplies the cost of
    processing a near-duplicate candidate by its length.

    Blank lines are always kept and are not counted, and a null text stays null. Rows with the same id and
    text are treated as copies of one document and are not deduplicated against each other. Texts and lines
    are compared in full, without truncation.
    """
    return _remove_duplicate_lines(docs, max_edits, min_chars).select(
        "doc_id", "text", "n_lines", "n_exact", "n_near"
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 10, min_words: int = 1
) -> DataFrame:
    """Apply :func:`dedup_lines` to the texts in ``docs``, dropping documents reduced to under ``min_words`` words.

    Documents with no lines removed are kept regardless of length.
    """
    has_min_words = (
        size(
            split(btrim("text", lit(string.whitespace)), r"[\x20\x09-\x0D]+", min_words)
        )
        >= min_words
    )
    should_keep = expr("n_exact + n_near = 0") | (
        expr("n_exact + n_near < n_lines") & has_min_words
    )
    retained_docs = _remove_duplicate_lines(docs, max_edits, min_chars).where(
        should_keep
    )
    return retained_docs.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    docs = with_row_key(docs)
    annotated_docs = join_findings(
        docs.drop("text"), _find_duplicate_lines(docs, max_edits, min_chars), "left"
    )
    annotated_docs = annotated_docs.withColumn(
        "lines", split(coalesce("row.text", lit("")), "\n")
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), concat("exact", "near")
    )
    deduped_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return annotated_docs.select(
        "doc_id",
        "row",
        when(col("exact").isNull(), col("row.text"))
        .otherwise(deduped_text)
        .alias("text"),
        size(F.filter("lines", _is_not_blank)).cast("bigint").alias("n_lines"),
        zeroifnull(array_size("exact")).cast("bigint").alias("n_exact"),
        zeroifnull(array_size("near")).cast("bigint").alias("n_near"),
    )


def _is_not_blank(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _find_duplicate_lines(docs: DataFrame, max_edits: int, min_chars: int) -> Snapshot:
    """Return the line numbers of the ``exact`` and ``near`` duplicates in each document that has any."""
    lines = docs.select(
        *KEY_COLUMNS, posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = lines.where(_is_not_blank(col("line"))).withColumn(
        "n_chars", F.length("line")
    )
    segments = when(
        col("n_chars") >= min_chars,
        _segment_keys(col("line"), col("n_chars"), max_edits),
    )
    position = struct(*KEY_COLUMNS, "number").alias("place")
    occurrences = snapshot(
        lines.select(
            position, digest("line").alias("digest"), segments.alias("segments")
        )
    )
    distinct_lines = snapshot(
        occurrences.frame.groupBy("digest").agg(
            F.min("place").alias("first"),
            count("*").alias("n"),
            first("segments").alias("segments"),
        )
    )

    repeated_lines = distinct_lines.frame.where("n > 1").drop("segments")
    repeated_occurrences = lookup(
        occurrences.frame.drop("segments"), repeated_lines, "digest", load="n"
    )
    duplicates = repeated_occurrences.where("place != first").select(
        "place.*", lit(True).alias("is_exact")
    )
    if max_edits:
        near_duplicates = _find_near_duplicates(
            _find_candidate_lines(docs, distinct_lines.frame), max_edits
        )
        duplicates = duplicates.union(near_duplicates.select("place.*", lit(False)))
    duplicates_by_doc = snapshot(
        duplicates.groupBy(*KEY_COLUMNS).agg(
            collect_set(when(col("is_exact"), col("number"))).alias("exact"),
            collect_set(when(~col("is_exact"), col("number"))).alias("near"),
        )
    )
    occurrences.release()
    distinct_lines.release()
    return duplicates_by_doc


def _segment_keys(line: Column, n_chars: Column, max_edits: int) -> Column:
    """Return segment hashes to use as blocking keys.

    Two lines within ``max_edits`` edits share a key, because at least one of ``max_edits + 1`` segments is unchanged.
    """

    def hash_segments(width: Column) -> Column:
        shifts = range(-max_edits, max_edits + 1)
        inner_hashes = [
            xxhash64(lit(index), substring(line, index * width + shift + 1, width))
            for index in range(1, max_edits)
            for shift in shifts
        ]
        return array(
            xxhash64(lit(0), left(line, width)),
            xxhash64(lit(-1), right(line, width)),
            *inner_hashes,
        )

    base_width, min_width = (
        (length / ((max_edits + 1) * _SEGMENT_STEP)).cast("int") * _SEGMENT_STEP
        for length in (n_chars, n_chars - max_edits)
    )
    return array_distinct(
        when(base_width == min_width, hash_segments(base_width)).otherwise(
            concat(hash_segments(base_width), hash_segments(min_width))
        )
    )


def _shared(df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys = df.groupBy("key").agg(count("*").alias("n")).where("n > 1")
    return lookup(df, duplicate_keys, "key", "semi", load="n")


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> Snapshot:
    """Return ``place, line`` for the first occurrence of each line that shares a segment with another."""
    positions = _shared(
        distinct_lines.select("first.*", explode("segments").alias("key"))
    )
    candidate_docs = bloom_join(
        docs,
        snapshot(
            positions.groupBy(*KEY_COLUMNS).agg(collect_set("number").alias("numbers"))
        ),
    )
    lines = candidate_docs.withColumn("lines", split("text", "\n")).withColumn(
        "number", explode("numbers")
    )
    line = col("lines")[col("number")]
    return snapshot(
        lines.select(
            struct(*KEY_COLUMNS, "number").alias("place"), line.alias("line")
        ).distinct()
    )


def _find_near_duplicates(lines: Snapshot, max_edits: int) -> DataFrame:
    """Given distinct lines, return the ``place`` of each one within ``max_edits`` edits of an earlier line."""
    variants = _deletion_variants(lines, max_edits)
    first_by_key = (
        variants.frame.groupBy("key")
        .agg(F.min("place").alias("first"), count("*").alias("n"))
        .where("n > 1")
    )
    matches = (
        lookup(variants.frame, first_by_key, "key", load="n")
        .where("place != first")
        .select("place", "first")
    )
    pairs = lookup(advance_snapshot(variants, matches.distinct()), lines, "place")
    text_pairs = lookup(pairs, lines.select(first="place", earlier="line"), "first")
    return _verify_edit_distance(text_pairs, max_edits).select("place")


def _deletion_variants(lines: Snapshot, max_edits: int) -> Snapshot:
    """Return ``place, key`` for every deletion variant that could match another line.

    In intermediate rows, ``key`` hashes the text already processed and ``piece`` holds the remainder. The last
    deletion is at one of ``width`` positions in ``piece``, which has ``width - 1`` characters if nothing is deleted.
    """
    fragments = lines.spread().select(
        "place", lit(0).cast("bigint").alias("key"), col("line").alias("piece")
    )
    for _ in range(max_edits - 1):
        deletions = fragments.withColumn(
            "at", expr("explode(sequence(0, length(piece)))")
        )
        deletions = deletions.withColumn(
            "rest", expr("explode(sequence(at, least(at + 1, length(piece))))")
        )
        fragments = deletions.selectExpr(
            "place",
            "xxhash64(key, left(piece, at)) AS key",
            "substr(piece, rest + 1) AS piece",
        )
    fragments = fragments.withColumn("n_chars", F.length("piece"))
    fragments = fragments.withColumn(
        "width", expr("explode(sequence(greatest(n_chars, 1), n_chars + 1))")
    )

    variants = snapshot(_delete_spans(fragments, _LEVELS))
    for remaining_levels in reversed(range(1, _LEVELS)):
        variants = advance_snapshot(
            variants, _delete_spans(_shared(variants.frame), remaining_levels)
        )
    return variants


def _delete_spans(fragments: DataFrame, n_levels: int) -> DataFrame:
    """Emit one variant per deleted span of ``piece``. Spans shrink to single characters in ``n_levels`` steps."""
    spans = (
        fragments.withColumn("step", ceil(F.pow("width", 1 - 1 / n_levels)).cast("int"))
        .withColumn("head", expr("explode(sequence(0, width - 1, step))"))
        .withColumn("tail", expr("greatest(width - head - step, 0)"))
    )
    return spans.selectExpr(
        "place",
        "xxhash64(key, width, left(piece, head), substr(piece, n_chars - tail + 1)) AS key",
        "substr(piece, head + 1, n_chars - head - tail) AS piece",
        "n_chars - head - tail AS n_chars",
        "width - head - tail AS width",
    )


def _verify_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Keep the pairs where ``line`` is within ``max_edits`` edits of ``earlier``.

    The common prefix and suffix are stripped first to keep the Levenshtein distance cheap on long lines.
    """
    line, earlier = col("line"), col("earlier")

    def common_affix_length(
        take_affix: Callable[[Column, Column], Column], max_length: Column
    ) -> Column:
        def extend_match(length: Column, step: Column) -> Column:
            is_match = (step <= max_length - length) & (
                take_affix(line, length + step) == take_affix(earlier, length + step)
            )
            return when(is_match, length + step).otherwise(length)

        return aggregate(
            lit([1 << power for power in reversed(range(31))]), lit(0), extend_match
        )

    with_affixes = (
        pairs.withColumn("shorter", least(F.length(line), F.length(earlier)))
        .withColumn("head", explode(array(common_affix_length(left, col("shorter")))))
        .withColumn(
            "tail",
            explode(array(common_affix_length(right, col("shorter") - col("head")))),
        )
    )
    trimmed_lines = [
        expr(f"substr({name}, head + 1, length({name}) - head - tail)")
        for name in ("line", "earlier")
    ]
    return with_affixes.where(levenshtein(*trimmed_lines) <= max_edits)
