"""Find benchmark passages in training documents using a positional inverted index.

The index consists of a postings table and a term count table. A search selects each phrase's rarest terms, fetches
their posting lists in a single scan, and materialises them. It then shifts each list by the term's offset in the
phrase, intersects the lists, and verifies the candidate positions against the document text.

Postings are partitioned by document, so building them needs no shuffle and frequent words cause no skew.
:func:`write_index` persists them for reuse. A one-off search materialises only the posting lists it needs.

Words are runs of digits, letters and non-ASCII characters. Only A to Z are lowercased.
Only built-in Spark functions are used.
"""

import string
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from weftline.functions.arrays import with_pushdown_barrier
from weftline.llm.keys import (
    KEY_COLUMNS,
    join_findings,
    bloom_join,
    with_row_key,
    split_by_bloom_filter,
    sortable_id,
)
from weftline.llm.shards import commit_table
from weftline.plans.joins import lookup, pair_join
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, advance_snapshot, snapshot

# Java's regex engine uses a lookup table for explicitly listed characters, which is several times faster than ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
# Sentinel appended to every document. The position of its posting equals the document's word count.
_END_TOKEN = ""
# Maximum number of terms to push down as a filter, which lets the postings reader skip the pages of other terms.
_MAX_SEEKS = 64
# Minimum stride, in words, between the document chunks used to verify matches.
_CHUNK_WORDS = 64


@dataclass(frozen=True)
class PositionalIndex:
    """Inverted index of ``postings`` (hashed ``term``, document, ``position``) and ``term_counts`` (``term, n``)."""

    postings: DataFrame
    term_counts: DataFrame


def build_positional_index(docs: DataFrame) -> PositionalIndex:
    """Build a lazy index of all words in ``docs``. It is recomputed from the text on every read."""
    words = posexplode_outer(
        concat(_extract_words("text"), array(lit(_END_TOKEN)))
    ).alias("position", "word")
    term = xxhash64(_lowered(col("word"))).alias("term")
    postings = (
        with_row_key(docs)
        .select("doc_id", "_tie", words)
        .select(term, "doc_id", "_tie", "position")
    )
    return PositionalIndex(postings, _count_terms(postings))


def write_index(docs: DataFrame, path: str) -> None:
    """Write the index of ``docs`` to a new directory. Postings files are sorted by term; counts are written last."""
    commit_table(
        build_positional_index(docs).postings.sortWithinPartitions("term"),
        f"{path}/postings",
    )
    commit_table(
        _count_terms(docs.sparkSession.read.parquet(f"{path}/postings")),
        f"{path}/term_counts",
    )


def read_index(spark: SparkSession, path: str) -> PositionalIndex:
    """Read an index written by :func:`write_index`. Fails if the index is incomplete."""
    return PositionalIndex(
        spark.read.parquet(f"{path}/postings"),
        spark.read.parquet(f"{path}/term_counts"),
    )


def find_phrases(
    docs: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    n_lists: int = 2,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return ``doc_id, item_id, start, positions`` for each occurrence of a phrase (``item_id, text``).

    The words must appear in order, with at most ``slop`` intervening words in total. ``positions`` holds
    the earliest matching positions. An empty phrase matches nothing, and duplicate rows count once.
    ``index`` is an optional prebuilt index of ``docs``. ``n_lists`` is the number of rarest terms whose
    posting lists are intersected; it affects performance only.
    """
    windows = _windows(phrases, width=None)
    matches, postings = _search(docs, index, windows, slop, n_lists)
    postings.release()
    item_matches = pair_join(matches, windows.select("phrase", "item_id"), "phrase")
    return item_matches.select(
        "doc_id", "item_id", col("positions")[0].alias("start"), "positions"
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    n_lists: int = 2,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return a contamination report with ``doc_id, n_words, n_hit, items`` for every row of ``docs``.

    Each sliding window of ``window`` words in a benchmark item (``item_id, text``) is matched as in
    :func:`find_phrases`; a shorter item is matched in full. ``n_hit`` counts the document's words in any
    match, and ``items`` holds the distinct ids of the matched items as sorted strings. An item with a
    null id counts towards ``n_hit`` but is not listed. Duplicate rows each get the same result. Texts are
    never truncated, and a null text is treated as empty.
    """
    windows = _windows(benchmark, window)
    matches, postings = _search(docs, index, windows, slop, n_lists, with_ends=True)

    hit_positions = matches.frame.select(
        *KEY_COLUMNS, explode("positions").alias("position")
    )
    item_matches = pair_join(
        matches.distinct(*KEY_COLUMNS, "phrase"),
        windows.select("phrase", "item_id"),
        "phrase",
    )
    findings = (
        hit_positions.unionByName(item_matches.drop("phrase"), allowMissingColumns=True)
        .groupBy(*KEY_COLUMNS)
        .agg(
            size(collect_set("position")).alias("n_hit"),
            sort_array(collect_set(col("item_id").cast("string"))).alias("items"),
        )
    )
    report = join_findings(
        postings.frame.where(col("term") == _end_term()), findings, "left"
    ).select(
        "doc_id",
        col("position").cast("bigint").alias("n_words"),
        zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        coalesce("items", array().cast("array<string>")).alias("items"),
    )
    return advance_snapshot(postings, report).frame


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`contamination` finds no match."""
    matches, postings = _search(
        docs, index, _windows(benchmark, window), slop, n_lists=2
    )
    contaminated_keys = advance_snapshot(
        postings, matches.frame.select(*KEY_COLUMNS).distinct()
    )
    candidates, clean_docs = split_by_bloom_filter(
        with_row_key(docs).select(*KEY_COLUMNS, "row"), contaminated_keys
    )
    return (
        join_findings(candidates, contaminated_keys, "anti")
        .union(clean_docs)
        .select("row.*")
    )


def _extract_words(text_column: str) -> Column:
    return regexp_extract_all(coalesce(text_column, lit("")), lit(_WORD_PATTERN), 0)


def _lowered(word: Column) -> Column:
    """Lowercase A to Z only, using the much faster ``lower`` for pure ASCII words."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == F.length(word), lower(word)).otherwise(translated)


def _end_term() -> Column:
    return xxhash64(lit(_END_TOKEN))


def _count_terms(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(count("*").alias("n"))


def _windows(items: DataFrame, width: int | None) -> Snapshot:
    """Return distinct ``item_id, phrase, words`` per window or full text, with the maximum length as ``longest``."""
    if width is not None and width < 1:
        raise ValueError("a window must have at least one word")
    windows = items.select(
        "item_id", transform(_extract_words("text"), _lowered).alias("words")
    ).where("size(words) > 0")
    if width:
        starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
        windows = windows.withColumn(
            "words",
            explode(transform(starts, lambda pos: F.slice("words", pos, width))),
        )
    distinct_windows = windows.select(
        "item_id", xxhash64("words").alias("phrase"), "words"
    ).distinct()
    return snapshot(distinct_windows, longest=zeroifnull(F.max(size("words"))))


def _search(
    docs: DataFrame,
    index: PositionalIndex | None,
    windows: Snapshot,
    slop: int,
    n_lists: int,
    with_ends: bool = False,
) -> tuple[Snapshot, Snapshot]:
    """Return all matches (``KEY_COLUMNS, doc_id, phrase, positions``) and the fetched postings."""
    if slop < 0 or n_lists < 1:
        raise ValueError("slop must not be negative and n_lists must be positive")
    index = index or build_positional_index(docs)
    phrases = windows.distinct("phrase", "words")
    probes = _select_rarest_terms(index.term_counts, phrases, n_lists)
    postings = snapshot(_fetch_postings(index.postings, probes, with_ends))
    stride = max(windows.metrics["longest"] + slop, _CHUNK_WORDS)
    intersection = _intersect_postings(postings, probes, n_lists, slop)
    candidates = snapshot(
        intersection.withColumn("origin", col("start") - col("start") % stride)
    )
    chunks = _pieces(docs, candidates, stride + windows.metrics["longest"] + slop)
    candidate_chunks = lookup(candidates, phrases, "phrase").join(
        chunks.hint("merge"), [*KEY_COLUMNS, "origin"]
    )
    return (
        advance_snapshot(candidates, _verify_candidates(candidate_chunks, slop)),
        postings,
    )


def _select_rarest_terms(
    term_counts: DataFrame, phrases: Snapshot, n_lists: int
) -> Snapshot:
    """Select the rarest terms of each ``phrase`` as ``probes``, dropping phrases with a term not in the index."""
    terms = phrases.frame.select(
        "phrase", posexplode(transform("words", lambda word: xxhash64(word)))
    )
    terms = terms.toDF("phrase", "offset", "term")
    counts = lookup(
        terms,
        lookup(term_counts, terms.select("term").distinct(), "term", "semi"),
        "term",
        "left",
    )
    rarest = top_k(counts.fillna(0, "n"), ["phrase"], ["n", "offset"], n_lists)
    probes = rarest.groupBy("phrase").agg(
        sort_array(collect_list(struct("n", "offset", "term"))).alias("probes")
    )
    return snapshot(probes.where(col("probes")[0]["n"] > 0))


def _fetch_postings(
    postings: DataFrame, probes: Snapshot, with_ends: bool
) -> DataFrame:
    """Fetch the postings of all probe terms, plus the end-of-document postings if ``with_ends`` is set.

    Postings are never shuffled, regardless of the number of terms. The result may include Bloom filter false positives.
    """
    needed = probes.frame.select(explode("probes.term").alias("term")).distinct()
    terms = snapshot(
        needed.union(needed.sparkSession.range(0, 1, 1, 1).select(_end_term()))
        if with_ends
        else needed
    )
    if terms.n_rows <= _MAX_SEEKS:
        filtered = postings.where(
            reduce(
                or_,
                (col("term") == row.term for row in terms.frame.collect()),
                lit(False),
            )
        )
    else:
        filtered, _ = split_by_bloom_filter(postings, terms, "term")
    return filtered.select("*", sortable_id("doc_id"))


def _intersect_postings(
    postings: Snapshot, phrases: Snapshot, n_lists: int, slop: int
) -> DataFrame:
    """Intersect the probes' offset-adjusted posting lists and return candidate ``KEY_COLUMNS, phrase, start`` rows."""
    slack = explode(sequence(lit(0), lit(slop)))

    def probe_at(rank: int) -> Column:
        return element_at("probes", least(lit(rank + 1), size("probes")))

    def with_probe_term(rank: int) -> Snapshot:
        return phrases.view(lambda df: df.withColumn("term", probe_at(rank)["term"]))

    def filter_postings(rank: int) -> Snapshot:
        return postings.view(
            lambda df: split_by_bloom_filter(df, with_probe_term(rank), "term")[0].drop(
                "doc_id"
            )
        )

    first_matches = pair_join(
        filter_postings(0), with_probe_term(0), "term"
    ).withColumn("slack", slack)
    start = col("position") - probe_at(0)["offset"] - col("slack")
    candidates = first_matches.select(
        *KEY_COLUMNS, "phrase", "probes", start.alias("start")
    ).where("start >= 0")
    for rank in range(1, n_lists):
        posting = {
            "term": probe_at(rank)["term"],
            "position": col("start") + probe_at(rank)["offset"] + col("slack"),
        }
        expected = candidates.withColumn("slack", slack).withColumns(posting)
        matched = expected.join(
            filter_postings(rank).frame.hint("merge"),
            [*KEY_COLUMNS, "position", "term"],
            "semi",
        )
        candidates = matched.select(candidates.columns)
    return candidates.drop("probes")


def _pieces(docs: DataFrame, candidates: Snapshot, length: int) -> DataFrame:
    """Extract a chunk of ``length`` words at each candidate origin, as ``KEY_COLUMNS, doc_id, origin, piece``."""
    origins_by_doc = snapshot(
        candidates.frame.groupBy(*KEY_COLUMNS).agg(
            collect_set("origin").alias("origins")
        )
    )

    def slice_chunks(words: Column) -> Column:
        return transform(
            "origins",
            lambda pos: struct(
                pos, transform(F.slice(words, pos + 1, length), _lowered)
            ),
        )

    # The outer transform ensures each document is tokenised once rather than once per chunk.
    chunks = inline(
        flatten(transform(array(_extract_words("text")), slice_chunks))
    ).alias("origin", "piece")
    candidate_docs = bloom_join(with_row_key(docs).drop("row"), origins_by_doc)
    return candidate_docs.select(*KEY_COLUMNS, "doc_id", chunks).dropDuplicates(
        [*KEY_COLUMNS, "origin"]
    )


def _verify_candidates(candidates: DataFrame, slop: int) -> DataFrame:
    """Keep the candidates whose ``words`` appear in order in their ``piece``, beginning at ``start``."""

    def match_next(acc: Column, pos: Column) -> Column:
        is_next_word = get("piece", pos - col("origin")) == get("words", size(acc))
        return when(is_next_word, array_append(acc, pos)).otherwise(acc)

    span = sequence("start", col("start") + size("words") + (slop - 1))
    aligned = with_pushdown_barrier(
        candidates, "positions", aggregate(span, array().cast("array<int>"), match_next)
    )
    matches = aligned.where(
        "size(positions) = size(words) AND get(positions, 0) = start"
    )
    return matches.select(*KEY_COLUMNS, "doc_id", "phrase", "positions").distinct()
