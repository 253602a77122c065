"""Run a batch of search queries against a corpus.

``docs`` has ``doc_id`` and ``terms``; ``searches`` has a unique ``search_id`` and ``text``. Terms that
appear in no query are filtered out during the corpus scan, before any shuffle. On a large
corpus, a query is not joined to all postings of a common term unless they can all be hits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    asc_nulls_first,
    avg,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    row_number,
    sequence,
    size,
    when,
    zeroifnull,
)

from weftline.functions import text
from weftline.functions.arrays import elements
from weftline.functions.numbers import (
    DECIMAL_PLACES,
    jaccard,
    pruning_bound,
    round_score,
)
from weftline.operators.text import index
from weftline.plans import sizing
from weftline.plans.joins import adaptive_lookup, lookup, pair_join
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, snapshot

_ROUNDING = 10.0**-DECIMAL_PLACES


def ranked_search(docs: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """Return ``search_id, rank, doc_id, n_matched, score``: each query's top ``k`` documents by summed TF-IDF weight."""
    query_terms = snapshot(_search_terms(searches))
    counts = snapshot(
        index.count_mentions(
            _filter_by_terms(index.term_mentions(docs), query_terms), "term", "doc_id"
        )
    )
    return _rank_documents(
        counts.view(
            lambda _: index.compute_tf_idf_weights(
                counts, index.corpus_size(docs).scalar()
            )
        ),
        query_terms,
        k,
    )


def bm25_search(
    docs: DataFrame, searches: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return ``search_id, rank, doc_id, score``: each query's top ``k`` by BM25. Records sharing an id are one document."""
    query_terms = snapshot(_search_terms(searches))
    lengths = snapshot(
        docs.groupBy("doc_id").agg(F.sum(size("terms")).alias("length")),
        mean=avg("length"),
    )
    matches = _filter_by_terms(index.document_terms(docs), query_terms)
    counts = snapshot(matches.groupBy("term", "doc_id").agg(count("*").alias("tf")))

    df, tf = col("df"), col("tf")
    idf = log(1 + (lengths.n_rows - df + 0.5) / (df + 0.5))
    saturation = (
        (k1 + 1)
        * tf
        / (tf + k1 * (1 - b + b * col("length") / (lengths.metrics["mean"] or 1.0)))
    )
    postings = lookup(
        lookup(counts, lengths, "doc_id"),
        counts.grouped("term", df=count("*")),
        "term",
        load="df",
    )
    return _rank_documents(
        counts.view(lambda _: postings.withColumn("weight", idf * saturation)),
        query_terms,
        k,
    ).drop("n_matched")


def boolean_search(docs: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``search_id, doc_id`` for documents with every term of ``text`` and none of ``without_text``."""
    required = array_distinct(text.terms("text"))
    excluded = array_distinct(text.terms("without_text"))
    term_lists = searches.select(
        "search_id",
        size(required).alias("n_wanted"),
        concat(required, excluded).alias("all"),
    )
    query_terms = snapshot(
        elements(term_lists.where("n_wanted > 0"), "all", "term").select(
            "search_id",
            "n_wanted",
            "term",
            (col("index") < col("n_wanted")).alias("is_wanted"),
        )
    )
    postings = snapshot(
        _filter_by_terms(index.document_terms(docs), query_terms)
        .select("term", "doc_id")
        .distinct()
    )
    rarest_terms = _select_rarest_term(
        query_terms.where("is_wanted"), postings.grouped("term", n=count("*"))
    )
    candidates = pair_join(
        postings, rarest_terms.select("search_id", "term"), "term"
    ).drop("term")
    return (
        adaptive_lookup(
            adaptive_lookup(candidates, query_terms, "search_id"),
            postings,
            ["term", "doc_id"],
            "semi",
        )
        .groupBy("search_id", "doc_id")
        .agg(
            (bool_and("is_wanted") & (count("*") == F.max("n_wanted"))).alias("is_hit")
        )
        .where("is_hit")
        .select("search_id", "doc_id")
    )


def phrase_search(docs: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``search_id, doc_id, n_matches, first_pos`` for exact phrase matches within a record.

    Each phrase is anchored on its rarest term, and a candidate span is extracted at every occurrence of it.
    The spans are then joined to the phrases on the full term sequence.
    """
    phrases = snapshot(searches.select("search_id", text.terms("text").alias("phrase")))
    query_terms = snapshot(
        elements(
            phrases.frame.withColumn("length", size("phrase")), "phrase", "term"
        ).drop("phrase")
    )
    frequencies = (
        _filter_by_terms(index.document_terms(docs), query_terms)
        .groupBy("term")
        .agg(count("*").alias("n"))
    )
    anchors = lookup(
        _select_rarest_term(query_terms, frequencies).withColumnRenamed(
            "index", "before"
        ),
        phrases,
        "search_id",
    )
    anchors = snapshot(
        anchors, before=F.max("before"), after=F.max(col("length") - col("before"))
    )
    max_before, max_after = (anchors.metrics[side] or 0 for side in ("before", "after"))

    # Limit each occurrence's context to the largest window that the phrases can require.
    context_start = greatest(col("index") - max_before, lit(0))
    context = F.slice("terms", context_start + 1, max_before + max_after).alias(
        "context"
    )
    occurrences = elements(docs, "terms", "term").select(
        "doc_id", "term", "index", context
    )
    pos = col("index") - col("before") + 1
    span = F.slice("context", greatest(pos - context_start, lit(1)), col("length"))
    candidate_spans = (
        adaptive_lookup(
            occurrences, anchors.distinct("term", "before", "length"), "term"
        )
        .where(pos > 0)
        .groupBy("doc_id", "before", "length", span.alias("phrase"))
        .agg(count("*").alias("n"), F.min(pos).alias("pos"))
    )
    return (
        pair_join(candidate_spans, anchors, ["phrase", "before", "length"])
        .groupBy("search_id", "doc_id")
        .agg(F.sum("n").alias("n_matches"), F.min("pos").alias("first_pos"))
    )


def spelling_suggestions(
    docs: DataFrame, searches: DataFrame, threshold: float = 0.3, k: int = 3
) -> DataFrame:
    """Return ``unknown_term, rank, suggestion, sim, df``: indexed terms similar to out-of-vocabulary query terms.

    Terms are compared by the Jaccard similarity of their character trigrams. A match requires a minimum
    overlap, so prefix filtering can exclude the unknown term's most frequent trigrams from the join.
    """
    bound = pruning_bound(threshold)
    vocabulary = snapshot(index.document_frequency(docs))
    unknown_terms = lookup(
        _search_terms(searches).select("term").distinct(),
        vocabulary.select("term"),
        "term",
        "anti",
    )
    query_trigrams = snapshot(
        _explode_trigrams(unknown_terms)
        .select("triple", "term", "n")
        .toDF("triple", "unknown_term", "n_asked")
    )
    vocab_trigrams = snapshot(
        adaptive_lookup(
            _explode_trigrams(vocabulary.frame),
            query_trigrams.distinct("triple"),
            "triple",
            "semi",
        )
    )

    suffix_size = row_number().over(
        Window.partitionBy("unknown_term").orderBy(desc("n_terms"), "triple")
    )
    ranked = lookup(
        query_trigrams, vocab_trigrams.grouped("triple", n_terms=count("*")), "triple"
    ).withColumn("rest", suffix_size)
    sizes = col("n"), col("n_asked")
    n_shared = size(
        array_intersect(
            text.letter_triples("unknown_term"), text.letter_triples("suggestion")
        )
    )
    scores = (
        pair_join(
            vocab_trigrams,
            ranked.where(col("rest") >= bound * col("n_asked")),
            "triple",
        )
        .where(least("rest", "n") >= bound / (1 + bound) * sum(sizes))
        .groupBy("unknown_term", col("term").alias("suggestion"), "df")
        .agg(jaccard(n_shared, *map(F.max, sizes)).alias("sim"))
        .where(col("sim") >= threshold)
    )
    top_suggestions = top_k(
        scores, ["unknown_term"], [desc("sim"), desc("df"), "suggestion"], k
    )
    return top_suggestions.select("unknown_term", "rank", "suggestion", "sim", "df")


def search_expansion(
    docs: DataFrame, searches: DataFrame, n_documents: int = 10, k: int = 5
) -> DataFrame:
    """Return ``search_id, rank, term, score``: the highest-weighted non-query terms in each query's top documents."""
    query_terms = snapshot(_search_terms(searches))
    postings = snapshot(index.tf_idf(docs).select("term", "doc_id", "weight"))
    top_docs = snapshot(
        _rank_documents(
            snapshot(_filter_by_terms(postings, query_terms)), query_terms, n_documents
        ).select("search_id", "doc_id")
    )
    top_doc_postings = lookup(postings, top_docs.distinct("doc_id"), "doc_id", "semi")
    scores = (
        pair_join(top_doc_postings, top_docs, "doc_id")
        .groupBy("search_id", "term")
        .agg(F.sum("weight").alias("score"))
    )
    expansion_terms = lookup(scores, query_terms, ["search_id", "term"], "anti")
    return _top_k_per_search(expansion_terms, "term", k).select(
        "search_id", "rank", "term", "score"
    )


def _search_terms(searches: DataFrame) -> DataFrame:
    return elements(searches, array_distinct(text.terms("text")), "term").select(
        "search_id", "term"
    )


def _filter_by_terms(rows: DataFrame | Snapshot, query_terms: Snapshot) -> DataFrame:
    return lookup(rows, query_terms.distinct("term"), "term", "semi")


def _select_rarest_term(
    query_terms: Snapshot, frequencies: DataFrame | Snapshot
) -> DataFrame:
    """Return the row of each query's term with the lowest ``n``, preferring terms absent from the corpus."""
    with_frequency = lookup(query_terms, frequencies, "term", "left")
    return top_k(with_frequency, ["search_id"], [asc_nulls_first("n"), "term"], 1).drop(
        "n", "rank"
    )


def _top_k_candidates(postings: Snapshot, query_terms: Snapshot, k: int) -> DataFrame:
    """Return ``search_id, doc_id`` for all top-``k`` candidates, using MaxScore pruning (Turtle and Flood, 1995).

    Each term's top ``k`` documents are included, and the k-th sets a score threshold. Any other document is
    matched on its term with the highest upper bound, and only if the remaining terms could raise it to the threshold.
    """
    weight = col("weight")
    top_postings = top_k(
        postings.frame, ["term"], [desc(round_score(weight)), "doc_id"], k
    ).groupBy("term")
    term_bounds = top_postings.agg(
        collect_list("doc_id").alias("doc_ids"),
        F.max(weight).alias("most"),
        when(count("*") == k, F.min(weight)).otherwise(0).alias("least"),
    )
    query_bounds = lookup(query_terms, term_bounds, "term")

    query_window = Window.partitionBy("search_id")
    remaining_bound = F.sum("most").over(
        query_window.orderBy("most", "term").rowsBetween(Window.unboundedPreceding, -1)
    )
    score_threshold = (
        F.max("least").over(query_window)
        - (count("*").over(query_window) + 1) * _ROUNDING
    )
    weight_ranges = query_bounds.withColumns(
        {
            "weaker": remaining_bound,
            "needed": score_threshold - remaining_bound,
            "top": col("most") + _ROUNDING,
        }
    )
    buckets = explode(sequence(_weight_bucket("needed"), _weight_bucket("top"))).alias(
        "band"
    )
    probes = weight_ranges.where("weaker > 0 AND needed <= top").select(
        "search_id", "term", "needed", buckets
    )
    matches = pair_join(
        postings.select("*", _weight_bucket("weight").alias("band")),
        probes,
        ["term", "band"],
    )
    seeds = query_bounds.select("search_id", explode("doc_ids").alias("doc_id"))
    return seeds.union(
        matches.where("weight >= needed").select("search_id", "doc_id")
    ).distinct()


def _weight_bucket(weight: str) -> Column:
    """Bucket weights by powers of sqrt(2), so that a lower bound on weight can be part of a join key."""
    return floor(2 * log2(greatest(weight, lit(_ROUNDING))))


def _rank_documents(postings: Snapshot, query_terms: Snapshot, k: int) -> DataFrame:
    """Rank documents per query. Pruning takes several passes, so it runs only if a plain join could exceed task capacity."""
    spark = query_terms.frame.sparkSession
    postings = postings.select("term", "doc_id", "weight")
    (max_queries_per_term,) = (
        query_terms.frame.groupBy("term")
        .count()
        .agg(zeroifnull(F.max("count")))
        .first()
    )
    if postings.n_rows * max_queries_per_term <= sizing.parallelism(
        spark
    ) * sizing.max_rows_per_task(spark):
        hits = pair_join(postings, query_terms, "term")
    else:
        postings = snapshot(postings.frame)
        candidate_terms = adaptive_lookup(
            _top_k_candidates(postings, query_terms, k), query_terms, "search_id"
        )
        hits = adaptive_lookup(candidate_terms, postings, ["term", "doc_id"])
    scores = hits.groupBy("search_id", "doc_id").agg(
        count("*").cast("int").alias("n_matched"), F.sum("weight").alias("score")
    )
    return _top_k_per_search(scores, "doc_id", k).select(
        "search_id", "rank", "doc_id", "n_matched", "score"
    )


def _top_k_per_search(scores: DataFrame, tie_break: str, k: int) -> DataFrame:
    return top_k(
        scores.withColumn("level", round_score("score")),
        ["search_id"],
        [desc("level"), tie_break],
        k,
    )


def _explode_trigrams(terms: DataFrame) -> DataFrame:
    with_trigrams = terms.withColumn("triples", text.letter_triples("term")).withColumn(
        "n", size("triples")
    )
    return elements(with_trigrams, "triples", "triple").drop("triples", "index")
