"""Exact all-pairs cosine similarity of TF-IDF vectors, using prefix filtering.

Terms are grouped into bands by increasing document frequency. Let ``rest`` be the suffix norm of a unit
vector: its norm over a given band and all later ones. By Cauchy-Schwarz, those bands add at most
``a_rest * b_rest`` to a dot product. Only the prefix bands, where that product is large, need to be joined,
which excludes common terms. Vectors stay in long format, and identical ones are deduplicated first.

The number of document pairs that share one term by chance is quadratic in the corpus size. A bitmap
filter prunes most of them inside the join, before they are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sqrt,
)

from weftline.functions.arrays import group_fingerprint
from weftline.functions.numbers import pruning_bound, round_score
from weftline.plans.joins import (
    expand_unordered_pairs,
    lookup,
    pair_join,
    filter_by_keys,
)
from weftline.plans.snapshots import Snapshot, snapshot

_BANDS_PER_DOUBLING = 4
# Extend the joined prefix by this margin, so that one term shared by chance is not enough to
# make a pair a candidate.
_MARGIN = 0.125
# Indices of the 64-bit words in a document's bitmaps.
_WORDS = range(4)
_BITMAPS = [f"{kind}{word}" for kind in ("held", "heavy") for word in _WORDS]


def similar_documents(postings: DataFrame, threshold: float) -> DataFrame:
    """Return ``doc_a, doc_b, cosine`` for all ``doc_a < doc_b`` whose rounded cosine is at least ``threshold``."""
    bound = pruning_bound(threshold)
    band = floor(log2("df") * _BANDS_PER_DOUBLING).alias("band")
    # Partition by document so that partial aggregation reduces per-document sums before the shuffle.
    banded = snapshot(
        postings.where("weight > 0")
        .select("doc_id", "term", "weight", band)
        .repartition("doc_id")
    )
    vector_groups = snapshot(
        _group_identical_vectors(banded), largest_group=F.max("n_copies")
    )
    representatives = vector_groups.where("doc_id = first_id")

    suffix_bound = bound * (1 - _MARGIN)
    candidates = snapshot(
        _candidate_pairs(
            snapshot(_prefix_postings(banded, representatives, suffix_bound)),
            bound,
            suffix_bound,
        )
    )
    similar_pairs = (
        _compute_cosines(candidates, banded)
        .where(round_score("cosine") >= threshold)
        .select("a_key", "b_key", "cosine")
    )
    identical_pairs = representatives.frame.where("n_copies > 1").select(
        "doc_id", "doc_id", lit(1.0)
    )
    members = vector_groups.select(key="first_id", id="doc_id")
    pairs = expand_unordered_pairs(
        similar_pairs.union(identical_pairs),
        members,
        vector_groups.metrics["largest_group"] or 0,
    )
    return pairs.toDF("doc_a", "doc_b", "cosine")


def _group_identical_vectors(banded: Snapshot) -> DataFrame:
    """Map each ``doc_id`` to the lowest id with the same vector (``first_id``) and the group size (``n_copies``)."""
    digests = banded.grouped("doc_id", digest=group_fingerprint("term", "weight"))
    groups = digests.grouped("digest", first_id=F.min("doc_id"), n_copies=count("*"))
    return lookup(digests, groups, "digest", load="n_copies").drop("digest")


def _prefix_postings(
    banded: Snapshot, documents: Snapshot, min_suffix_norm: float
) -> DataFrame:
    """Return the postings of ``documents`` where ``rest >= min_suffix_norm``, with the norm (``length``) and bitmaps.

    Each term is hashed to a bit. ``held`` sets the bits of all terms, and ``heavy`` those that each contribute
    at least the fraction ``floor`` of the squared norm. ``floor`` is chosen so that the heavy bits cover most of it.
    """
    doc_window = Window.partitionBy("doc_id")
    squared_norm = expr("sum(weight * weight)")
    bit = pmod(F.hash("term"), lit(64 * len(_WORDS)))
    with_norms = (
        lookup(banded, documents.select("doc_id"), "doc_id", "semi")
        .withColumns({"bit": bit, "total": squared_norm.over(doc_window)})
        .withColumn(
            "rest",
            sqrt(squared_norm.over(doc_window.orderBy(desc("band"))) / col("total")),
        )
        .withColumn(
            "share",
            squared_norm.over(doc_window.orderBy("bit").rangeBetween(0, 0))
            / col("total"),
        )
        .withColumn(
            "place", dense_rank().over(doc_window.orderBy(desc("share"), "bit"))
        )
        # Exclude the two highest-weight bits, as they may be exactly the ones that a pair shares.
        .withColumn(
            "floor", expr("max_by(share, share * (place - 2))").over(doc_window)
        )
    )
    bitmaps = (
        expr(
            f"bit_or(if(bit div 64 = {word} AND {predicate}, shiftleft(1L, bit % 64), 0L))"
        ).over(doc_window)
        for predicate in ("true", "share >= floor")
        for word in _WORDS
    )
    with_bitmaps = with_norms.withColumns(
        {"length": sqrt("total"), **dict(zip(_BITMAPS, bitmaps))}
    )
    return with_bitmaps.where(col("rest") >= min_suffix_norm).drop(
        "band", "bit", "total", "share", "place"
    )


def _candidate_pairs(
    prefixes: Snapshot, bound: float, suffix_bound: float
) -> DataFrame:
    """Return the pairs that could reach ``bound`` if the unjoined bands contributed the full ``suffix_bound``."""

    def prefix_columns(postings: Snapshot, side: str) -> Snapshot:
        return postings.select(
            "term",
            **{
                f"{side}_{name}": name
                for name in prefixes.frame.columns
                if name != "term"
            },
        )

    # Side a has the larger suffix norm, so its square must reach ``suffix_bound``, which leaves fewer terms to join.
    joined = pair_join(
        prefix_columns(prefixes.where(expr("rest * rest") >= suffix_bound), "a"),
        prefix_columns(prefixes, "b"),
        "term",
    )
    shared_terms = (
        joined.where(col("a_rest") * col("b_rest") >= suffix_bound)
        .where("a_rest > b_rest OR (a_rest = b_rest AND a_doc_id < b_doc_id)")
        .where(
            _overlap_upper_bound("a", "b") * _overlap_upper_bound("b", "a") >= bound**2
        )
        .selectExpr(
            "least(a_doc_id, b_doc_id) AS a_key",
            "greatest(a_doc_id, b_doc_id) AS b_key",
            "a_length * b_length AS lengths",
            "a_weight",
            "b_weight",
        )
    )
    return (
        _summed_up(shared_terms)
        .where(col("cosine") + suffix_bound >= bound)
        .drop("cosine")
    )


def _overlap_upper_bound(own: str, other: str) -> Column:
    """Return an upper bound on the fraction of one document's squared norm from terms shared with the other."""
    n_missing = " + ".join(
        f"bit_count({own}_heavy{word} & ~{other}_held{word})" for word in _WORDS
    )
    return expr(f"greatest(1 - {own}_floor * ({n_missing}), 0D)")


def _compute_cosines(candidates: Snapshot, banded: Snapshot) -> DataFrame:
    a_postings = pair_join(
        banded.select("term", a_key="doc_id", a_weight="weight"), candidates, "a_key"
    )
    b_postings = filter_by_keys(
        banded.select("term", b_key="doc_id", b_weight="weight"),
        candidates.distinct("b_key"),
        "b_key",
    )
    return _summed_up(lookup(a_postings, b_postings, ["b_key", "term"]))


def _summed_up(shared_terms: DataFrame) -> DataFrame:
    pairs = shared_terms.groupBy("a_key", "b_key", "lengths")
    return pairs.agg(expr("sum(a_weight * b_weight) / lengths AS cosine"))
