"""Candidate generation for exact set similarity joins. None of these filters produces false negatives.

Tokens are ordered from rare to common. A pair is matched on its first shared token, where its overlap
is bounded by either set's suffix size (``rest``) from that token on. Prefix filtering therefore indexes a
set only under tokens with a large enough suffix, which excludes the common ones (Xiao, Wang, Lin and Yu, 2008).
Bitmap filters then reject most false positives among short sets. Long sets would saturate any bitmap, so their
prefixes are extended by a few tokens instead and must match that many more times (Wang, Li and Feng, 2012).

Sets are represented by their numbers and tokens by their hashes throughout. A hash collision can only add a
candidate.

Ranking a large vocabulary would shuffle every token of every set twice. Short sets gain little from ranking their
rare tokens, so those are ordered by hash alone. The few sets sharing a rare token are paired within one group.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    floor,
    inline,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from weftline.operators.sets.bitmaps import Bitmaps
from weftline.operators.sets.catalog import LEFT, RIGHT, SetCatalog
from weftline.plans import sizing
from weftline.plans.joins import lookup, pair_join
from weftline.plans.snapshots import Snapshot, snapshot

# A set's prefix is extended by this fraction of its required overlap.
_EXTENSION = 0.025
# Sets with more tokens than this have no bitmap.
_MAX_BITMAP_TOKENS = 128
# A token is rare if it occurs in at most this many sets.
_RARE_SETS = 32


def find_jaccard_candidates(
    catalog: SetCatalog,
    threshold: float,
    two_sided: bool = True,
    weights: Snapshot | None = None,
    condition: Column | None = None,
    period: str | None = None,
) -> DataFrame:
    """Return ``a_no, b_no`` for pairs of distinct sets whose Jaccard similarity may reach ``threshold``.

    Two-sided pairs list the left set first. ``weights`` optionally gives each ``token`` a positive ``weight``,
    along with its ``n_holders``. ``condition`` may reference the catalog's ``apart`` columns, prefixed ``a_`` and
    ``b_``, and must be symmetric. ``period`` optionally names one of them in which a pair may differ by at most 1.
    """

    def get_extension(size: Column) -> Column:
        return lit(0) if weights else floor(size * (_EXTENSION * threshold))

    def is_in_prefix(min_fraction: float, col_prefix: str = "") -> Column:
        size = col(f"{col_prefix}size")
        return col(f"{col_prefix}rest") + get_extension(size) >= min_fraction * size

    token_costs = _compute_token_costs(catalog, two_sided)
    skip_rare_ranking = (
        not weights
        and not token_costs.is_small
        and 2 * catalog.mean_size <= _MAX_BITMAP_TOKENS
    )
    if skip_rare_ranking:
        token_costs = token_costs.where(
            col("n_sets") > _RARE_SETS, n_rows=token_costs.metrics["n_common"]
        )
    prefixes = _build_index_entries(
        catalog, token_costs, weights, is_extended=not weights
    ).where(is_in_prefix(threshold))
    entries = snapshot(
        prefixes.where(col("is_ranked") | lit(skip_rare_ranking)),
        n_ranked=count_if("is_ranked"),
    )
    ranked = entries.where("is_ranked", n_rows=entries.metrics["n_ranked"])
    # The overlap must cover a larger fraction of the smaller set, so a shorter prefix is sufficient for it.
    smaller_fraction = 2 * threshold / (1 + threshold)
    smaller = prefix_columns(ranked.where(is_in_prefix(smaller_fraction)), "b")
    larger = prefix_columns(ranked, "a")
    join_keys = ["hash"]
    if two_sided:
        larger = larger.select("*", (col("a_side") == LEFT).alias("left_is_larger"))
        smaller = smaller.select("*", (col("b_side") == RIGHT).alias("left_is_larger"))
        join_keys.append("left_is_larger")
    if period:
        larger = larger.select("*", **{period: f"a_{period}"})
        shifted = (
            smaller.select("*", (col(f"b_{period}") + shift).alias(period))
            for shift in (-1, 0, 1)
        )
        smaller = reduce(Snapshot.union, shifted)
        join_keys.append(period)

    matches = pair_join(larger, smaller, join_keys)
    if skip_rare_ranking:
        rare_matches = _self_join_on_hash(entries.where("NOT is_ranked")).where(
            is_in_prefix(smaller_fraction, "b_")
        )
        if two_sided:
            rare_matches = rare_matches.where("a_side != b_side")
        if period:
            rare_matches = rare_matches.where(
                F.abs(col(f"a_{period}") - col(f"b_{period}")) <= 1
            )
        matches = matches.select(rare_matches.columns).union(rare_matches)

    a_no, b_no, a_size, b_size = map(col, ("a_set_no", "b_set_no", "a_size", "b_size"))
    is_ordered = (a_size > b_size) | ((a_size == b_size) & (a_no > b_no))
    may_qualify = _overlap_bound(catalog, get_extension(b_size)) >= threshold / (
        1 + threshold
    ) * (a_size + b_size)
    pairs = matches.where(may_qualify & is_ordered)
    if condition is not None:
        pairs = pairs.where(condition)
    needs_swap = col("a_side") == RIGHT
    by_pair = pairs.groupBy(
        when(needs_swap, b_no).otherwise(a_no).alias("a_no"),
        when(needs_swap, a_no).otherwise(b_no).alias("b_no"),
        get_extension(b_size).alias("extension"),
    )
    return by_pair.count().where("count > extension").select("a_no", "b_no")


def find_containment_candidates(catalog: SetCatalog, threshold: float) -> DataFrame:
    """Return ``a_no, b_no`` where the right set may contain at least a ``threshold`` fraction of the left set."""
    is_left = col("side") == LEFT
    shared = _build_index_entries(
        catalog, _compute_token_costs(catalog, True), None
    ).where("is_ranked")
    entries = snapshot(
        shared.where(~is_left | (col("rest") >= threshold * col("size")))
    )
    pairs = pair_join(
        prefix_columns(entries.where(~is_left), "b"),
        prefix_columns(entries.where(is_left), "a"),
        "hash",
    )
    candidates = pairs.where(_overlap_bound(catalog) >= threshold * col("a_size"))
    return candidates.select("a_set_no", "b_set_no").toDF("a_no", "b_no").distinct()


def prefix_columns(entries: Snapshot, prefix: str) -> Snapshot:
    """Prepend ``prefix`` to every column name except the join key ``hash``."""
    return entries.select(
        "hash",
        **{
            f"{prefix}_{name}": name for name in entries.frame.columns if name != "hash"
        },
    )


def _self_join_on_hash(entries: Snapshot) -> DataFrame:
    """Self-join on ``hash`` in one shuffle, prefixing the sides ``a`` and ``b``. Requires few entries per hash."""
    columns = entries.frame.drop("hash", "is_ranked").columns
    partitioned = entries.frame.repartition(
        sizing.tasks_for(entries.frame.sparkSession, entries.n_rows), "hash"
    )
    pairs = (
        partitioned.groupBy("hash")
        .agg(collect_list(struct(*columns)).alias("entries"))
        .where("size(entries) > 1")
    )
    for prefix in "ab":
        pairs = pairs.select(
            "*", inline("entries").alias(*(f"{prefix}_{name}" for name in columns))
        )
    return pairs.drop("entries")


def _token_hash() -> Column:
    return shiftright(xxhash64("token"), 32).cast("int").alias("hash")


def _compute_token_costs(catalog: SetCatalog, two_sided: bool) -> Snapshot:
    """Return ``hash, n_sets, cost`` for tokens that can produce a match, and for all ``n_common`` non-rare tokens."""
    n_sets = count("*")
    n_left = count_if(col("side") == LEFT)
    n_matches = n_left.cast("double") * (n_sets - n_left) if two_sided else n_sets - 1
    costs = (
        catalog.held_tokens()
        .groupBy(_token_hash())
        .agg(n_sets.alias("n_sets"), n_matches.alias("cost"))
    )
    is_common = col("n_sets") > _RARE_SETS
    return snapshot(
        costs.where((col("cost") > 0) | is_common), n_common=count_if(is_common)
    )


def _build_index_entries(
    catalog: SetCatalog,
    token_costs: Snapshot,
    weights: Snapshot | None,
    is_extended: bool = False,
) -> DataFrame:
    """Build one row of filter inputs per set and token, dropping tokens that ``token_costs`` shows cannot match.

    A token ``is_ranked`` if it appears in ``token_costs``. Unranked tokens are treated as the rarest.
    """
    tokens = catalog.held_tokens(by_set=token_costs.is_small, key="set_no")
    tokens = (
        lookup(tokens, weights, "token", load="n_holders")
        if weights
        else tokens.withColumn("weight", lit(1))
    )
    hashed = tokens.select("side", "set_no", *catalog.apart, "weight", _token_hash())
    ranked = lookup(hashed, token_costs, "hash", "left", load="n_sets")

    cost_desc_window = Window.partitionBy("set_no").orderBy(
        desc_nulls_last("cost"), "hash"
    )
    set_window = cost_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_bitmap = (
        count("*").over(set_window) <= _MAX_BITMAP_TOKENS if is_extended else lit(True)
    )
    entries = ranked.select(
        "hash",
        "cost",
        "side",
        "set_no",
        *catalog.apart,
        F.sum("weight")
        .over(cost_desc_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("rest"),
        F.sum("weight").over(set_window).alias("size"),
        F.min("weight").over(set_window).alias("lightest"),
        *(
            when(has_bitmap, agg.over(set_window)).alias(name)
            for name, agg in Bitmaps(catalog).aggregates().items()
        ),
    )
    return (
        entries.withColumn("is_ranked", col("cost").isNotNull())
        .where("cost > 0 OR NOT is_ranked")
        .drop("cost")
    )


def _overlap_bound(catalog: SetCatalog, n_earlier: Column | int = 0) -> Column:
    """Return an upper bound on a pair's overlap, given at most ``n_earlier`` shared tokens before the matched one."""
    bitmaps = Bitmaps(catalog)
    a_upper_bound = col("a_size") - col("a_lightest") * bitmaps.unshared("a", "b")
    b_upper_bound = col("b_size") - col("b_lightest") * bitmaps.unshared("b", "a")
    return least(
        least("a_rest", "b_rest") + n_earlier,
        "a_size",
        "b_size",
        a_upper_bound,
        b_upper_bound,
    )
