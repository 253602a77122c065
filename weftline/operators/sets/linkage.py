"""Record linkage: build clusters, a merge tree or one-to-one matches from two collections' similar pairs.

These operators work on pairs of distinct sets and the members of those sets. Output size depends only on
the number of ids, so pairs between two groups of duplicates are never expanded.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from weftline.functions import kernels
from weftline.operators.graph.components import weak_components
from weftline.operators.graph.forests import spanning_forest
from weftline.operators.graph.structure import simple_edges
from weftline.operators.sets.catalog import LEFT, RIGHT, SetCatalog, union_sides
from weftline.operators.sets.similarity import similar_sets
from weftline.plans import sizing
from weftline.plans.joins import lookup
from weftline.plans.ranking import top_k, with_position
from weftline.plans.snapshots import Snapshot, snapshot

# Mutual-best matching continues while each pass eliminates more than this fraction of all similar pairs.
_WORTH_A_PASS = 0.05
_AS_PAIR = (
    f"if(side = '{LEFT}', id, partner) AS r_id",
    f"if(side = '{LEFT}', partner, id) AS s_id",
)


def cluster_by_similarity(r: DataFrame, s: DataFrame, threshold: float) -> DataFrame:
    """Return ``side, id, cluster_id, cluster_size`` for the connected components of similar left-right pairs.

    The ``cluster_id`` is the smallest left id in the cluster.
    """
    catalog = SetCatalog(union_sides(r, s))
    members = _assign_member_clusters(
        snapshot(similar_sets(catalog, threshold)), catalog.members
    )
    return _with_cluster_sizes(members.select("side", "id", "cluster_id").distinct())


def build_merge_tree(r: DataFrame, s: DataFrame, threshold: float) -> DataFrame:
    """Return the single-linkage merges as ``r_id, s_id, sim``.

    Similar pairs are considered by descending similarity, with ties broken by id, and kept if they connect
    two clusters. At any higher threshold, the qualifying merges give the same clusters as all qualifying
    pairs, so :func:`cut_merge_tree` needs no further similarity join.

    Between two sets, only the pair of their smallest members can be a merge. Any other member can only
    merge with its set's best candidate. All remaining pairs would form a cycle with earlier ones.
    """
    catalog = SetCatalog(union_sides(r, s))
    candidates = snapshot(
        _rank_partner_sets(snapshot(similar_sets(catalog, threshold)), catalog.members)
    )
    min_left_ids = catalog.members.where(col("side") == LEFT).grouped(
        ["set_key", "side"], id=F.min("id")
    )
    best_per_set = candidates.grouped("set_key", offer=F.min("offer"))
    edges = lookup(catalog.members, best_per_set, "set_key").select(
        "side", "id", "offer.*"
    )
    edges = edges.union(
        lookup(candidates, min_left_ids, "set_key").select("side", "id", "offer.*")
    )
    pairs = _with_vertex_ids(snapshot(edges.selectExpr(*_AS_PAIR, "cost").distinct()))
    merges = spanning_forest(
        pairs.select("src", "dst", struct("cost", "r_id", "s_id").alias("cost"))
    )
    return merges.selectExpr("cost.r_id", "cost.s_id", "-cost.cost AS sim")


def cut_merge_tree(merges: DataFrame, threshold: float) -> DataFrame:
    """Cut a merge tree at ``threshold``, returning the same clusters as :func:`cluster_by_similarity`.

    ``merges`` must come from :func:`build_merge_tree` with the same or a lower threshold.
    """
    pairs = snapshot(merges.where(col("sim") >= threshold).select("r_id", "s_id"))
    min_left_ids = pairs.grouped("s_id", head=F.min("r_id"))
    left = snapshot(
        weak_components(
            lookup(pairs, min_left_ids, "s_id").selectExpr("r_id AS src", "head AS dst")
        )
    )
    right = lookup(min_left_ids, left.select("component_id", head="vertex_id"), "head")
    left_ids = left.frame.select(lit(LEFT), "vertex_id", "component_id")
    return _with_cluster_sizes(
        left_ids.union(right.select(lit(RIGHT), "s_id", "component_id")).toDF(
            "side", "id", "cluster_id"
        )
    )


def match_one_to_one(r: DataFrame, s: DataFrame, threshold: float) -> DataFrame:
    """Return a greedy one-to-one matching as ``r_id, s_id, sim``, by descending similarity and then by id.

    Mutual best pairs are always part of the matching, so they are removed iteratively while each pass makes
    enough progress. This leaves groups of duplicates and chains of ids whose matches depend on each other.
    Clusters are independent, so each one that fits in a task is matched within that task. For oversized
    clusters, guaranteed matches are removed in bulk until the remainder splits into smaller clusters.
    """
    catalog = SetCatalog(union_sides(r, s))
    set_pairs = snapshot(similar_sets(catalog, threshold).drop("n_shared"))
    members = catalog.members
    min_progress = set_pairs.n_rows * _WORTH_A_PASS
    matches = []
    while True:
        n_before = set_pairs.n_rows
        matches.append(snapshot(_find_mutual_best_pairs(set_pairs, members)).frame)
        set_pairs, members = _remove_matched(set_pairs, members, matches[-1])
        if min(set_pairs.n_rows, n_before - set_pairs.n_rows) <= min_progress:
            break

    max_rows = sizing.max_rows_per_task(r.sparkSession)
    while set_pairs.n_rows:
        cluster_members = snapshot(_assign_member_clusters(set_pairs, members))
        set_clusters = cluster_members.distinct("cluster_id", "set_key").select(
            "cluster_id", a_key="set_key"
        )
        cluster_pairs = snapshot(lookup(set_pairs, set_clusters, "a_key"))
        sizes = (
            cluster_members.select("cluster_id")
            .union(cluster_pairs.select("cluster_id"))
            .frame.groupBy("cluster_id")
            .count()
        )
        oversized = snapshot(sizes.where(col("count") > max_rows))

        matches.append(_match_in_tasks(cluster_pairs, cluster_members, oversized))
        if not oversized.n_rows:
            break
        set_pairs, members = (
            snapshot(
                lookup(rows, oversized, "cluster_id", "semi", load="count").drop(
                    "cluster_id"
                )
            )
            for rows in (cluster_pairs, cluster_members)
        )
        matches.append(snapshot(_find_guaranteed_matches(set_pairs, members)).frame)
        set_pairs, members = _remove_matched(set_pairs, members, matches[-1])
    return reduce(DataFrame.unionByName, matches)


def _with_cluster_sizes(cluster_members: DataFrame) -> DataFrame:
    ids = snapshot(cluster_members)
    sizes = ids.grouped("cluster_id", cluster_size=count("*"))
    return lookup(ids, sizes, "cluster_id", load="cluster_size").select(
        "side", "id", "cluster_id", "cluster_size"
    )


def _with_vertex_ids(pairs: Snapshot) -> DataFrame:
    """Add surrogate ids ``src, dst`` that are unique across both sides, since each side's ids may use all 64 bits."""
    ids = pairs.frame.selectExpr(
        "stack(2, true, r_id, false, s_id) AS (is_left, id)"
    ).distinct()
    vertices = snapshot(ids.withColumn("vertex", monotonically_increasing_id()))
    with_src = lookup(
        pairs, vertices.where("is_left").select(r_id="id", src="vertex"), "r_id"
    )
    return lookup(
        with_src, vertices.where("NOT is_left").select(s_id="id", dst="vertex"), "s_id"
    )


def _assign_member_clusters(set_pairs: Snapshot, members: Snapshot) -> DataFrame:
    """Assign a ``cluster_id`` to each member of a paired set.

    Each set is represented by an ``anchor``: the smallest left id that is in it or paired with it.
    Two anchors are connected if their sets are paired or share a member.
    """
    min_ids = (
        members.where(col("side") == LEFT)
        .select("id", a_key="set_key")
        .grouped("a_key", head=F.min("id"))
    )
    candidates = lookup(set_pairs, min_ids, "a_key").select(
        explode(array("a_key", "b_key")).alias("set_key"), "head"
    )
    anchors = snapshot(candidates.groupBy("set_key").agg(F.min("head").alias("anchor")))
    with_anchor = snapshot(lookup(members, anchors, "set_key"))
    multi_set_ids = with_anchor.grouped(
        ["side", "id"], head=F.min("anchor"), n_sets=count("*")
    ).where("n_sets > 1")
    pair_edges = lookup(candidates, anchors, "set_key").select("anchor", "head")
    member_edges = lookup(
        with_anchor, multi_set_ids, ["side", "id"], load="n_sets"
    ).select("anchor", "head")
    clusters = weak_components(
        simple_edges(pair_edges.union(member_edges).toDF("src", "dst"))
    )
    return lookup(
        with_anchor,
        clusters.drop("component_size").toDF("anchor", "label"),
        "anchor",
        "left",
    ).select("side", "id", "set_key", coalesce("label", "anchor").alias("cluster_id"))


def _match_in_tasks(
    set_pairs: Snapshot, members: Snapshot, oversized: Snapshot
) -> DataFrame:
    n_tasks = sizing.tasks_for(
        members.frame.sparkSession, set_pairs.n_rows + members.n_rows
    )
    pairs_by_task, members_by_task = (
        lookup(rows, oversized, "cluster_id", "anti", load="count")
        .withColumn("task", pmod(xxhash64("cluster_id"), lit(n_tasks)))
        .groupBy("task")
        for rows in (set_pairs, members)
    )
    return pairs_by_task.cogroup(members_by_task).applyInPandas(
        kernels.match_best_first, "r_id bigint, s_id bigint, sim double"
    )


def _find_mutual_best_pairs(set_pairs: Snapshot, members: Snapshot) -> DataFrame:
    """Return ``r_id, s_id, sim`` for ids that are each other's best match."""
    best_per_set = (
        _rank_partner_sets(set_pairs, members)
        .groupBy("set_key")
        .agg(F.min("offer").alias("offer"))
    )
    best_per_id = (
        lookup(members, best_per_set, "set_key")
        .groupBy("side", "id")
        .agg(F.min("offer").alias("offer"))
    )
    pairs = best_per_id.select("side", "id", "offer.*").selectExpr(
        *_AS_PAIR, "-cost AS sim"
    )
    return pairs.groupBy("r_id", "s_id", "sim").count().where("count = 2").drop("count")


def _find_guaranteed_matches(set_pairs: Snapshot, members: Snapshot) -> DataFrame:
    """Return pairs guaranteed to be in the greedy matching, always including the top-ranked pair.

    When two sets are each other's best candidate, their members are zipped in ascending id order,
    stopping at the first member that has a better alternative.
    """
    candidates = snapshot(
        top_k(
            _rank_partner_sets(set_pairs, members),
            ["set_key"],
            ["offer", "other_key"],
            2,
        )
    )
    best_per_set = candidates.where("rank = 1")
    mutual_best = lookup(
        best_per_set.select("set_key", "other_key", (-col("offer.cost")).alias("sim")),
        best_per_set.select(other_key="set_key", set_key="other_key"),
        ["set_key", "other_key"],
        "semi",
    )
    eligible_members = lookup(
        _with_best_alternative(members, candidates), mutual_best, "set_key"
    )
    ranked_members = snapshot(with_position(eligible_members, ["set_key"], ["id"]))
    zipped = (
        ranked_members.where(col("side") == LEFT)
        .select("place", "sim", a_key="set_key", r_id="id", r_temptation="temptation")
        .frame.join(
            ranked_members.select(
                "place", a_key="other_key", s_id="id", s_temptation="temptation"
            ).frame,
            ["a_key", "place"],
        )
    )
    has_better_match = (col("r_temptation") < _preference_key("s_id")) | (
        col("s_temptation") < _preference_key("r_id")
    )
    cutoffs = (
        zipped.where(has_better_match)
        .groupBy("a_key")
        .agg(F.min("place").alias("stop"))
    )
    guaranteed = lookup(zipped, cutoffs, "a_key", "left").where(
        "stop IS NULL OR place < stop"
    )
    return guaranteed.select("r_id", "s_id", "sim").distinct()


def _preference_key(partner_col: str) -> Column:
    """Build a sort key that orders candidates by descending similarity, then partner id; smaller is better."""
    return struct((-col("sim")).alias("cost"), col(partner_col).alias("partner"))


def _rank_partner_sets(set_pairs: Snapshot, members: Snapshot) -> DataFrame:
    """Return ``set_key, other_key, offer``, where ``offer`` is the preference key of the other set's smallest id."""
    min_ids = members.frame.groupBy(col("set_key").alias("other_key")).agg(
        F.min("id").alias("head")
    )
    symmetric = set_pairs.frame.selectExpr(
        "stack(2, a_key, b_key, b_key, a_key) AS (set_key, other_key)", "sim"
    )
    return lookup(symmetric, min_ids, "other_key").select(
        "set_key", "other_key", _preference_key("head").alias("offer")
    )


def _with_best_alternative(members: Snapshot, candidates: Snapshot) -> DataFrame:
    """Add each member's best alternative: its set's second-best candidate or the best one from its other sets."""
    top_candidates = lookup(
        members, candidates.where("rank = 1").select("set_key", "offer"), "set_key"
    )
    rank = col("rank")
    best_per_id = (
        top_k(top_candidates, ["side", "id"], ["offer", "set_key"], 2)
        .groupBy("side", "id")
        .agg(
            min_by("set_key", rank).alias("best_set"),
            F.min("offer").alias("best"),
            F.min(when(rank == 2, col("offer"))).alias("next_best"),
        )
    )
    second_best = candidates.where("rank = 2").select("set_key", rival="offer")
    enriched = lookup(
        lookup(members, best_per_id, ["side", "id"]), second_best, "set_key", "left"
    )
    other_sets_best = when(
        col("set_key") == col("best_set"), col("next_best")
    ).otherwise(col("best"))
    return enriched.select(
        "side", "id", "set_key", least("rival", other_sets_best).alias("temptation")
    )


def _remove_matched(
    set_pairs: Snapshot, members: Snapshot, matches: DataFrame
) -> tuple[Snapshot, Snapshot]:
    matched_ids = matches.selectExpr(
        f"stack(2, '{LEFT}', r_id, '{RIGHT}', s_id) AS (side, id)"
    )
    unmatched = snapshot(lookup(members, matched_ids, ["side", "id"], "anti"))
    remaining_keys = snapshot(unmatched.frame.select("set_key").distinct())
    left_filtered = lookup(
        set_pairs, remaining_keys.select(a_key="set_key"), "a_key", "semi"
    )
    return (
        snapshot(
            lookup(
                left_filtered, remaining_keys.select(b_key="set_key"), "b_key", "semi"
            )
        ),
        unmatched,
    )
