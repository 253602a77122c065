"""Resolve parent chains to their roots by pointer jumping (Wyllie, 1979).

Each iteration replaces a node's pointer with that of its target, so the number of joins is logarithmic in the
chain depth. An iteration materializes only the nodes that were still unresolved, and ancestors with many
descendants are salted like any other hot key.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if

from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot, snapshot


def roots(nodes: DataFrame) -> DataFrame:
    """Return ``node, root, depth`` for a ``node, parent`` table with one row per node.

    Ids may be of any single type. A node with a null parent is a root at depth 0. A parent without a row of its
    own is also a root. Raises ``ValueError`` if the parent pointers contain a cycle.
    """
    has_parent = col("parent").isNotNull()
    initial = nodes.select(
        "node", coalesce("parent", "node"), has_parent.cast("bigint"), has_parent
    )
    state = _snapshot_state(initial.toDF("node", "root", "depth", "is_open"))
    finished = [_filter_finished(state)]
    while n_pending := state.metrics["n_open"]:
        pending = state.where("is_open", n_pending)
        all_nodes = reduce(Snapshot.union, finished, pending)
        ancestors = all_nodes.select(
            root="node", further="root", gain="depth", goes_on="is_open"
        )
        updated = lookup(pending, ancestors, "root", "left").selectExpr(
            "node",
            "coalesce(further, root) AS root",
            "depth + zeroifnull(gain) AS depth",
            "goes_on <=> true AS is_open",
        )
        state = _snapshot_state(updated)
        # Unless there is a cycle, every iteration resolves at least the pending node nearest to a root.
        if state.metrics["n_open"] == n_pending:
            raise ValueError(f"the parents of {n_pending} nodes lead into a circle")
        finished.append(_filter_finished(state))
    return reduce(Snapshot.union, finished).frame.drop("is_open")


def _snapshot_state(state: DataFrame) -> Snapshot:
    return snapshot(state, n_open=count_if("is_open"))


def _filter_finished(state: Snapshot) -> Snapshot:
    return state.where("NOT is_open", state.n_rows - state.metrics["n_open"])
