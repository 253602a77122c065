"""Approximate nearest neighbours by inner product, from one small-world graph per shard.

Every row is indexed, and no sample is taken. Every query searches every shard's graph, and the best of all
shards are merged. The graphs only propose candidates: scores are computed from the original vectors.

Equal vectors share one node, so a group of copies neither clogs a graph nor breaks the order of ties.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, count, desc, explode, lit

from weftline.llm import vector_shards
from weftline.llm.batches import lengths_to_offsets, concat_ranges
from weftline.llm.leaders import TopKMatches
from weftline.llm.small_world import HnswGraph
from weftline.llm.vector_shards import BLOCK_VALUES, SHARD_VALUES, Arrays
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, advance_snapshot

_ARRAYS = {
    "vectors": pa.float64(),
    "n_ids": pa.int32(),
    "ids": pa.int64(),
    "degree": pa.int32(),
    "links": pa.int32(),
}
_MATCHES = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERIES_AT_ONCE = 256

# From a shard's arrays and its vectors to a function that proposes some nodes for each of some queries.
CandidateGenerator = Callable[[Arrays, np.ndarray], Callable[[np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class GraphIndexConfig:
    """A node's ``degree`` of links, the ``width`` of the search that finds them, and the numbers held per shard."""

    degree: int = 24
    width: int = 64
    shard_values: int = SHARD_VALUES

    def __post_init__(self) -> None:
        if not 2 <= self.degree <= self.width:
            raise ValueError(
                f"a degree from 2 to the width {self.width} is needed, not {self.degree}"
            )


def build_index(
    embeddings: DataFrame, shape: GraphIndexConfig = GraphIndexConfig()
) -> DataFrame:
    """One row per shard, with its vectors, their ids and its graph as flat arrays. Store it as Parquet to keep it.

    A row takes no part if its id or its vector is null, or if the vector is empty, zero, or has a null or
    non-finite component. Of rows that share an id, the one whose vector sorts first stands for all. Other
    columns are ignored.
    """
    rows = _clean_embeddings(embeddings)
    return advance_snapshot(
        rows,
        vector_shards.build_shards(
            rows, partial(_build, shape), _ARRAYS, shape.shard_values
        ),
    ).frame


def build_incremental_shards(
    index: DataFrame,
    embeddings: DataFrame,
    shape: GraphIndexConfig = GraphIndexConfig(),
) -> DataFrame:
    """The shards to append to an index so that it also holds some ``embeddings``. No stored graph is built again.

    Rows count as in :func:`build_index`. An id that is indexed already keeps its vector, so rows that are offered
    a second time add nothing.
    """
    indexed = index.select(explode("ids").alias("vec_id"))
    fresh = (
        embeddings.select("vec_id", "embedding")
        .dropna()
        .join(indexed.hint("merge"), "vec_id", "anti")
    )
    return build_index(fresh, shape).withColumn(
        "shard", col("shard") + vector_shards.count_shards(index)
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    width: int = 96,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest inner product that are found for each query.

    ``queries`` has ``vec_id`` and ``embedding``, under the rules of :func:`build_index`. A query never finds the
    row with its own id, or a vector of another length, and has fewer rows if there are fewer candidates. Ties go
    to the smaller id. A score is the sum of the products in double precision, from the first component on. An
    empty index or table of queries gives no rows.

    Each shard is searched with a beam of ``width`` nodes. A wider one misses less; :func:`recall` tells how much.
    """
    return _search_index(
        index, queries, partial(_graph_proposer, max(width, 2 * k + 2)), k, block_values
    )


def find_exact_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """What :func:`nearest_neighbours` would give if it missed nothing. Each query is multiplied with every vector."""
    return _search_index(
        index, queries, partial(_exact_proposer, 2 * k + 2), k, BLOCK_VALUES
    )


def recall(found: DataFrame, exact: DataFrame) -> DataFrame:
    """``query_id, n_exact, n_found, recall``: how many of each query's exact neighbours were found."""
    marked = exact.join(
        found.select("query_id", "vec_id", lit(1).alias("is_found")),
        ["query_id", "vec_id"],
        "left",
    )
    counts = marked.groupBy("query_id").agg(
        count("*").alias("n_exact"), count("is_found").alias("n_found")
    )
    return counts.withColumn("recall", col("n_found") / col("n_exact"))


def _clean_embeddings(embeddings: DataFrame) -> Snapshot:
    rows = vector_shards.filter_finite_vectors(embeddings)
    return vector_shards.deduplicate_by_id(
        rows.where((array_min("vector") < 0) | (array_max("vector") > 0))
    )


def _search_index(
    index: DataFrame,
    queries: DataFrame,
    proposer: CandidateGenerator,
    k: int,
    block_values: int,
) -> DataFrame:
    if k < 1:
        raise ValueError(f"at least one neighbour must be asked for, not {k}")
    search = partial(_search_top_k, proposer, k)
    best = partial(top_k, keys=["query_id"], order=[desc("score"), "vec_id"], k=k)
    found = vector_shards.search_shards(
        index, _clean_embeddings(queries), search, _MATCHES, best, block_values
    )
    return found.select("query_id", "rank", "vec_id", "score")


def _build(shape: GraphIndexConfig, rows: Arrays) -> Arrays:
    _, first_rows, distinct = np.unique(
        rows["vector"], axis=0, return_index=True, return_inverse=True
    )
    kept_rows, node, n_ids = np.unique(
        first_rows[distinct], return_inverse=True, return_counts=True
    )
    vectors = rows["vector"][kept_rows]
    ids = rows["vec_id"][np.lexsort((rows["vec_id"], node))]
    graph = HnswGraph(_normalize_vectors(vectors), shape.degree)
    graph.insert_all(shape.width)
    return {
        "vectors": vectors,
        "n_ids": n_ids,
        "ids": ids,
        "degree": np.array([shape.degree]),
        "links": graph.links,
    }


def _normalize_vectors(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Bring the largest norm to 1, or with ``axis`` 1 every norm, in two steps so that no square overflows."""
    modest = vectors / np.abs(vectors).max(axis, keepdims=True)
    return modest / np.linalg.norm(modest, axis=1, keepdims=True).max(
        axis, keepdims=True
    )


def _graph_proposer(
    width: int, shard: Arrays, vectors: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    graph = HnswGraph(
        _normalize_vectors(vectors), int(shard["degree"][0]), shard["links"]
    )
    return lambda queries: graph.nearest(_normalize_vectors(queries, axis=1), width)


def _exact_proposer(
    n: int, shard: Arrays, vectors: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    by_id = np.argsort(shard["ids"][lengths_to_offsets(shard["n_ids"])[:-1]])
    return lambda queries: by_id[
        np.argsort(-queries @ vectors[by_id].T, kind="stable")[:, :n]
    ]


def _search_top_k(
    proposer: CandidateGenerator, k: int, queries: Arrays, shards: Iterator[Arrays]
) -> Arrays:
    """Score what is proposed in each shard, and keep the best ids of those nodes."""
    query_ids = queries["vec_id"]
    asked = queries["vector"]
    leaders = TopKMatches(len(asked), k, np.float64)
    for shard in shards:
        vectors = shard["vectors"].reshape(-1, asked.shape[1])
        propose = proposer(shard, vectors)
        first_id = lengths_to_offsets(shard["n_ids"])
        components = np.ascontiguousarray(vectors.T)
        for start in range(0, len(asked), _QUERIES_AT_ONCE):
            some = asked[start : start + _QUERIES_AT_ONCE]
            nodes = propose(some)
            scores = sum(
                held.take(nodes) * wanted[:, None]
                for held, wanted in zip(components, some.T)
            )
            row, place = np.nonzero(nodes >= 0)
            # A node's ids are in order, so beyond the query's own and k others none can be among the best.
            n_ids = np.minimum(shard["n_ids"][nodes[row, place]], k + 1)
            match = shard["ids"][concat_ranges(first_id[nodes[row, place]], n_ids)]
            query = np.repeat(start + row, n_ids)
            score = np.repeat(scores[row, place], n_ids)
            is_other = match != query_ids[query]
            leaders.offer(query[is_other], score[is_other], match[is_other])
    query, score, match = leaders.found()
    return {"query_id": query_ids[query], "vec_id": match, "score": score}
