"""Near-duplicate detection with a self-join on the Jaccard similarity of word n-grams (shingles).

Identical shingle sets are deduplicated before the join, and Chosen Path search generates the candidate
pairs. Similar sets are then assigned to the same tile, and any two tiles that contain a candidate pair
get an exact all-pairs comparison. Each set belongs to one tile, so each link (a similar pair) is found once,
and a task can count links and merge them into clusters without materialising an edge list. Large groups of
variants of one text are stored as differences from their consensus, and compared only where needed.

There are no false positives. A pair at the threshold is found with probability at least ``recall``, and
more similar pairs are almost always found.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    monotonically_increasing_id,
    struct,
    unhex,
    when,
    zeroifnull,
)

from weftline.llm.batches import (
    binary_array,
    rebatch_by_size,
    configure_arrow_batch_size,
    release_memory,
)
from weftline.llm.chosen_paths import candidate_cells
from weftline.llm.keys import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_findings,
    with_row_key,
    split_by_bloom_filter,
)
from weftline.llm.overlaps import Tile, merge_components, similarities
from weftline.llm.shingles import (
    N_HASHES,
    SHINGLING_BYTES,
    compute_shingle_sets,
    signatures,
)
from weftline.llm.tiles import Tiling
from weftline.operators.graph.components import merge_roots
from weftline.plans.joins import lookup
from weftline.plans.snapshots import Snapshot, snapshot

_SKETCHES = f"{KEY_SCHEMA}, doc_id bigint, digest binary, n_shingles bigint, signature binary, sketch binary"
_TILE_PAIRS_PER_BATCH = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and target recall for near-duplicate detection.

    Text is split on ASCII whitespace and lower-cased. A text shorter than ``n_words`` yields a single
    shingle, and a text with no words matches nothing. ``bucket_size`` only affects performance.
    """

    threshold: float = 0.8
    n_words: int = 5
    recall: float = 0.999
    bucket_size: int = 250

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.n_words > 0
            and self.bucket_size > 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1), n_words above 0 and bucket_size above 1"
            )


def duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, class_id, n_links`` for every row of ``docs``.

    A cluster is a connected component of the similarity graph. ``class_id`` is its smallest id, and is null
    only if all its ids are null. ``n_links`` counts the other rows similar to this one, including identical
    texts and duplicate rows. A null or empty text forms a singleton cluster. Long texts are never truncated.
    """
    return _cluster_documents(docs, config).select(
        "doc_id", col("first.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each cluster from :func:`duplicate_classes`. Duplicate rows collapse to one."""
    is_later = expr("first._id != _id OR first._tie != _tie").alias("is_later")
    key_counts = (
        _cluster_documents(docs, config).groupBy(*KEY_COLUMNS, is_later).count()
    )
    duplicates = snapshot(key_counts.where("is_later OR count > 1"))
    candidates, unique_rows = split_by_bloom_filter(
        with_row_key(docs).select(*KEY_COLUMNS, "row"), duplicates
    )
    return (
        join_findings(
            candidates.dropDuplicates(KEY_COLUMNS), duplicates.where("is_later"), "anti"
        )
        .union(unique_rows)
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_a, doc_b, jaccard`` for similar pairs of distinct shingle sets, using each set's first document."""
    sets = _deduplicate_shingle_sets(_compute_signatures(docs, config))
    cells = candidate_cells(sets, config.threshold, config.recall, config.bucket_size)
    tile_pairs = Tiling(docs, sets, cells, config.threshold, config.n_words).pairs(
        settled=["loner"]
    )
    return tile_pairs.mapInArrow(
        partial(_list_links, config.threshold),
        "doc_a bigint, doc_b bigint, jaccard double",
    )


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key columns, ``doc_id``, ``n_links`` and the ``first`` document of its cluster."""
    sketches = _compute_signatures(docs, config)
    sets = _deduplicate_shingle_sets(sketches)
    link_summary = _summarize_links(docs, sets, config)
    labels = merge_roots(
        link_summary.frame.selectExpr("set AS vertex", "root", "xxhash64(root) AS rank")
    )
    clustered_sets = snapshot(
        sets.frame.select("set", "digest", "first", "n_copies")
        .join(
            link_summary.frame.groupBy("set")
            .agg(F.sum("n").alias("n_partners"))
            .hint("merge"),
            "set",
            "left",
        )
        .join(labels.toDF("set", "label").hint("merge"), "set", "left")
        .where("n_copies > 1 OR label IS NOT NULL")
        .withColumns(
            {
                "label": coalesce("label", "set"),
                "n_links": expr("n_copies - 1 + zeroifnull(n_partners)"),
            }
        )
    )
    representatives = clustered_sets.grouped(
        "label", leader=F.min("first"), n_sets=count("*")
    )
    cluster_by_digest = lookup(
        clustered_sets, representatives, "label", load="n_sets"
    ).select("digest", "n_copies", "n_links", "leader")
    rows = lookup(
        sketches.frame.select(*KEY_COLUMNS, "doc_id", "digest"),
        cluster_by_digest,
        "digest",
        "left",
        load="n_copies",
    )
    first_doc = coalesce("leader", struct(*KEY_COLUMNS, "doc_id")).alias("first")
    clusters = snapshot(
        rows.select(
            *KEY_COLUMNS, "doc_id", first_doc, zeroifnull("n_links").alias("n_links")
        )
    )
    sketches.release()
    sets.release()
    return clusters.frame


def _summarize_links(
    docs: DataFrame, sets: Snapshot, config: SimilarityConfig
) -> Snapshot:
    """Return ``set, root, n`` edges from sets to local component roots. Per set, ``n`` sums to its linked documents."""
    cells = candidate_cells(sets, config.threshold, config.recall, config.bucket_size)
    tiling = Tiling(docs, sets, cells, config.threshold, config.n_words)
    summarize = partial(_summarise_links, config.threshold)
    summaries = tiling.pairs(settled=["clique", "loner"]).mapInArrow(
        summarize, "set bigint, root bigint, n bigint"
    )
    return snapshot(
        summaries.union(tiling.clique_links()) if tiling.has_cliques else summaries
    )


def _compute_signatures(docs: DataFrame, config: SimilarityConfig) -> Snapshot:
    configure_arrow_batch_size(docs.sparkSession)
    sketches = (
        with_row_key(docs)
        .drop("row")
        .mapInArrow(partial(_sketch, config.n_words), _SKETCHES)
    )
    # Avoid join skew: texts with no words would otherwise share one digest, a hot key that matches nothing.
    salted_digest = when(col("n_shingles") > 0, col("digest")).otherwise(
        unhex(F.hex("_tie"))
    )
    return snapshot(sketches.withColumn("digest", salted_digest))


def _deduplicate_shingle_sets(sketches: Snapshot) -> Snapshot:
    signature_aggs = [
        first(name).alias(name) for name in ("n_shingles", "signature", "sketch")
    ]
    sets = (
        sketches.frame.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(struct(*KEY_COLUMNS, "doc_id")).alias("first"),
            count("*").alias("n_copies"),
            *signature_aggs,
        )
    )
    return snapshot(sets.withColumn("set", monotonically_increasing_id()))


def _sketch(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", SHINGLING_BYTES):
        sets = compute_shingle_sets(batch["text"], n_words)
        hashes = signatures(sets).ravel()
        offsets = np.arange(len(sets) + 1) * N_HASHES
        yield pa.record_batch(
            {name: batch[name] for name in [*KEY_COLUMNS, "doc_id"]}
            | {
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "n_shingles": [len(shingles) for shingles in sets],
                "signature": binary_array(hashes, offsets),
                "sketch": binary_array(hashes.astype(np.uint8), offsets),
            }
        )


def _iter_tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Tile]]:
    """Yield the two tiles of each pair, or a single tile if it is paired with itself."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, pair in groupby(
        rows, lambda row: (row["left"].as_py(), row["right"].as_py())
    ):
        yield [Tile(row) for row in pair]
    release_memory()


def _list_links(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in _iter_tile_pairs(batches):
        sets = pa.concat_arrays([tile.sets for tile in tiles])
        order = np.lexsort(
            [sets.field(name).to_numpy() for name in reversed(KEY_COLUMNS)]
        )
        sorted_ids = sets.field("doc_id").take(order)
        rank = np.argsort(order)
        for rows, jaccard in similarities(tiles[0], tiles[-1]):
            row_idx, col_idx = np.nonzero(jaccard >= threshold)
            doc_a, doc_b = map(
                sorted_ids.take,
                np.sort([rank[rows[row_idx]], rank[col_idx - len(tiles[-1])]], axis=0),
            )
            yield pa.record_batch(
                {"doc_a": doc_a, "doc_b": doc_b, "jaccard": jaccard[row_idx, col_idx]}
            )


def _summarise_links(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for summaries in batched(
        map(partial(_summarize_tile_pair, threshold), _iter_tile_pairs(batches)),
        _TILE_PAIRS_PER_BATCH,
    ):
        yield pa.record_batch(list(np.hstack(summaries)), names=["set", "root", "n"])


def _summarize_tile_pair(threshold: float, tiles: list[Tile]) -> np.ndarray:
    """Return the id, component root and linked document count of each set that has links in a tile pair."""
    set_ids, n_copies = (
        np.concatenate([tile[name] for tile in tiles]) for name in ("set", "n_copies")
    )
    root = np.arange(len(set_ids))
    n_linked_docs = np.zeros_like(n_copies)
    columns = np.arange(len(set_ids) - len(tiles[-1]), len(set_ids))
    for rows, jaccard in similarities(tiles[0], tiles[-1]):
        is_link = jaccard >= threshold
        n_linked_docs[rows] += is_link @ n_copies[columns]
        n_linked_docs[columns] += n_copies[rows] @ is_link
        root = merge_components(root, rows, columns, is_link)
    return np.stack([set_ids, set_ids[root], n_linked_docs])[:, n_linked_docs > 0]
