"""Score documents with an n-gram model trained on the same corpus, smoothed by deleted interpolation.

The counts cover every n-gram of the training documents and always stay distributed. Documents are
tokenised in blocks. Each block sends its distinct n-grams and local counts to the shards, and receives the
global counts (see :mod:`weftline.llm.tallies`), so no word or context is ever used as a join key.

N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    shiftright,
    struct,
    zeroifnull,
)

from weftline.llm import interpolation
from weftline.llm.batches import (
    rebatch_by_size,
    lengths_to_offsets,
    configure_arrow_batch_size,
    sum_runs,
)
from weftline.llm.integers import pack_integers, unpack_integers
from weftline.llm.interpolation import LEVELS, MAX_ORDER, TokenisedDocuments
from weftline.llm.tallies import MESSAGES, ShardRouter, sum_counts
from weftline.llm.words import hash_strings, split_words
from weftline.plans import sizing
from weftline.plans.snapshots import Snapshot, snapshot

_BLOCKS_PER_TASK = 1 << 32
# Words are never empty, so the empty string is safe to use as the end-of-text token.
_END = ""

_BLOCKS = (
    "block bigint, doc_ids array<bigint>, is_training array<boolean>, lengths binary, vocabulary binary, "
    "tokens binary, n_tokens bigint, n_training_tokens bigint, n_training_docs bigint"
)
_SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


@dataclass(frozen=True)
class _CorpusStats:
    """Training corpus totals, along with the model order and the sharding of the n-gram counts."""

    order: int
    routes: ShardRouter
    n_tokens: int
    n_docs: int
    n_types: int


def score_documents(
    docs: DataFrame, held_out: Column | None = None, order: int = 3
) -> DataFrame:
    """Train an n-gram language model on ``docs`` and score every row.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, score_per_token``.

    Text is ASCII-lowercased and split on ASCII whitespace without truncation, and one end token is appended.
    A null text has only the end token. ``score`` is the log10 probability of the text; use ``score_per_token``
    to compare texts of different lengths. ``base_score`` is the score under an add-one unigram model, and
    ``n_known`` counts the tokens that were seen in training.

    Rows where ``held_out`` is true are excluded from training. All other rows are training documents,
    including duplicates. The mixture weights are fitted by leave-one-out estimation: each training document
    is predicted from the counts of the others. If there are no training documents, all scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    configure_arrow_batch_size(docs.sparkSession)
    is_training = lit(True) if held_out is None else ~coalesce(held_out, lit(False))
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        is_training.alias("is_training"),
    )
    metric_exprs = {
        name: zeroifnull(F.sum(name))
        for name in ("n_tokens", "n_training_tokens", "n_training_docs")
    }
    tokenised = snapshot(texts.mapInArrow(_tokenise, _BLOCKS), **metric_exprs)
    totals = tokenised.metrics
    router = ShardRouter.to_at_least(
        sizing.tasks_for(docs.sparkSession, totals["n_tokens"])
    )

    # Count the highest-order n-grams first because they need the most space.
    ngram_counts = {
        length: _count_ngrams(tokenised.frame, length, router)
        for length in range(order, 0, -1)
    }
    stats = _CorpusStats(
        order,
        router,
        totals["n_training_tokens"],
        totals["n_training_docs"],
        ngram_counts[1].metrics["n_keys"],
    )
    all_counts = reduce(
        DataFrame.union,
        (
            counts.frame.withColumn("length", lit(n))
            for n, counts in ngram_counts.items()
        ),
    )
    response = struct("length", "shard", "counts")
    counts_by_block = all_counts.groupBy(col("sender").alias("block")).agg(
        collect_list(response).alias("answers")
    )
    blocks_with_counts = tokenised.frame.join(counts_by_block.hint("merge"), "block")

    weights = _learn_weights(blocks_with_counts, stats)
    scores = snapshot(
        blocks_with_counts.mapInArrow(partial(_score, stats, weights), _SCORES)
    )
    for intermediate in [tokenised, *ngram_counts.values()]:
        intermediate.release()
    return scores.frame.withColumn("score_per_token", col("score") / col("n_tokens"))


def _count_ngrams(tokenised: DataFrame, length: int, router: ShardRouter) -> Snapshot:
    """Return the global counts of each block's n-grams of the given length, by block and shard."""
    return sum_counts(
        tokenised.drop("doc_ids").mapInArrow(
            partial(_request, length, router), MESSAGES
        ),
        router,
    )


def _learn_weights(blocks_with_counts: DataFrame, stats: _CorpusStats) -> np.ndarray:
    """Fit each bucket's mixture weights. Quantisation bounds its distinct events regardless of corpus size."""

    def fit_bucket(events: pd.DataFrame) -> pd.DataFrame:
        events = events.sort_values("cell")
        bucket = events["bucket"].iloc[0]
        estimates = interpolation.decode_estimates(
            events["cell"].to_numpy(), stats.order
        )[: bucket // LEVELS]
        components = np.vstack(
            [np.full(len(events), 1 / (stats.n_types + 1)), estimates]
        )
        weights = interpolation.expectation_maximisation(
            components, events["n"].to_numpy()
        )
        return pd.DataFrame({"bucket": [bucket], "weights": [weights]})

    events = blocks_with_counts.mapInArrow(
        partial(_deleted_events, stats), "cell bigint, n bigint"
    )
    event_counts = events.groupBy("cell").agg(F.sum("n").alias("n"))
    by_bucket = event_counts.withColumn(
        "bucket", shiftright("cell", 8 * stats.order)
    ).groupBy("bucket")
    fitted = snapshot(
        by_bucket.applyInPandas(fit_bucket, "bucket bigint, weights array<double>")
    )
    return interpolation.build_weight_table(dict(fitted.frame.collect()), stats.order)


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for block_id, block in enumerate(rebatch_by_size(batches, "text"), first_block_id):
        vocabulary, word_ids, n_words = split_words(pc.ascii_lower(block["text"]))
        tokens = np.insert(word_ids, lengths_to_offsets(n_words)[1:], len(vocabulary))
        is_training = block["is_training"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, block.num_rows], block["doc_id"]
                ),
                "is_training": pa.ListArray.from_arrays(
                    [0, block.num_rows], block["is_training"]
                ),
                "lengths": [pack_integers(n_words + 1)],
                "vocabulary": [
                    hash_strings(vocabulary).tobytes()
                    + hash_strings(pa.array([_END])).tobytes()
                ],
                "tokens": [pack_integers(tokens)],
                "n_tokens": [len(tokens)],
                "n_training_tokens": [int((n_words + 1)[is_training].sum())],
                "n_training_docs": [int(is_training.sum())],
            }
        )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, TokenisedDocuments]]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        vocabulary = np.frombuffer(row["vocabulary"].as_py(), np.uint64)
        tokens, lengths = (
            unpack_integers(row[name].as_py()) for name in ("tokens", "lengths")
        )
        yield row, TokenisedDocuments(
            vocabulary,
            tokens,
            lengths,
            row["is_training"].values.to_numpy(zero_copy_only=False),
        )


def _distinct_ngrams(
    tokens: TokenisedDocuments, length: int, router: ShardRouter
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-gram hashes in routing order, and the n-gram id at each token position."""
    ngram_ids, keys = (
        (tokens.tokens, tokens.vocabulary)
        if length == 1
        else pd.factorize(tokens.ngrams(length))
    )
    return router.in_order(keys, ngram_ids)


def _request(
    length: int, router: ShardRouter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, tokens in _decode_blocks(batches):
        keys, ngram_ids = _distinct_ngrams(tokens, length, router)
        yield router.messages(
            row["block"].as_py(),
            keys,
            np.bincount(ngram_ids[tokens.is_training], minlength=len(keys)),
        )


def _iter_blocks_with_counts(
    stats: _CorpusStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[
    tuple[pa.StructScalar, TokenisedDocuments, list[np.ndarray], list[np.ndarray]]
]:
    """Yield each block with the n-gram id and global count at each token position, for every n-gram length."""
    for row, tokens in _decode_blocks(batches):
        responses = sorted(
            zip(*(field.to_pylist() for field in row["answers"].values.flatten()))
        )
        ngram_ids, counts = [], []
        for length in range(1, stats.order + 1):
            ngram_ids.append(_distinct_ngrams(tokens, length, stats.routes)[1])
            shard_counts = [
                unpack_integers(packed)
                for ngram_length, _, packed in responses
                if ngram_length == length
            ]
            counts.append(np.concatenate(shard_counts)[ngram_ids[-1]])
        yield row, tokens, ngram_ids, counts


def _deleted_events(
    stats: _CorpusStats, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, tokens, ngram_ids, counts in _iter_blocks_with_counts(stats, batches):
        leave_one_out_counts = [
            count - tokens.within_document(ids) for ids, count in zip(ngram_ids, counts)
        ]
        n_other_tokens = stats.n_tokens - tokens.lengths[tokens.document]
        estimates, buckets = tokens.estimates(
            leave_one_out_counts, n_other_tokens, stats.n_docs - 1
        )
        events = interpolation.encode_events(
            estimates[:, tokens.is_training], buckets[tokens.is_training]
        )
        event_ids, distinct_events = pd.factorize(events)
        yield pa.record_batch({"cell": distinct_events, "n": np.bincount(event_ids)})


def _score(
    stats: _CorpusStats, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, tokens, _, counts in _iter_blocks_with_counts(stats, batches):
        estimates, buckets = tokens.estimates(counts, stats.n_tokens, stats.n_docs)
        components = [1 / (stats.n_types + 1), *estimates]
        interpolated_probs = sum(
            weight[buckets] * component
            for weight, component in zip(weights.T, components)
        )
        add_one_probs = (counts[0] + 1) / (stats.n_tokens + stats.n_types + 1)
        yield pa.record_batch(
            {
                "doc_id": row["doc_ids"].values,
                "held_out": pc.invert(row["is_training"].values),
                "n_tokens": tokens.lengths,
                "n_known": sum_runs(counts[0] > 0, tokens.lengths),
                "train_tokens": np.full(len(tokens.lengths), stats.n_tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), tokens.starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), tokens.starts),
            }
        )
