"""Tests for deleted interpolation, checked against a dictionary-based reference model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.samples import documents, random_prose
from weftline.llm import interpolation, tallies
from weftline.llm.language_model import score_documents
from weftline.plans import sizing


def random_markov_text(seed):
    """Generate text in which each word is usually determined by the previous two."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(rng.randrange(60)):
        words.append(
            (words[-1] * 3 + words[-2] + 1) % 12
            if rng.random() < 0.7
            else int(rng.paretovariate(0.5))
        )
    return " ".join(f"{rng.choice('wW')}{word}" for word in words[2:])


def events(text):
    """Return a (contexts, token) pair for each token, with contexts of length 0, 1 and 2."""
    padded = ["<s>", "<s>", *brute_force.tokens(text)]
    return [
        ([tuple(padded[pos - n : pos]) for n in range(3)], padded[pos])
        for pos in range(2, len(padded))
    ]


def reference_em_weights(held_out_estimates):
    """Fit mixture weights by expectation-maximisation over individual events, with add-one smoothing."""
    estimates = np.array(held_out_estimates)
    weights = np.full(len(held_out_estimates[0]), 1 / len(held_out_estimates[0]))
    for _ in range(2000):
        expected_counts = (estimates * weights / (estimates @ weights)[:, None]).sum(
            axis=0
        ) + 1
        weights = expected_counts / expected_counts.sum()
    return weights


def reference_scores(train_texts, texts):
    def count_ngrams(corpus):
        ngrams = [
            (context, token)
            for text in corpus
            for contexts, token in events(text)
            for context in contexts
        ]
        return Counter(ngrams), Counter(context for context, _ in ngrams)

    def iter_estimates(text, ngram_counts, context_counts):
        for contexts, token in events(text):
            seen_contexts = [context for context in contexts if context_counts[context]]
            bucket = len(seen_contexts), context_counts[seen_contexts[-1]].bit_length()
            yield bucket, [
                ngram_counts[context, token] / context_counts[context]
                for context in seen_contexts
            ]

    uniform = 1 / (
        len({token for text in train_texts for token in brute_force.tokens(text)}) + 1
    )
    held_out_estimates = defaultdict(list)
    for i, text in enumerate(train_texts):
        for bucket, estimates in iter_estimates(
            text, *count_ngrams(train_texts[:i] + train_texts[i + 1 :])
        ):
            held_out_estimates[bucket].append([uniform, *estimates])
    weights_by_bucket = {
        bucket: reference_em_weights(bucket_estimates)
        for bucket, bucket_estimates in held_out_estimates.items()
    }

    def get_nearest_weights(length, level):
        return weights_by_bucket[
            min(
                weights_by_bucket,
                key=lambda other: (other[0] != length, abs(other[1] - level), other),
            )
        ]

    counts = count_ngrams(train_texts)
    return [
        sum(
            math.log10(get_nearest_weights(*bucket) @ [uniform, *estimates])
            for bucket, estimates in iter_estimates(text, *counts)
        )
        for text in texts
    ]


def test_scores_match_reference_model_and_beat_unigrams_on_held_out_text(spark):
    docs = [(doc_id, random_markov_text(doc_id)) for doc_id in range(80)]
    scored = rows(score_documents(documents(spark, docs), held_out=col("doc_id") >= 60))
    texts = [text for _, text in docs]
    baseline = brute_force.laplace_scores(docs, lambda doc_id: doc_id >= 60)
    assert [row[:6] for row in scored] == [
        pytest.approx(row, rel=1e-6) for row in baseline
    ]
    # The tolerance is looser because the library fits weights on rounded estimates and the reference model does not.
    assert [row[6] for row in scored] == pytest.approx(
        reference_scores(texts[:60], texts), rel=0.02
    )
    assert [row[7] for row in scored] == [row[6] / row[2] for row in scored]
    assert sum(row[6] for row in scored[60:]) > 0.85 * sum(
        row[5] for row in scored[60:]
    )


def test_multi_level_routing_and_multi_shard_tasks_preserve_scores(spark, monkeypatch):
    docs = documents(
        spark, [(doc_id, random_markov_text(doc_id)) for doc_id in range(80)]
    )
    expected = rows(score_documents(docs, order=2))
    monkeypatch.setattr(tallies, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(tallies, "_WAVES", 1)
    monkeypatch.setattr(sizing, "tasks_for", lambda *_: 27)
    assert rows(score_documents(docs, order=2)) == expected


def test_messages_per_block_stay_bounded_with_many_shards():
    router = tallies.ShardRouter.to_at_least(500_000)
    keys = np.random.default_rng(1).integers(2**64, size=300_000, dtype=np.uint64)
    messages = router.messages(
        7 << 32, router.in_order(keys, np.arange(0))[0], np.ones(len(keys), np.int64)
    )
    assert router.n_shards >= 500_000 and messages.num_rows == 708


def test_em_recovers_known_mixture_weights():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    observed = 1e6 * (np.array([0.25, 0.75]) @ components)
    assert interpolation.expectation_maximisation(
        components, observed
    ) == pytest.approx([0.25, 0.75], abs=1e-4)


def test_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, " "),
        (3, "É a"),
        (3, "É a"),
        (None, "é A"),
        (9, "É z"),
        (4, random_prose(1, 100_000)),
    ]
    scored = rows(score_documents(documents(spark, docs), held_out=col("doc_id") == 9))
    n_long_tokens = len(brute_force.tokens(docs[-1][1]))
    short_doc_rows = [
        (None, False, 3, 3),
        (1, False, 1, 1),
        (2, False, 1, 1),
        (3, False, 3, 3),
        (3, False, 3, 3),
    ]
    assert [row[:4] for row in scored] == [
        *short_doc_rows,
        (4, False, n_long_tokens, n_long_tokens),
        (9, True, 3, 2),
    ]
    assert all(
        row[4] == n_long_tokens + 11 and -math.inf < row[6] < 0 for row in scored
    )


def test_scores_are_zero_without_training_documents(spark):
    scored = score_documents(documents(spark, [(1, "a")]), lit(True), order=2)
    assert rows(scored) == [(1, True, 2, 0, 0, 0.0, 0.0, 0.0)]


def test_empty_input(spark):
    assert rows(score_documents(documents(spark, []), order=1)) == []
