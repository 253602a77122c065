"""Filter out documents whose character or common-word distribution is an outlier for their language.

The first pass fits a reference profile for each language from the corpus itself. The second computes each
document's Jensen-Shannon distance from that profile. Only counts are shuffled, never document text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
)

from weftline.llm.batches import rebatch_by_size, configure_arrow_batch_size
from weftline.llm.text_profiles import (
    CHAR_CLASSES,
    SPECIAL_WORDS,
    TextProfiles,
    jensen_shannon_distance,
)
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import advance_snapshot, snapshot

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Reference profiles are broadcast, so larger tables are rejected. This is over ten times the number of real languages.
MAX_LANGUAGES = 100_000

# Character class proportions are quantised to 1 / _SHARE_STEPS, so their median can be computed from aggregated counts.
_SHARE_STEPS = 1000
_BLOCK_BYTES = 3 << 20


@dataclass(frozen=True)
class QualityThresholds:
    """Maximum distances allowed between a document and its reference profile.

    Short texts have more sampling noise, so each check applies only from a minimum length, and the squared
    threshold is increased by its ``slack`` divided by the number of characters or words.
    """

    char_distance: float = 0.17
    min_chars: int = 80
    char_slack: float = 25.0
    word_distance: float = 0.3
    min_words: int = 20
    word_slack: float = 4.0


def fit_reference_profiles(docs: DataFrame, n_common: int = 11) -> DataFrame:
    """Compute ``lang, n_docs, class_shares, common_words, word_shares`` from the documents that pass the base rules.

    ``class_shares`` are medians across documents, so a minority of low-quality documents does not skew the profile.
    In addition to the top ``n_common`` words, there is one bin for symbol-only words and one for words that
    repeat the previous word. The last element of ``word_shares`` is the proportion of all remaining words.
    There is no minimum document count per language, and unlabelled documents get a profile under ``""``.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(_language_column(docs), coalesce("text", lit("")).alias("text"))
    partial_counts = texts.mapInArrow(
        _tally, "lang string, word string, class bigint, share bigint, n bigint"
    )
    counts = snapshot(
        partial_counts.groupBy("lang", "word", "class", "share").agg(
            F.sum("n").alias("n")
        )
    )

    class_window = Window.partitionBy("lang", "class")
    class_medians = (
        counts.frame.where("word IS NULL")
        .withColumns(
            {
                "n_docs": F.sum("n").over(class_window),
                "so_far": F.sum("n").over(class_window.orderBy("share")),
            }
        )
        .where("2 * so_far >= n_docs AND 2 * (so_far - n) < n_docs")
        .groupBy("lang", "n_docs")
        .agg(sort_array(collect_list(struct("class", "share"))).alias("classes"))
    )
    word_counts = counts.frame.where("word IS NOT NULL")
    is_regular_word = ~col("word").isin(SPECIAL_WORDS)
    top_words = top_k(
        word_counts,
        ["lang"],
        [is_regular_word, desc("n"), "word"],
        len(SPECIAL_WORDS) + n_common,
    )
    top_words = top_words.groupBy("lang").agg(
        sort_array(collect_list(struct("rank", "word", "n"))).alias("common")
    )
    language_stats = class_medians.join(top_words, "lang").join(
        word_counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang"
    )
    references = language_stats.selectExpr(
        "lang",
        "n_docs",
        f"transform(classes.share, steps -> steps / {_SHARE_STEPS}) AS class_shares",
        "common.word AS common_words",
        "transform(array_append(common.n, aggregate(common.n, total, (rest, n) -> rest - n)), n -> n / total)"
        " AS word_shares",
    )
    return advance_snapshot(counts, references).frame


def judge_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return full-text quality metrics and a ``kept`` flag for every row of ``docs``, including duplicates.

    ``base_failed`` is true if a text is null, has fewer than 20 words, or has over 30% of its words in
    repeated 8-grams. ``kept`` is false for those rows, and for rows where ``char_distance`` or
    ``word_distance`` exceeds ``thresholds``. ``references`` defaults to profiles fitted on ``docs``.

    A document with a ``lang`` is compared only with that language's profile. If ``lang`` is null or empty, or
    the column is missing, the nearest profile is used. If a document has no words or no matching profile,
    its distances are null and only the base rules apply. Very long texts are processed without
    chunking, which takes about 30 bytes of memory per character.
    """
    doc_id = col("row.doc_id").cast("bigint").alias("doc_id")
    return _apply_quality_rules(docs, references, thresholds).select(
        doc_id, "measured.*", "kept"
    )


def keep_good(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass the checks in :func:`judge_quality`."""
    return (
        _apply_quality_rules(docs, references, thresholds).where("kept").select("row.*")
    )


def _language_column(docs: DataFrame) -> Column:
    label = col("lang") if "lang" in docs.columns else lit(None)
    return coalesce(label.cast("string"), lit("")).alias("lang")


def _apply_quality_rules(
    docs: DataFrame, references: DataFrame | None, thresholds: QualityThresholds
) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    references = fit_reference_profiles(docs) if references is None else references
    if (n_languages := references.count()) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} different values, so it cannot be naming languages"
        )
    broadcast_references = docs.sparkSession.sparkContext.broadcast(
        {row.lang: row.asDict() for row in references.collect()}
    )
    counts_schema = ", ".join(f"{name} bigint" for name in COUNTS)

    @arrow_udf(
        f"{counts_schema}, base_failed boolean, char_distance double, word_distance double"
    )
    def compute_metrics(text: pa.Array, lang: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text.fill_null(""), "lang": lang})
        return pa.concat_arrays(
            [
                _measure(broadcast_references.value, block)
                for block in rebatch_by_size([batch], "text")
            ]
        )

    def exceeds_threshold(
        distance_field: str,
        threshold: float,
        length_field: str,
        min_length: int,
        slack: float,
    ) -> Column:
        n = col("measured")[length_field]
        max_distance = sqrt(threshold**2 + slack / greatest(n, lit(1)))
        return (n >= min_length) & (
            zeroifnull(col("measured")[distance_field]) > max_distance
        )

    is_rejected = (
        col("measured.base_failed")
        | exceeds_threshold(
            "char_distance",
            thresholds.char_distance,
            "word_chars",
            thresholds.min_chars,
            thresholds.char_slack,
        )
        | exceeds_threshold(
            "word_distance",
            thresholds.word_distance,
            "n_words",
            thresholds.min_words,
            thresholds.word_slack,
        )
    )
    rows = docs.select(struct("*").alias("row"), _language_column(docs))
    return rows.withColumn("measured", compute_metrics("row.text", "lang")).withColumn(
        "kept", ~is_rejected
    )


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts and histograms of per-document character class proportions for each batch and language."""
    for block in rebatch_by_size(batches, "text", _BLOCK_BYTES):
        profiles = TextProfiles(block["text"])
        languages = block["lang"].dictionary_encode()
        doc_lang_ids = languages.indices.to_numpy().astype(np.int64)
        vocabulary, words = profiles.plain_words
        is_valid = ~profiles.base_failed

        def count_by_language(
            doc_idx: np.ndarray, item_ids: np.ndarray
        ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
            counts = pd.Series(
                (item_ids * len(languages.dictionary) + doc_lang_ids[doc_idx])[
                    is_valid[doc_idx]
                ]
            ).value_counts(sort=False)
            items, lang_ids = np.divmod(
                counts.index.to_numpy(), len(languages.dictionary)
            )
            return languages.dictionary.take(lang_ids), items, counts.to_numpy()

        lang, word_ids, n = count_by_language(
            profiles.text_of_word, words.astype(np.int64)
        )
        yield _build_word_count_batch(lang, vocabulary.take(word_ids), n)
        # Emit zero counts so that every language has the special bins, even if they are empty.
        zeros = np.zeros(len(languages.dictionary), np.int64)
        for special_word in SPECIAL_WORDS:
            yield _build_word_count_batch(
                languages.dictionary,
                pa.array([special_word] * len(zeros), vocabulary.type),
                zeros,
            )

        share_bins = np.rint(
            _SHARE_STEPS
            * profiles.classes
            / np.maximum(profiles.classes.sum(axis=1, keepdims=True), 1)
        )
        doc_idx, char_class = np.indices(share_bins.shape).reshape(2, -1)
        lang, bin_keys, n = count_by_language(
            doc_idx,
            share_bins.ravel().astype(np.int64) * len(CHAR_CLASSES) + char_class,
        )
        share, char_class = np.divmod(bin_keys, len(CHAR_CLASSES))
        yield pa.record_batch(
            {
                "lang": lang,
                "word": pa.nulls(len(n), pa.string()),
                "class": char_class,
                "share": share,
                "n": n,
            }
        )


def _build_word_count_batch(
    lang: pa.Array, word: pa.Array, n: np.ndarray
) -> pa.RecordBatch:
    nulls = pa.nulls(len(n), pa.int64())
    return pa.record_batch(
        {"lang": lang, "word": word, "class": nulls, "share": nulls, "n": n}
    )


def _measure(references: dict[str, dict], block: pa.RecordBatch) -> pa.Array:
    profiles = TextProfiles(block["text"])
    best_distances = np.full((2, block.num_rows), np.inf)
    languages = block["lang"].dictionary_encode()
    for lang_id, lang in enumerate(languages.dictionary.to_pylist()):
        rows = np.flatnonzero(languages.indices.to_numpy() == lang_id)
        for reference in filter(
            None, map(references.get, [lang] if lang else sorted(references))
        ):
            word_counts = profiles.word_counts(reference["common_words"], rows)
            distances = np.stack(
                [
                    jensen_shannon_distance(
                        profiles.classes[rows], np.array(reference["class_shares"])
                    ),
                    jensen_shannon_distance(
                        word_counts, np.array(reference["word_shares"])
                    ),
                ]
            )
            is_closer = distances.sum(axis=0) < best_distances[:, rows].sum(axis=0)
            best_distances[:, rows[is_closer]] = distances[:, is_closer]
    columns = {name: getattr(profiles, name) for name in [*COUNTS, "base_failed"]}
    for name, distance in zip(["char_distance", "word_distance"], best_distances):
        columns[name] = pa.array(
            distance, mask=np.isinf(distance) | (profiles.n_words == 0)
        )
    return pa.record_batch(columns).to_struct_array()
