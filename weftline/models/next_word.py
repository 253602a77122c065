"""Predict the next word of a line with a trigram model that backs off to bigrams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, when

from weftline.functions.arrays import elements
from weftline.operators.text.ngrams import preceding_context, ngram_counts
from weftline.plans.joins import lookup
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import Snapshot, snapshot
from weftline.sources.store import TableStore, publish


@dataclass(frozen=True)
class NextWordModel:
    """Maps each ``context`` of one or two words to its ``predicted`` next word."""

    predictions: Snapshot

    @classmethod
    def fit(cls, lines: DataFrame) -> NextWordModel:
        """Learn the most frequent next word for each context, breaking ties by ascending code point order."""
        top_words = top_k(
            ngram_counts(lines, [2, 3]), ["context"], [desc("n_occurrences"), "word"], 1
        )
        return cls(
            snapshot(top_words.select("context", col("word").alias("predicted")))
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, replacing any existing model."""
        publish(path, {"predictions": self.predictions.frame})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NextWordModel:
        """Load the latest model saved at ``path``."""
        return cls(TableStore(spark, path).latest().table("predictions"))

    def evaluate(self, lines: DataFrame, by: str) -> DataFrame:
        """Return ``n_cases, n_predicted, n_correct, accuracy`` per value of ``by``, excluding each line's first word."""
        cases = (
            elements(lines, "words", "word")
            .where("index > 0")
            .groupBy(
                by,
                preceding_context(2).alias("two_words"),
                preceding_context(1).alias("one_word"),
                "word",
            )
            .agg(count("*").alias("n"))
        )
        cases = lookup(
            cases,
            self.predictions.select(two_words="context", first="predicted"),
            "two_words",
            "left",
        )
        cases = lookup(
            cases,
            self.predictions.select(one_word="context", second="predicted"),
            "one_word",
            "left",
        )
        predicted = coalesce("first", "second")
        n = col("n")
        totals = cases.groupBy(by).agg(
            F.sum(n).alias("n_cases"),
            F.sum(when(predicted.isNotNull(), n).otherwise(0)).alias("n_predicted"),
            F.sum(when(predicted == col("word"), n).otherwise(0)).alias("n_correct"),
        )
        return totals.withColumn("accuracy", col("n_correct") / col("n_cases"))
