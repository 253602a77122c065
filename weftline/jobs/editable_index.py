"""A stored TF-IDF index that supports batched document upserts and deletes.

It stores counts rather than weights, because a change to the document count N affects every weight. Each posting
is tagged with the version that wrote it, and an edit supersedes all earlier versions of its document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from weftline.jobs.maintained import MergeOnReadTables, drop_superseded
from weftline.operators.text import index
from weftline.plans.joins import lookup, filter_by_keys
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import snapshot
from weftline.sources.store import Transaction, Version

PUT = "put"
DELETE = "delete"

_INITIAL_BUILD = "build"


class EditableIndex(MergeOnReadTables):
    """Incremental index. Call :meth:`build` once, then :meth:`apply` for each batch of edits, in any order."""

    schemas = {
        "postings": "term string, doc_id bigint, tf bigint, n_records bigint, version bigint",
        "documents": "doc_id bigint, n_records bigint, version bigint",
        "edits": "doc_id bigint, edited_at timestamp, edit_id bigint, version bigint",
        "quarantine": "edit_id bigint, doc_id bigint, edit_kind string, text string, edited_at timestamp",
    }

    def build(self, docs_df: DataFrame) -> None:
        """Index the initial ``doc_id, text`` rows, unless already built. Edits always supersede these rows."""
        if not self.store.latest().has_applied(_INITIAL_BUILD):
            with self.transaction(_INITIAL_BUILD) as transaction:
                self._add(transaction, docs_df, version=0)

    def apply(self, edits_df: DataFrame, batch: str) -> None:
        """Merge the edits in ``batch``, unless it was already applied.

        Keep each document's latest edit by ``edited_at``, then highest ``edit_id``, regardless of arrival order.
        Edits other than puts and deletes are written to the ``quarantine`` table.
        """
        if self.store.latest().has_applied(f"edits/{batch}"):
            return
        with self.transaction(f"edits/{batch}") as transaction:
            incoming_edits = snapshot(
                get_latest_edits(edits_df.where(is_supported_edit()))
            )
            existing_edits = filter_by_keys(
                transaction.table("edits"), incoming_edits.select("doc_id"), "doc_id"
            )
            latest_applied = existing_edits.grouped(
                "doc_id", applied=F.max(struct("edited_at", "edit_id"))
            )
            joined_df = lookup(incoming_edits, latest_applied, "doc_id", "left")
            newer_edits_df = joined_df.where(
                "applied IS NULL OR struct(edited_at, edit_id) > applied"
            )
            self._append(
                transaction,
                "edits",
                newer_edits_df.withColumn("version", lit(transaction.number)),
            )
            self._add(
                transaction,
                newer_edits_df.where(col("edit_kind") == PUT),
                transaction.number,
            )
            self._append(
                transaction, "quarantine", edits_df.where(~is_supported_edit())
            )

    def postings(self, terms: Sequence[str] | None = None) -> DataFrame:
        """Return ``term, doc_id, tf, df, weight``, optionally filtered to ``terms``. Results match a full rebuild."""
        version = self.store.latest()
        all_postings = version.table("postings")
        selected_postings = (
            all_postings
            if terms is None
            else all_postings.where(col("term").isin(list(terms)))
        )
        n_docs = self.read("documents", version).agg(F.sum("n_records")).scalar()
        return index.compute_tf_idf_weights(
            drop_superseded(selected_postings, version.table("edits"), ["doc_id"]),
            n_docs,
        )

    def fold(self, name: str, df: DataFrame, version: Version) -> DataFrame:
        if name == "edits":
            return get_latest_edits(df)
        if name == "quarantine":
            return df.distinct()
        return drop_superseded(df, version.table("edits"), ["doc_id"])

    def _add(self, transaction: Transaction, docs_df: DataFrame, version: int) -> None:
        version_col = lit(version).alias("version")
        tokenized_df = index.tokenize(docs_df.select("doc_id", "text"))
        counts_df = index.posting_counts(tokenized_df).select("*", version_col)
        self._append(transaction, "postings", counts_df.sortWithinPartitions("term"))
        self._append(
            transaction,
            "documents",
            tokenized_df.groupBy("doc_id").agg(
                count("*").alias("n_records"), version_col
            ),
        )


def is_supported_edit() -> Column:
    """Return a null-safe predicate that is true for put and delete edits."""
    return col("edit_kind").isin(PUT, DELETE).eqNullSafe(True)


def get_latest_edits(edits_df: DataFrame) -> DataFrame:
    """Return each document's latest edit by ``edited_at``, breaking ties by highest ``edit_id``."""
    return top_k(edits_df, ["doc_id"], [desc("edited_at"), desc("edit_id")], 1).drop(
        "rank"
    )
