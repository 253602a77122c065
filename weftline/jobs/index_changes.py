"""Compute the postings that document edits add and remove, so an index replica can be updated incrementally.

Each record produces one ``term, doc_id, tf`` posting per distinct term. Records that share an id can produce
duplicate postings, so the index is a multiset.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weftline.jobs.editable_index import PUT, is_supported_edit, get_latest_edits
from weftline.operators.tables import differences
from weftline.operators.text import index
from weftline.plans.joins import adaptive_lookup
from weftline.plans.snapshots import scratch_scope, snapshot
from weftline.sources.store import TableStore

CHANGES = "changes"


class InvalidChangesError(ValueError):
    """Raised when applying the changes to the old postings does not produce the new postings."""


def texts_to_postings(docs_df: DataFrame) -> DataFrame:
    """Tokenize ``doc_id, text`` rows and return their postings."""
    return index.record_postings(index.tokenize(docs_df.select("doc_id", "text")))


def publish_changes(
    docs_df: DataFrame, edits_df: DataFrame, root: str, validate: bool = True
) -> DataFrame:
    """Write ``term, doc_id, tf, change, n_copies`` to the ``changes`` table of the store at ``root`` and return it.

    Only each document's latest put or delete applies, by ``edited_at`` and then highest ``edit_id``. A put replaces
    its records with a single record, and a delete removes them. Only edited documents are tokenized for the diff.

    With ``validate``, the full old and new postings are also computed, without a shuffle. If their difference
    does not match the changes, for example because the input changed during the run, nothing is published.
    """
    spark = docs_df.sparkSession
    store = TableStore(spark, root)
    old_docs_df = docs_df.select("doc_id", "text")
    with scratch_scope(spark), store.transaction() as transaction:
        latest_edits = snapshot(
            get_latest_edits(edits_df.where(is_supported_edit())).select(
                "doc_id", "edit_kind", "text"
            )
        )
        edited_ids = latest_edits.summary(lambda df: df.select("doc_id"))
        upserts_df = latest_edits.frame.where(col("edit_kind") == PUT).select(
            "doc_id", "text"
        )
        superseded_df = adaptive_lookup(old_docs_df, edited_ids, "doc_id", "semi")
        changes = transaction.replace(
            CHANGES,
            differences.change_set(
                texts_to_postings(superseded_df), texts_to_postings(upserts_df)
            ),
        )
        new_docs_df = adaptive_lookup(
            old_docs_df, edited_ids, "doc_id", "anti"
        ).unionByName(upserts_df)
        if validate and not differences.verify_changes(
            texts_to_postings(old_docs_df),
            changes.frame,
            texts_to_postings(new_docs_df),
        ):
            raise InvalidChangesError(
                "the changes do not lead from the old postings to the new ones"
            )
    return store.latest().read(CHANGES)
