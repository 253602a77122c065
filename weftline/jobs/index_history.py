"""Version history of an editable index: record validity intervals (SCD Type 2) and document frequency over time.

``docs_df`` holds the initial ``doc_id, text`` records; several may share an id. In ``edits_df``, a put replaces a
document's records with one record and a delete removes them. Other kinds are ignored, and rows with the same
``edit_id`` count once. Ties on document and timestamp go to the highest ``edit_id``, regardless of arrival order.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc

from weftline.functions.arrays import elements
from weftline.jobs.editable_index import PUT, is_supported_edit
from weftline.operators.tables.asof import FORWARD, asof_join
from weftline.operators.text.index import tokenize
from weftline.plans.joins import adaptive_lookup
from weftline.plans.ranking import top_k
from weftline.plans.snapshots import snapshot
from weftline.plans.sweeps import running


def build_version_history(docs_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Return ``doc_id, edit_id, text, valid_from, valid_to`` for every current and historical record.

    A record is valid from its edit (inclusive) until the document's next edit (exclusive). Initial records have
    a null ``edit_id`` and ``valid_from``, and current records have a null ``valid_to``.
    """
    valid_edits_df = edits_df.where(is_supported_edit() & col("edited_at").isNotNull())
    deduplicated_df = top_k(
        valid_edits_df, ["doc_id", "edited_at"], [desc("edit_id")], 1
    )
    changes = snapshot(
        deduplicated_df.selectExpr(
            "doc_id", "edit_id", "edit_kind", "text", "edited_at AS valid_from"
        )
    )
    upserts = changes.where(col("edit_kind") == PUT).select(
        "doc_id", "edit_id", "text", "valid_from"
    )
    end_times = changes.select("doc_id", valid_to="valid_from")
    edited_versions_df = asof_join(
        upserts,
        end_times,
        ["doc_id"],
        "valid_from",
        "valid_to",
        FORWARD,
        inclusive=False,
    )
    first_edit_times = end_times.grouped("doc_id", valid_to=F.min("valid_to"))
    initial_versions_df = adaptive_lookup(
        docs_df.select("doc_id", "text"), first_edit_times, "doc_id", "left"
    )
    return edited_versions_df.unionByName(initial_versions_df, allowMissingColumns=True)


def get_corpus_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the ``doc_id, text`` rows of :func:`build_version_history` valid at ``as_of``, for indexing or search."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    not_expired = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history_df.where(has_started & not_expired).select("doc_id", "text")


def document_frequency_changes(history_df: DataFrame) -> DataFrame:
    """Return ``term, changed_at, growth, df`` for each change in the number of records containing a term.

    A null ``changed_at`` represents the initial records. An edit that retains a term does not change its count.
    Each record is tokenized once, and running totals for frequently changing terms are computed in slices.
    """
    terms_df = elements(
        tokenize(history_df.select("text", "valid_from", "valid_to")),
        array_distinct("terms"),
        "term",
    )
    deltas_df = terms_df.selectExpr(
        "term", "stack(2, valid_from, 1, valid_to, -1) AS (changed_at, step)"
    )
    effective_deltas_df = deltas_df.where("step > 0 OR changed_at IS NOT NULL")
    changes = snapshot(
        effective_deltas_df.groupBy("term", "changed_at")
        .agg(F.sum("step").alias("growth"))
        .where("growth != 0")
    )
    return running(
        changes.select("*", df="growth"), ["term"], ["changed_at"], {"df": F.sum}
    )
