"""Extract the main text of web pages by removing boilerplate that repeats across a site.

The first pass hashes every element subtree, and Spark counts the pages per host that contain each hash.
The frequent subtrees form that host's template, which the second pass removes. Parsing twice is cheaper than
storing and shuffling parsed pages.

The text of menus, ads and footers often varies between pages, so each subtree is also hashed by structure alone.
A structural hash is counted only on pages where it is mostly links, or is a small part outside the main content.

Hosts with too few pages to learn a template fall back to markup hints: tags, roles, classes and ids.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    lower,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weftline.llm.batches import rebatch_by_size, configure_arrow_batch_size
from weftline.llm.markup import ParsedPage
from weftline.llm.stories import MainContent
from weftline.plans.joins import lookup
from weftline.plans.snapshots import advance_snapshot, snapshot

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"

_FINGERPRINTS = pa.schema(
    {
        "host": pa.string(),
        "content": pa.binary(),
        "subtrees": pa.list_(
            pa.struct({"subtree": pa.int64(), "in_story": pa.bool_()})
        ),
    }
)
_TEXTS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_template_blocks": pa.int64(),
    }
)


def learn_templates(
    pages: DataFrame,
    min_pages: int = 4,
    min_share: float = 0.5,
    min_article_share: float = 0.9,
) -> DataFrame:
    """Return ``host, n_pages, template`` for each host with a template, where ``template`` lists subtree hashes.

    A subtree must occur on at least ``min_pages`` pages and on ``min_share`` of its host's pages. If it usually
    occurs inside the main content, ``min_article_share`` applies instead, since authors reuse their own paragraphs.
    A template therefore has at most ``1 / min_share`` times as many hashes as an average page. Pages are
    deduplicated by main content, and pages without a host are ignored.
    """
    configure_arrow_batch_size(pages.sparkSession)
    pages_with_host = pages.select(_host_column(), _html_column()).where("host != ''")
    fingerprints = pages_with_host.mapInArrow(
        _fingerprint, from_arrow_schema(_FINGERPRINTS)
    )
    distinct_pages = snapshot(
        fingerprints.groupBy("host", "content").agg(F.min("subtrees").alias("subtrees"))
    )
    subtree_counts = (
        distinct_pages.frame.select("host", inline("subtrees"))
        .groupBy("host", "subtree")
        .agg(
            count("*").alias("n"), expr("2 * count_if(in_story) > count(1) AS in_story")
        )
        .where(col("n") >= min_pages)
    )
    with_totals = lookup(
        subtree_counts,
        distinct_pages.grouped("host", n_pages=count("*")),
        "host",
        load="n_pages",
    )
    min_count = when(col("in_story"), min_article_share).otherwise(min_share) * col(
        "n_pages"
    )
    frequent = with_totals.where(col("n") >= min_count)
    return advance_snapshot(
        distinct_pages,
        frequent.groupBy("host", "n_pages").agg(
            collect_set("subtree").alias("template")
        ),
    ).frame


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, url, text, n_template_blocks`` for every row of ``pages``, including duplicates.

    ``templates`` defaults to those learned from ``pages``. After removing boilerplate identified by templates and
    markup hints, the text comes from the ``main`` and ``article`` elements if they contain most of what remains,
    and otherwise from all blocks that are not mostly links. Character references are decoded, whitespace within
    a block is collapsed, and blocks are separated by a blank line. Null HTML produces empty text, and a null URL
    matches no template. Pages are parsed in full, regardless of length or nesting depth, in linear time and memory.
    """
    configure_arrow_batch_size(pages.sparkSession)
    templates = learn_templates(pages) if templates is None else templates
    rows = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        _host_column(),
        _html_column(),
    )
    with_templates = lookup(rows, templates, "host", "left", load="n_pages").drop(
        "host", "n_pages"
    )
    return with_templates.mapInArrow(_extract_text_batches, from_arrow_schema(_TEXTS))


def main_blocks(page: ParsedPage, template: set[int]) -> tuple[list[str], int]:
    """Return the text of each main content block and the number of blocks that match the template."""
    content = MainContent(page)
    template_blocks = content.template_blocks(template)
    return [block.text for block in content.main_blocks(template_blocks)], len(
        template_blocks
    )


def _host_column() -> Column:
    return lower(regexp_extract(coalesce("url", lit("")), _HOST, 1)).alias("host")


def _html_column() -> Column:
    return coalesce("html", lit("")).alias("html")


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "html"):
        rows = batch.to_pylist()
        for row in rows:
            content = MainContent(ParsedPage(row["html"]))
            row["content"], row["subtrees"] = content.digest(), sorted(
                content.marks().items()
            )
        yield pa.RecordBatch.from_pylist(rows, _FINGERPRINTS)


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "html"):
        rows = batch.to_pylist()
        for row in rows:
            texts, row["n_template_blocks"] = main_blocks(
                ParsedPage(row["html"]), set(row["template"] or ())
            )
            row["text"] = "\n\n".join(texts)
        yield pa.RecordBatch.from_pylist(rows, _TEXTS)
