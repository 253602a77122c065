"""CLI for the corpus operators. Each command reads one directory and writes a new one, so they can be chained."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from weftline.llm import (
    decontamination,
    hard_negatives,
    language_model,
    lexical_search,
    line_dedup,
    near_duplicates,
    neighbours,
    packing,
    quality,
    site_templates,
    suffix_dedup,
    token_files,
    warc,
)
from weftline.llm.shards import commit_table
from weftline.session import get_session
from weftline.sources import files

# A command returns a DataFrame to write as Parquet, or None if it writes its own output format.
Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = get_session(f"weftline.llm {args.command}")
    try:
        if files.exists(spark, args.output):
            raise FileExistsError(f"{args.output} already exists")
        if (result := args.run(spark, args)) is not None:
            commit_table(result, args.output)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"weftline.llm: {error}", file=sys.stderr)
        return 1
    return 0


def _write_warc(spark: SparkSession, args: Namespace) -> None:
    """Write pages to WARC archives, deduplicating identical payloads."""
    warc.write_warc(spark.read.parquet(args.input), args.output, args.date, args.shards)


def _read_warc(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read WARC archives into a table of pages."""
    return warc.restore_pages(spark, args.input)


def _extract_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the main text of each page as a document."""
    texts = site_templates.extract_text(spark.read.parquet(args.input))
    return texts.selectExpr("page_id AS doc_id", "text", "url")


def _filter_quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that are statistical outliers for their language."""
    return (quality.judge_quality if args.report else quality.keep_good)(
        spark.read.parquet(args.input)
    )


def _dedup_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove exact and near duplicates of earlier lines."""
    operator = line_dedup.dedup_lines if args.report else line_dedup.drop_repeated_lines
    return operator(spark.read.parquet(args.input), args.max_edits)


def _dedup_passages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove later copies of repeated passages and list the removed spans."""
    docs = spark.read.parquet(args.input)
    return suffix_dedup.remove_repeats(docs, args.min_bytes, not args.all_copies).drop(
        "kept"
    )


def _dedup_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    operator = (
        near_duplicates.duplicate_classes
        if args.report
        else near_duplicates.drop_near_duplicates
    )
    return operator(
        spark.read.parquet(args.input),
        near_duplicates.SimilarityConfig(args.threshold, args.words),
    )


def _decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    operator = (
        decontamination.contamination
        if args.report
        else decontamination.drop_contaminated
    )
    docs = spark.read.parquet(args.input)
    benchmark = spark.read.parquet(args.benchmark)
    return operator(docs, benchmark, args.window, args.slop)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score documents with an n-gram model trained on the whole corpus."""
    return language_model.score_documents(
        spark.read.parquet(args.input), order=args.order
    )


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenise documents and pack them into padded training sequences."""
    docs = spark.read.parquet(args.input)
    packed_df = packing.pack_documents(docs, args.tokenizer, args.end_id, args.capacity)
    return packing.build_padded_sequences(packed_df, args.capacity, args.pad_id)


def _write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Store the token ids of documents as compressed files."""
    token_files.write_token_files(
        spark.read.parquet(args.input), args.output, args.tokenizer, args.end_id
    )


def _read_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode token files into a table of token ids per document."""
    return token_files.read_token_files(spark, args.input)


def _mine_negatives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mine hard negatives: rows with a different label that score nearly as high as an anchor's positives."""
    config = hard_negatives.MiningConfig(args.positives, args.negatives, *args.percent)
    return hard_negatives.mine_hard_negatives(
        spark.read.parquet(args.input), expr(args.anchors), config
    )


def _index_vectors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a graph index for nearest-neighbour search."""
    embeddings = spark.read.parquet(args.input)
    if not args.extend:
        return neighbours.build_index(embeddings)
    index = spark.read.parquet(args.extend)
    return index.unionByName(neighbours.build_incremental_shards(index, embeddings))


def _search_vectors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the nearest neighbours of query vectors in a stored index."""
    index = spark.read.parquet(args.input)
    queries = spark.read.parquet(args.queries)
    neighbours_df = neighbours.find_nearest_neighbours(
        index, queries, args.k, args.width
    )
    return (
        neighbours.recall(
            neighbours_df, neighbours.find_exact_neighbours(index, queries, args.k)
        )
        if args.recall
        else neighbours_df
    )


def _search_texts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank documents for each query text."""
    docs = spark.read.parquet(args.input)
    queries = spark.read.parquet(args.items)
    return lexical_search.rank_documents(docs, queries, args.k)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="weftline.llm",
        description="Prepare a text corpus for training a language model.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str,
        handler: Command,
        is_filter: bool = False,
        needs_tokenizer: bool = False,
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        command.add_argument("input")
        command.add_argument("output", help="a folder that does not exist yet")
        if is_filter:
            command.add_argument(
                "--report",
                action="store_true",
                help="write the findings for every document instead",
            )
        if needs_tokenizer:
            command.add_argument(
                "--tokenizer",
                required=True,
                help="a JSON file of the tokenizers library",
            )
            command.add_argument(
                "--end-id",
                type=int,
                required=True,
                help="the id that ends each document",
            )
        return command

    command = add_command("write-warc", _write_warc)
    command.add_argument(
        "--date",
        required=True,
        help="the date of all records, such as 2025-03-01T00:00:00Z",
    )
    command.add_argument(
        "--shards", type=int, help="number of id ranges; by default one per task"
    )

    add_command("read-warc", _read_warc)
    add_command("extract-text", _extract_text)
    add_command("filter-quality", _filter_quality, is_filter=True)
    add_command("dedup-lines", _dedup_lines, is_filter=True).add_argument(
        "--max-edits", type=int, default=1
    )

    command = add_command("dedup-passages", _dedup_passages)
    command.add_argument("--min-bytes", type=int, default=200)
    command.add_argument(
        "--all-copies", action="store_true", help="remove the first copy too"
    )

    command = add_command("dedup-documents", _dedup_documents, is_filter=True)
    command.add_argument(
        "--threshold",
        type=float,
        default=0.8,
        help="least Jaccard similarity of a link",
    )
    command.add_argument("--words", type=int, default=5, help="words per shingle")

    command = add_command("decontaminate", _decontaminate, is_filter=True)
    command.add_argument(
        "--benchmark", required=True, help="a table with item_id and text"
    )
    command.add_argument("--window", type=int, default=10, help="words per passage")
    command.add_argument(
        "--slop", type=int, default=0, help="other words that may lie within a passage"
    )

    add_command("score", _score).add_argument("--order", type=int, default=3)

    command = add_command("pack", _pack, needs_tokenizer=True)
    command.add_argument("--capacity", type=int, default=4096, help="ids per sequence")
    command.add_argument("--pad-id", type=int, default=0)

    add_command("write-tokens", _write_tokens, needs_tokenizer=True)
    add_command("read-tokens", _read_tokens)

    command = add_command("mine-negatives", _mine_negatives)
    command.add_argument(
        "--anchors", default="true", help="an SQL condition that the anchors meet"
    )
    command.add_argument(
        "--positives", type=int, default=5, help="positives per anchor"
    )
    command.add_argument(
        "--negatives", type=int, default=5, help="negatives per positive"
    )
    command.add_argument(
        "--percent",
        type=int,
        nargs=2,
        default=(80, 100),
        help="bounds, of the positive's score",
    )

    command = add_command("index-vectors", _index_vectors)
    command.add_argument(
        "--extend",
        help="a stored index to take the graphs from; only other ids are indexed",
    )

    command = add_command("search-vectors", _search_vectors)
    command.add_argument(
        "--queries", required=True, help="a table with vec_id and embedding"
    )
    command.add_argument("--k", type=int, default=20)
    command.add_argument(
        "--width", type=int, default=96, help="nodes in the beam of a search"
    )
    command.add_argument(
        "--recall",
        action="store_true",
        help="write each query's recall against brute force instead",
    )

    command = add_command("search-texts", _search_texts)
    command.add_argument("--items", required=True, help="a table with item_id and text")
    command.add_argument("--k", type=int, default=10)
    return parser
