"""Command-line interface. Each command is a function that takes a SparkSession and the parsed arguments."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from weftline.jobs import file_jobs, loading, validation
from weftline.jobs.arrival_delays import PERCENTILES, ArrivalDelays
from weftline.jobs.cycle_table import CycleTable
from weftline.jobs.editable_index import EditableIndex
from weftline.jobs.index_changes import publish_changes
from weftline.jobs.similar_pairs_table import SimilarPairsTable
from weftline.operators.sets.catalog import LEFT, RIGHT
from weftline.queries.registry import QUERIES
from weftline.session import get_session
from weftline.sources import tables
from weftline.streaming.answers import UnansweredEdges
from weftline.streaming.graph import CycleAlerts, EdgeTableUpdates, RecentCounts
from weftline.streaming.ratings import RecommendationUpdates
from weftline.streaming.sessions import RatingSessions
from weftline.streaming.sets import MembershipFlags, WindowedSimilarityJoin
from weftline.streaming.silences import ItemInactivityAlerts
from weftline.streaming.text import (
    IndexUpdates,
    LineSample,
    RelativeFrequencyUpdates,
    TrendingWords,
    VocabularyGrowth,
)

Command = Callable[[SparkSession, Namespace], None]

# Maps each streaming job name to its class and the tables whose schemas its input directories must match.
STREAM_JOBS = {
    "index": (IndexUpdates, ["corpus_docs"]),
    "relative-frequency": (RelativeFrequencyUpdates, ["text_lines"]),
    "trending-words": (TrendingWords, ["text_lines"]),
    "vocabulary-growth": (VocabularyGrowth, ["corpus_docs"]),
    "line-sample": (LineSample, ["text_lines"]),
    "edge-table": (EdgeTableUpdates, ["graph_edges"]),
    "cycle-alerts": (CycleAlerts, ["graph_edges"]),
    "recent-counts": (RecentCounts, ["graph_edges"]),
    "unanswered-edges": (UnansweredEdges, ["graph_edges"]),
    "similarity-join": (WindowedSimilarityJoin, ["left_sets", "right_sets"]),
    "membership": (MembershipFlags, ["right_sets"]),
    "recommendations": (RecommendationUpdates, ["user_ratings"]),
    "rating-sessions": (RatingSessions, ["user_ratings"]),
    "silent-items": (ItemInactivityAlerts, ["user_ratings"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(get_session(f"weftline {args.command}"), args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"weftline: {error}", file=sys.stderr)
        return 1
    return 0


def _index(spark: SparkSession, args: Namespace) -> None:
    """Build a TF-IDF inverted index from document files."""
    file_jobs.build_index(
        spark, args.input, args.output, args.files, args.replace, args.keep_empty
    )


def _lookup(spark: SparkSession, args: Namespace) -> None:
    """Fetch the postings of some terms from an index, without scanning it."""
    queries_df = spark.createDataFrame([(term,) for term in args.terms], "text string")
    _write_or_show(file_jobs.look_up(spark, args.index, queries_df), args)


def _relative_frequency(spark: SparkSession, args: Namespace) -> None:
    """Write the share of each word that follows another on a line."""
    file_jobs.compute_relative_frequency(
        spark, args.input, args.output, not args.all_tokens
    )


def _count_cycles(spark: SparkSession, args: Namespace) -> None:
    """Print the number of directed cycles of length k in edge files."""
    count_df = file_jobs.count_cycles_in_files(
        spark, args.input, args.k, args.quarantine, args.strict, args.distinct_by
    )
    print(count_df.first().n_cycles)


def _break_cycles(spark: SparkSession, args: Namespace) -> None:
    """Remove few edges from the graph in edge files, so that no cycle remains."""
    file_jobs.break_cycles_in_files(spark, args.input, args.output, args.strict)


def _layers(spark: SparkSession, args: Namespace) -> None:
    """Write the vertices of the graph in edge files in dependency order."""
    file_jobs.layer_graph_in_files(spark, args.input, args.output, args.strict)


def _similarity_join(spark: SparkSession, args: Namespace) -> None:
    """Write the pairs of two collections whose Jaccard similarity reaches a threshold."""
    file_jobs.join_set_files(
        spark, args.r, args.s, args.output, args.threshold, args.strict
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Count good and bad lines per input file."""
    _write_or_show(
        validation.build_file_report(spark, args.input, args.kind).orderBy(
            "file_name", "status"
        ),
        args,
    )


def _profile_json(spark: SparkSession, args: Namespace) -> None:
    """Store the paths and types in a column of JSON texts, and quarantine the malformed rows."""
    profile = validation.publish_json_profile(
        spark.read.parquet(args.input), args.column, args.store
    )
    _write_or_show(profile.paths.orderBy("path", "json_type"), args)


def _load_documents(spark: SparkSession, args: Namespace) -> None:
    """Load new document files into a stored table."""
    print(f"{loading.DocumentTable(spark, args.store).load(args.input)} new files")


def _load_edges(spark: SparkSession, args: Namespace) -> None:
    """Merge new edge files into a stored table."""
    print(f"{loading.EdgeTable(spark, args.store).load(args.input)} new files")


def _load_sets(spark: SparkSession, args: Namespace) -> None:
    """Load new set files into a stored table."""
    print(
        f"{loading.SetTable(spark, args.store).load(args.input, args.side)} new files"
    )


def _update_index(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of edits into a stored index."""
    index = EditableIndex(spark, args.store)
    if args.documents:
        index.build(tables.read_batch(spark, args.documents, "corpus_docs"))
    index.apply(tables.read_batch(spark, args.edits, "doc_edits"), args.batch)
    _write_or_show(index.postings(), args)


def _index_changes(spark: SparkSession, args: Namespace) -> None:
    """Store the postings that some edits add and remove."""
    docs_df = tables.read_batch(spark, args.documents, "corpus_docs")
    _write_or_show(
        publish_changes(
            docs_df, tables.read_batch(spark, args.edits, "doc_edits"), args.store
        ),
        args,
    )


def _update_delays(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of edge events into the stored daily summaries of their delays."""
    ArrivalDelays(spark, args.store).add(
        tables.read_batch(spark, args.edges, "graph_edges"), args.batch
    )


def _delays(spark: SparkSession, args: Namespace) -> None:
    """Estimate percentiles of the delays in a period from the stored summaries."""
    _write_or_show(
        ArrivalDelays(spark, args.store).between(
            args.first, args.last, args.percentiles
        ),
        args,
    )


def _update_cycles(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of edges into a stored graph, and list the vertex sets that it closes."""
    cycle_table = CycleTable(spark, args.store, args.k)
    cycle_table.merge(tables.read_batch(spark, args.edges, "graph_edges"), args.batch)
    _write_or_show(cycle_table.first_closed_by(args.batch), args)


def _update_pairs(spark: SparkSession, args: Namespace) -> None:
    """Upsert a batch of records into a stored table of similar pairs."""
    pairs_table = SimilarPairsTable(spark, args.store, args.threshold)
    left_df = tables.read_batch(spark, args.r, "left_sets")
    right_df = tables.read_batch(spark, args.s, "right_sets")
    pairs_table.apply(
        _rename_record_id(left_df), _rename_record_id(right_df), args.batch
    )
    _write_or_show(pairs_table.pairs(), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    job_class, table_names = STREAM_JOBS[args.job]
    if len(args.inputs) != len(table_names):
        raise ValueError(
            f"{args.job} reads {len(table_names)} input folders, not {len(args.inputs)}"
        )
    if args.known and job_class is not MembershipFlags:
        raise ValueError("--known applies to the membership job only")
    job = job_class(spark, args.store)
    if args.known:
        job.summarise(tables.read_batch(spark, args.known, "left_sets"))
    sources = (
        _rename_record_id(
            tables.read_stream(spark, path, table_name, args.files_per_batch)
        )
        for path, table_name in zip(args.inputs, table_names)
    )
    job.start(*sources, interval=args.every).awaitTermination()
    _write_or_show(job.result(), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    _write_or_show(QUERIES[args.name](spark, args.tables), args)


def _rename_record_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("record_id", "id")


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="weftline", description="Text, graph and set analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, handler: Command, *positional: str, has_result: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in positional:
            command.add_argument(argument)
        if has_result:
            command.add_argument(
                "--output",
                help="write the result here as Parquet, instead of showing its start",
            )
        return command

    command = add_command("index", _index, "input", "output")
    command.add_argument("files", type=int, help="number of output files")
    command.add_argument(
        "--replace", action="store_true", help="supersede an existing output folder"
    )
    command.add_argument(
        "--keep-empty",
        action="store_true",
        help="index the empty term between two spaces",
    )

    add_command("lookup", _lookup, "index", has_result=True).add_argument(
        "terms", nargs="+"
    )

    command = add_command("relative-frequency", _relative_frequency, "input", "output")
    command.add_argument(
        "--all-tokens",
        action="store_true",
        help="keep tokens that do not start with a to z",
    )

    command = add_command("count-cycles", _count_cycles, "input")
    command.add_argument("k", type=int, help="cycle length, 2 or more")
    command.add_argument(
        "--distinct-by", choices=["vertex_set", "rotation"], default="vertex_set"
    )
    command.add_argument(
        "--quarantine",
        help="new folder for invalid lines; without one, they fail the job",
    )
    command.add_argument(
        "--strict",
        action="store_true",
        help="fail on invalid lines even with a quarantine",
    )

    for name, handler in (("break-cycles", _break_cycles), ("layers", _layers)):
        add_command(name, handler, "input", "output").add_argument(
            "--strict", action="store_true", help="fail on invalid lines"
        )

    command = add_command("similarity-join", _similarity_join, "r", "s", "output")
    command.add_argument("threshold", type=float, help="above 0 and at most 1")
    command.add_argument("--strict", action="store_true", help="fail on invalid lines")

    add_command("report", _report, "input", has_result=True).add_argument(
        "kind", choices=validation.PARSERS
    )
    add_command(
        "profile-json", _profile_json, "input", "column", "store", has_result=True
    )
    add_command("load-documents", _load_documents, "input", "store")
    add_command("load-edges", _load_edges, "input", "store")
    add_command("load-sets", _load_sets, "input", "store").add_argument(
        "side", choices=[LEFT, RIGHT]
    )

    command = add_command(
        "update-index", _update_index, "store", "batch", "edits", has_result=True
    )
    command.add_argument(
        "--documents", help="the documents to start from, indexed on the first run only"
    )
    command = add_command(
        "update-cycles", _update_cycles, "store", "batch", "edges", has_result=True
    )
    command.add_argument("--k", type=int, default=4)
    command = add_command(
        "update-pairs", _update_pairs, "store", "batch", "r", "s", has_result=True
    )
    command.add_argument("--threshold", type=float, default=0.5)

    add_command(
        "index-changes", _index_changes, "store", "documents", "edits", has_result=True
    )
    add_command("update-delays", _update_delays, "store", "batch", "edges")
    command = add_command("delays", _delays, "store", has_result=True)
    command.add_argument(
        "first", type=date.fromisoformat, help="the first day, such as 2025-03-01"
    )
    command.add_argument("last", type=date.fromisoformat, help="the last day")
    command.add_argument("--percentiles", type=float, nargs="+", default=PERCENTILES)

    command = add_command("stream", _stream, has_result=True)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("store")
    command.add_argument("inputs", nargs="+")
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--known", help="for the membership job, the collection to summarise first"
    )

    command = add_command("query", _query, has_result=True)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    command.add_argument("tables")
    return parser
