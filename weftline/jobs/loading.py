"""Incrementally load text files into typed tables.

Files are identified by name and a digest of their lines, so a file is loaded only once, even if it is
resubmitted from another directory. A file with a known name but different content is rejected. Files
whose path, size and modification time are unchanged are skipped without being read. A file's records,
quarantined lines and entry in the ``files`` table are committed atomically.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    every,
    lit,
    struct,
    xxhash64,
)

from weftline.jobs.maintained import MergeOnReadTables, sum_by_key
from weftline.sources import text_input
from weftline.sources.store import Version
from weftline.sources.text_input import Paths

_METADATA_SCHEMAS = {
    "files": "collection string, file_name string, length bigint, digest decimal(38), path string, modified timestamp",
    "quarantine": "collection string, file_name string, line string, reason string",
}


class ChangedFileError(ValueError):
    """Raised when files share a name but differ in content, within a load or across loads."""


class _FileLoader(MergeOnReadTables):
    def _load(
        self,
        source: Paths,
        collection: str,
        parse: Callable[[DataFrame], DataFrame],
        table: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> int:
        collection_col = lit(collection).alias("collection")
        known_files = self.read("files").where(col("collection") == collection)
        # The paths are held on the driver, as with any Spark file listing.
        unseen_files = (
            self._listing(source)
            .join(known_files, ["path", "length", "modified"], "anti")
            .select("path")
            .collect()
        )
        if not unseen_files:
            return 0
        with self.transaction() as transaction:
            incoming_files = self._append(
                transaction,
                "files",
                self._with_digests(_escape_glob_paths(unseen_files)).select(
                    "*", collection_col
                ),
            )
            paths = _escape_glob_paths(
                _find_new_files(incoming_files.frame, known_files)
            )
            if paths:
                parsed_df = parse(text_input.read_lines(self.spark, paths)).select(
                    "*", collection_col
                )
                self._append(
                    transaction, table, transform(text_input.accepted(parsed_df))
                )
                self._append(transaction, "quarantine", text_input.rejected(parsed_df))
        return len(paths)

    def _listing(self, source: Paths) -> DataFrame:
        files_df = self.spark.read.format("binaryFile").load(
            source if isinstance(source, str) else list(source)
        )
        return files_df.select(
            text_input.file_name(),
            "length",
            _file_path_column(),
            col("modificationTime").alias("modified"),
        )

    def _with_digests(self, paths: list[str]) -> DataFrame:
        """List files with their digests. A digest is a sum of line hashes, so it can be aggregated across splits."""
        line_hashes = self.spark.read.text(paths, lineSep="\n").select(
            _file_path_column(), xxhash64("value").alias("hash")
        )
        digests = line_hashes.groupBy("path").agg(
            F.sum(col("hash").cast("decimal(38)")).alias("digest")
        )
        return self._listing(paths).join(digests, "path", "left")


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("path")


def _escape_glob_paths(files: list[Row]) -> list[str]:
    """URL-decode file paths and escape glob characters so that Spark reads them literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(file.path)) for file in files]


def _find_new_files(incoming_files: DataFrame, known_files: DataFrame) -> list[Row]:
    """Return one ``path`` per new file name. Raise ``ChangedFileError`` if a name has conflicting contents."""
    fingerprint = struct("length", "digest")
    pending_files = (
        incoming_files.withColumn("is_new", lit(True))
        .union(known_files.withColumn("is_new", lit(False)))
        .groupBy("file_name")
        .agg(
            F.min("path").alias("path"),
            every("is_new").alias("is_new"),
            count_distinct(fingerprint).alias("n"),
        )
        .where("is_new OR n > 1")
        .collect()
    )
    if conflicting_names := sorted(
        file.file_name for file in pending_files if file.n > 1
    ):
        raise ChangedFileError(
            f"different files are offered under one name: {', '.join(conflicting_names)}"
        )
    return pending_files


class DocumentTable(_FileLoader):
    """The ``documents`` table, with one row per document line. Empty lines are skipped."""

    schemas = {
        "documents": "file_name string, doc_id string, text string",
        **_METADATA_SCHEMAS,
    }

    def load(self, source: Paths) -> int:
        """Load new files and return the number of files loaded."""

        def parse(lines: DataFrame) -> DataFrame:
            return text_input.parse_documents(lines.where("line != ''"))

        return self._load(
            source, "documents", parse, "documents", lambda records: records
        )


class EdgeTable(_FileLoader):
    """The ``edges`` table, with one row per distinct edge and its input line count."""

    schemas = {"edges": "src bigint, dst bigint, n_lines bigint", **_METADATA_SCHEMAS}

    def load(self, source: Paths) -> int:
        """Merge new files into the table and return the number of files loaded."""

        def count_lines(records: DataFrame) -> DataFrame:
            return records.groupBy("src", "dst").agg(count("*").alias("n_lines"))

        return self._load(source, "edges", text_input.parse_edges, "edges", count_lines)

    def fold(self, name: str, df: DataFrame, version: Version) -> DataFrame:
        return sum_by_key(df, "src", "dst") if name == "edges" else df


class SetTable(_FileLoader):
    """The ``records`` table, with one row per valid set line from either collection."""

    schemas = {
        "records": "side string, id bigint, tokens array<bigint>",
        **_METADATA_SCHEMAS,
    }

    def load(self, source: Paths, side: str) -> int:
        """Load files that are new to collection ``side`` and return the number of files loaded."""
        return self._load(
            source,
            side,
            text_input.parse_sets,
            "records",
            lambda records: records.withColumn("side", lit(side)),
        )
