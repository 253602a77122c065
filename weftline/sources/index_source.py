"""A Spark data source for the text index that pushes predicates on ``term`` down to file seeks.

    search_index(spark, "index/", "term IN ('fox', 'hen') AND weight > 1")
    search_index(spark, "index/", "term LIKE 'fox%'")
    lookup_terms(spark, "index/", terms_df)

Files are divided into splits, so the postings of a very common term are read by many tasks.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import col, get
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from weftline import session
from weftline.functions.arrays import with_pushdown_barrier
from weftline.plans import sizing
from weftline.plans.snapshots import snapshot
from weftline.sources import files
from weftline.sources.index_files import (
    BEYOND,
    POSTINGS,
    SPLIT_BYTES,
    IndexFolder,
    Split,
    exclusive_upper_bound,
)

FORMAT = "weftline_index"

# A table of terms up to this fraction of the per-task row limit is collected and pushed down as an IN filter.
_SMALL_INPUT_FRACTION = 0.01
_SPLIT_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "wanted": pa.list_(pa.list_(pa.binary())),
    }
)


def search_index(spark: SparkSession, path: str, condition: Column | str) -> DataFrame:
    """Return the postings ``term, doc_id, weight`` of a completed index that match ``condition``. IDs are strings.

    Equality, ``IN``, range and prefix predicates on ``term`` are pushed down as seeks if combined with the rest by
    ``AND``. Spark evaluates the remaining predicates after the scan, along with any filters added to the result.
    """
    session.apply_default_settings(
        spark, {"spark.sql.python.filterPushdown.enabled": "true"}
    )
    spark.dataSource.register(IndexSource)
    postings = spark.read.load(
        _resolve_completed_index(spark, path), FORMAT, split_bytes=_split_bytes(spark)
    )
    return with_pushdown_barrier(postings.where(condition), "term", col("term"))


def lookup_terms(
    spark: SparkSession, path: str, terms: Sequence[str] | DataFrame
) -> DataFrame:
    """Return all postings for ``terms``, given as a list or as the ``term`` column of a DataFrame of any size.

    Terms are deduplicated, and unknown or null terms return no postings. Matching is exact, so tokenize
    search text first. The terms of a large DataFrame are never collected to the driver: executors plan the splits.
    """
    if not isinstance(terms, DataFrame):
        return search_index(spark, path, col("term").isin(list(terms)))
    distinct_terms = snapshot(terms.select("term").dropna().distinct())
    if distinct_terms.n_rows <= sizing.max_rows_per_task(spark) * _SMALL_INPUT_FRACTION:
        return lookup_terms(
            spark, path, [row.term for row in distinct_terms.frame.collect()]
        )

    folder = IndexFolder(_resolve_completed_index(spark, path), _split_bytes(spark))
    n_tasks = sizing.parallelism(spark)
    sorted_terms = distinct_terms.frame.repartitionByRange(
        n_tasks, "term"
    ).sortWithinPartitions("term")
    splits = snapshot(
        sorted_terms.mapInArrow(
            partial(_plan_splits, folder), from_arrow_schema(_SPLIT_SCHEMA)
        )
    ).frame
    repartitioned_splits = splits.repartition(n_tasks, "uri", "start", get("wanted", 0))
    return repartitioned_splits.mapInArrow(_read_splits, from_arrow_schema(POSTINGS))


class IndexSource(source.DataSource):
    """Data source for a text index. Takes an absolute ``path`` and an optional ``split_bytes``.

    Spark 4.1 keeps one set of pushed filters per loaded Python source and would apply it to every query on that
    source. Reload the source for each condition and block pushdown of later filters, as :func:`search_index` does.
    """

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return from_arrow_schema(POSTINGS)

    def reader(self, schema: StructType) -> source.DataSourceReader:
        return IndexReader(
            IndexFolder(
                self.options["path"], int(self.options.get("split_bytes", SPLIT_BYTES))
            )
        )


class IndexReader(source.DataSourceReader):
    """Reads only the terms that satisfy all pushed-down filters."""

    def __init__(self, folder: IndexFolder):
        self._folder = folder
        self._low, self._high = b"", BEYOND
        self._listed: set[bytes] | None = None

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        return [condition for condition in filters if not self._accept(condition)]

    def partitions(self) -> Sequence[Split]:
        if self._listed is None:
            return self._folder.splits_within((self._low, self._high))
        return self._folder.splits_of(
            term for term in self._listed if self._low <= term < self._high
        )

    def read(self, partition: Split | None) -> Iterator[pa.RecordBatch]:
        return partition.read() if partition else iter(())

    def _accept(self, condition: source.Filter) -> bool:
        match condition:
            case source.EqualTo(("term",), str(term)):
                self._allow([term])
            case source.In(("term",), terms):
                self._allow(terms)
            case source.StringStartsWith(("term",), str(prefix)):
                self._narrow(prefix.encode(), prefix.encode() + BEYOND)
            case source.GreaterThan(("term",), str(term)):
                self._narrow(exclusive_upper_bound(term.encode()), BEYOND)
            case source.GreaterThanOrEqual(("term",), str(term)):
                self._narrow(term.encode(), BEYOND)
            case source.LessThan(("term",), str(term)):
                self._narrow(b"", term.encode())
            case source.LessThanOrEqual(("term",), str(term)):
                self._narrow(b"", exclusive_upper_bound(term.encode()))
            case _:
                return isinstance(condition, source.IsNotNull)
        return True

    def _allow(self, terms: Iterable[str | None]) -> None:
        allowed_terms = {term.encode() for term in terms if term is not None}
        self._listed = (
            allowed_terms if self._listed is None else self._listed & allowed_terms
        )

    def _narrow(self, low: bytes, high: bytes) -> None:
        self._low, self._high = max(self._low, low), min(self._high, high)


def _resolve_completed_index(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path of an index, raising if it has no ``_SUCCESS`` marker."""
    if not files.exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"{path} holds no finished index")
    parent, name = files.split_path(spark, path)
    return f"{parent.removesuffix('/')}/{name}"


def _split_bytes(spark: SparkSession) -> int:
    return sizing.byte_setting(spark, "spark.sql.files.maxPartitionBytes")


def _plan_splits(
    folder: IndexFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = folder.splits_of(batch["term"].cast(pa.binary()).to_pylist())
        yield pa.RecordBatch.from_pylist(
            [asdict(split) for split in splits], _SPLIT_SCHEMA
        )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            yield from Split(**split).read()


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
