"""Write pages as sharded, deduplicated WARC archives, and read them back.

The same pages and arguments produce byte-identical output, regardless of input partitioning.
"""

import gzip
import hashlib
import io
import json
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    from_json,
    get,
    isnull,
    length,
    lit,
    sha1,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weftline.llm.batches import BLOCK_BYTES, configure_arrow_batch_size
from weftline.llm.keys import KEY_COLUMNS, KEY_SCHEMA, build_key_columns
from weftline.llm.shards import ShardFolder, commit_shards, open_shards
from weftline.llm.warc_records import (
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from weftline.plans import sizing
from weftline.plans.joins import adaptive_lookup, lookup
from weftline.plans.snapshots import snapshot

_KEYS_PER_SHARD = 100
# Per-record overhead added to the payload size when sizing batches.
_HEADER_BYTES = 4096

_MANIFEST = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    n_shards: int | None = None,
    file_bytes: int = 10**9,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per row of ``pages`` to the new folder ``path`` and return the file manifest.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the largest id is the ``response``, and each of the others is a
    ``revisit`` of it. Null ids sort lowest, and a duplicate row is a revisit of its first copy.
    A missing URL is written as ``about:blank``, and characters not allowed in URLs are percent-encoded.

    Records are sorted by id and range partitioned into ``n_shards`` shards, by default one per task. A shard
    rolls over to a new file when the next compressed record would push the current one past ``file_bytes``.
    """
    spark = pages.sparkSession
    configure_arrow_batch_size(spark)
    n_shards = n_shards or sizing.parallelism(spark)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    records = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        col("url").cast("string"),
        payload,
    )
    records = records.withColumns(
        {"sha1": unhex(sha1("payload")), "n_bytes": length("payload")}
    )
    records = records.select("*", *build_key_columns("page_id", "url", "sha1"))

    metadata = snapshot(records.drop("payload"))
    originals = (
        metadata.frame.where(col("n_bytes") >= min_revisit_bytes)
        .groupBy("sha1", "n_bytes")
        .agg(
            F.max(struct("page_id", "_tie", "url")).alias("original"),
            count("*").alias("n_copies"),
        )
        .where("n_copies > 1")
    )
    # Sort duplicate markers directly before their pages to avoid shuffling the payloads for a join.
    duplicate_markers = lookup(
        metadata, originals, ["sha1", "n_bytes"], load="n_copies"
    ).select(*KEY_COLUMNS, "original")
    sharded = (
        records.unionByName(duplicate_markers, allowMissingColumns=True)
        .withColumn("shard", _assign_range_shard(metadata.frame, n_shards))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", *KEY_COLUMNS, isnull("original"))
    )

    def write_files(folder: ShardFolder) -> DataFrame:
        return sharded.mapInArrow(
            partial(_write_shards, folder, date, file_bytes),
            from_arrow_schema(_MANIFEST),
        )

    try:
        return commit_shards(spark, path, write_files)
    finally:
        metadata.release()


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder committed by :func:`write_warc`, returning one row per page.

    A revisit has the length and digest of the full payload but a null ``payload``; ``refers_to`` is the
    id of the page that stores it. A corrupt or missing record fails the job.
    """
    folder, manifest = open_shards(spark, path)
    files = manifest.repartitionByRange(sizing.parallelism(spark), "file")
    return files.mapInArrow(partial(_read_files, folder), from_arrow_schema(_RECORDS))


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id, url, html`` for every archived page, resolving each revisit to its response's payload.

    URLs are returned as written to the archive, and null HTML is restored as an empty string.
    """
    records = snapshot(read_warc(spark, path))
    responses = records.frame.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "url", record_id="refers_to_record"
    )
    revisit_counts = revisits.grouped("record_id", n_revisits=count("*"))
    referenced_payloads = adaptive_lookup(
        responses.select("record_id", "payload"), revisit_counts, "record_id"
    )
    resolved_revisits = lookup(
        revisits, referenced_payloads, "record_id", load="n_revisits"
    )
    columns = ["page_id", "url", col("payload").cast("string").alias("html")]
    return responses.select(columns).union(resolved_revisits.select(columns))


def _assign_range_shard(keys: DataFrame, n_shards: int) -> Column:
    """Return the shard id for each row's key, using binary search over the range boundaries.

    Spark's own range boundaries vary between runs. These are sampled from the keys with the smallest hashes,
    a fixed number per shard, so they depend only on the data.
    """
    sample = sorted(
        keys.select(*KEY_COLUMNS)
        .orderBy("_tie", "_id")
        .take(_KEYS_PER_SHARD * n_shards)
    )
    split_points = [
        sample[len(sample) * shard // n_shards].asDict()
        for shard in range(1, n_shards)
        if sample
    ]
    bounds = from_json(lit(json.dumps(split_points)), f"array<struct<{KEY_SCHEMA}>>")
    steps = lit([1 << power for power in reversed(range(n_shards.bit_length()))])

    def bisect_step(offset: Column, step: Column) -> Column:
        return when(
            get(bounds, offset + step - 1) <= struct(*KEY_COLUMNS), offset + step
        ).otherwise(offset)

    return aggregate(steps, lit(0), bisect_step)


def _write_shards(
    folder: ShardFolder, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        records = _records(shard_pages, date)
        page_id, record = next(records)
        file_index = 0
        while record:
            name = f"pages-{shard:06d}-{file_index:05d}.warc.gz"
            warcinfo = build_warcinfo_record(name, date)
            checksum = hashlib.sha256(warcinfo)
            entry = {
                "file": name,
                "n_records": 0,
                "n_bytes": len(warcinfo),
                "first_page_id": page_id,
            }
            with folder.create(name) as stream:
                stream.write(warcinfo)
                while record and (
                    not entry["n_records"]
                    or entry["n_bytes"] + len(record) <= file_bytes
                ):
                    stream.write(record)
                    checksum.update(record)
                    entry["n_records"] += 1
                    entry["n_bytes"] += len(record)
                    entry["last_page_id"] = page_id
                    page_id, record = next(records, (None, None))
            yield pa.RecordBatch.from_pylist(
                [entry | {"sha256": checksum.hexdigest()}], _MANIFEST
            )
            file_index += 1


def _records(pages: Iterator[dict], date: str) -> Iterator[tuple[int | None, bytes]]:
    for (_, tiebreaker), rows in groupby(pages, itemgetter(*KEY_COLUMNS)):
        original, copy_index = None, 0
        for row in rows:
            if row["original"]:
                original = row["original"]
                continue
            is_revisit = original and (copy_index or original["_tie"] != tiebreaker)
            yield row["page_id"], build_page_record(
                row, copy_index, original if is_revisit else None, date
            )
            copy_index += 1


def _read_files(
    folder: ShardFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        n_records = 0
        with folder.open(entry["file"]) as stream, gzip.open(
            io.BufferedReader(stream, 1 << 20)
        ) as records:
            for pages in _batch_pages(read_pages(records)):
                n_records += len(pages)
                yield pa.RecordBatch.from_pylist(pages, _RECORDS)
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} has {n_records} records, but its manifest says {entry['n_records']}"
            )


def _batch_pages(pages: Iterator[dict]) -> Iterator[list[dict]]:
    batch, n_bytes = [], 0
    for page in pages:
        batch.append(page)
        n_bytes += _HEADER_BYTES + len(page["payload"] or b"")
        if n_bytes >= BLOCK_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
