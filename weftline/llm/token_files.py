"""Read and write a corpus's token ids as entropy-coded files that can be decoded in parallel.

Folder layout (all numbers are little-endian):

- ``frequencies.u32``: the frequency table shared by all blocks.
- ``tokens-<first token>.rans``: blocks of complete documents. Sorting the files by name gives corpus order.
- ``manifest.parquet``: one entry per block with its file and its byte, token and document id ranges.

A block contains a header, each document's id and length, the rANS states and words, and a CRC-32 of all
preceding bytes. It can be decoded independently given the frequency table.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from weftline.llm.batches import (
    binary_array,
    rebatch_by_size,
    lengths_to_offsets,
    configure_arrow_batch_size,
    spans,
)
from weftline.llm.integers import pack_integers, unpack_integers
from weftline.llm.keys import KEY_COLUMNS, with_row_key
from weftline.llm.rans import RansCoder, normalize_frequencies
from weftline.llm.shards import ShardFolder, commit_shards, open_shards
from weftline.llm.tokenizing import ENCODING_BYTES, SharedTokenizer
from weftline.plans import sizing
from weftline.plans.snapshots import snapshot

FREQUENCY_FILE = "frequencies.u32"

_MAGIC = b"WRB1"
# Magic bytes, frequency table CRC-32, token ids CRC-32, first token offset, document count, lane count.
_HEADER = "<4sIIQII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_no_id", "?"), ("n_tokens", "<u4")])

_TOKENISED = (
    "part int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, lengths binary, ids binary, "
    "counts map<bigint, bigint>"
)
_CHECKPOINTS = (
    "file string, first_byte bigint, n_bytes bigint, first_token bigint, n_tokens bigint, "
    "min_doc_id bigint, max_doc_id bigint"
)
_DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 1 << 20,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write all documents' token ids to the new folder ``path`` in ascending ``doc_id`` order and return the manifest.

    ``end_id`` is appended to each document, so null or empty text produces only that token. Duplicate rows
    are kept, and rows with a null ``doc_id`` come last. A block ends after the document that fills it.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    tokenizer = SharedTokenizer(spark, tokenizer_file, end_id)
    sorted_docs = (
        with_row_key(docs)
        .drop("row")
        .repartitionByRange(sizing.parallelism(spark), *KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
    )
    tokenised = snapshot(
        sorted_docs.mapInArrow(partial(_tokenise, tokenizer, block_tokens), _TOKENISED)
    )

    def write_files(folder: ShardFolder) -> DataFrame:
        frequencies = normalize_frequencies(
            _sum_by_index(tokenised.frame.select(explode("counts")))
        )
        with folder.create(FREQUENCY_FILE) as stream:
            stream.write(frequencies.astype("<u4").tobytes())
        partition_offsets = lengths_to_offsets(
            _sum_by_index(tokenised.frame.select("part", "n_tokens"))
        )
        write_partition = partial(_write_blocks, folder, partition_offsets, file_bytes)
        return tokenised.frame.drop("counts").mapInArrow(write_partition, _CHECKPOINTS)

    try:
        return commit_shards(spark, path, write_files)
    finally:
        tokenised.release()


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read token files as ``doc_id, start, n_tokens, ids``.

    ``ids`` holds little-endian 32-bit integers, and ``start`` is the document's token offset in the corpus.
    If ``between`` gives an inclusive ``doc_id`` range, only blocks that overlap it are decoded. A checksum
    mismatch fails the job.
    """
    folder, manifest = open_shards(spark, path)
    if between:
        manifest = manifest.where(
            (col("max_doc_id") >= between[0]) & (col("min_doc_id") <= between[1])
        )
    docs = manifest.repartition(sizing.parallelism(spark)).mapInArrow(
        partial(_read_blocks, folder), _DOCUMENTS
    )
    return docs.where(col("doc_id").between(*between)) if between else docs


def encode_block(
    coder: RansCoder,
    first_token: int,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    ids: np.ndarray,
) -> bytes:
    """Serialize documents and their token ids into one checksummed block."""
    documents = np.empty(len(lengths), _DOCUMENT)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["has_no_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = lengths
    states, words = coder.encode(ids)
    ids_checksum = zlib.crc32(ids.astype("<u4"))
    header = struct.pack(
        _HEADER,
        _MAGIC,
        coder.checksum,
        ids_checksum,
        first_token,
        len(lengths),
        len(states),
    )
    body = (
        header
        + documents.tobytes()
        + states.astype("<i8").tobytes()
        + words.astype("<u4").tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(coder: RansCoder, block: bytes) -> pa.RecordBatch:
    """Decode a block into one row per document, verifying its checksums."""
    body = block[:-4]
    if not body.startswith(_MAGIC) or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise ValueError("a token block is damaged")
    _, table_checksum, ids_checksum, first_token, n_docs, n_lanes = struct.unpack_from(
        _HEADER, body
    )
    if table_checksum != coder.checksum:
        raise ValueError("a token block was coded with another frequency table")
    documents = np.frombuffer(body, _DOCUMENT, n_docs, _HEADER_BYTES)
    states = np.frombuffer(body, "<i8", n_lanes, _HEADER_BYTES + documents.nbytes)
    words = np.frombuffer(
        body, "<u4", offset=_HEADER_BYTES + documents.nbytes + states.nbytes
    )
    offsets = lengths_to_offsets(documents["n_tokens"].astype(np.int64))
    ids = coder.decode(states, words.astype(np.int64), int(offsets[-1]))
    if zlib.crc32(ids) != ids_checksum:
        raise ValueError("a token block does not decode to the ids that were written")
    doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["has_no_id"].copy())
    columns = [
        doc_ids,
        first_token + offsets[:-1],
        np.diff(offsets),
        binary_array(ids, offsets),
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def _sum_by_index(pairs: DataFrame) -> np.ndarray:
    """Sum values by index into an array on the driver. Indices are bounded by the vocabulary size or task count."""
    aggregated = (
        pairs.toDF("index", "n").groupBy("index").agg(F.sum("n").alias("n")).toArrow()
    )
    index = aggregated["index"].to_numpy()
    sums = np.zeros(index.max(initial=0) + 1, np.int64)
    sums[index] = aggregated["n"].to_numpy()
    return sums


def _tokenise(
    tokenizer: SharedTokenizer, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in rebatch_by_size(batches, "text", ENCODING_BYTES):
        all_ids, lengths = tokenizer.encode(batch["text"])
        offsets = lengths_to_offsets(lengths)
        for start, stop in spans(lengths, block_tokens):
            ids = all_ids[offsets[start] : offsets[stop]]
            counts = np.bincount(ids)
            distinct_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "first_token": [token_offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, stop - start], batch["doc_id"][start:stop]
                    ),
                    "lengths": [pack_integers(lengths[start:stop])],
                    "ids": [pack_integers(ids)],
                    "counts": pa.MapArray.from_arrays(
                        [0, len(distinct_ids)], distinct_ids, counts[distinct_ids]
                    ),
                }
            )
            token_offset += len(ids)


def _load_coder(folder: ShardFolder) -> RansCoder:
    with folder.open(FREQUENCY_FILE) as stream:
        return RansCoder(np.frombuffer(stream.read(), "<u4"))


def _write_blocks(
    folder: ShardFolder,
    partition_offsets: np.ndarray,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    coder = _load_coder(folder)
    rows = (row for batch in batches for row in batch.to_struct_array())
    rows_with_offsets = (
        (int(partition_offsets[row["part"].as_py()]) + row["first_token"].as_py(), row)
        for row in rows
    )
    first_token, row = next(rows_with_offsets, (None, None))
    while row is not None:
        file_name = f"tokens-{first_token:020d}.rans"
        expected_offset = first_token
        n_bytes = 0
        with folder.create(file_name) as stream:
            while first_token == expected_offset and n_bytes < file_bytes:
                doc_ids, ids = row["doc_ids"].values, unpack_integers(
                    row["ids"].as_py()
                )
                block = encode_block(
                    coder,
                    first_token,
                    doc_ids,
                    unpack_integers(row["lengths"].as_py()),
                    ids,
                )
                stream.write(block)
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        "first_byte": [n_bytes],
                        "n_bytes": [len(block)],
                        "first_token": [first_token],
                        "n_tokens": [len(ids)],
                        "min_doc_id": pa.repeat(pc.min(doc_ids), 1),
                        "max_doc_id": pa.repeat(pc.max(doc_ids), 1),
                    }
                )
                expected_offset, n_bytes = expected_offset + len(ids), n_bytes + len(
                    block
                )
                first_token, row = next(rows_with_offsets, (None, None))


def _read_blocks(
    folder: ShardFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coder = _load_coder(folder)
        for entry in batch.to_pylist():
            with folder.open(entry["file"]) as stream:
                yield decode_block(
                    coder, stream.read_at(entry["n_bytes"], entry["first_byte"])
                )
