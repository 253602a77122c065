"""Split planning and term lookup for the sorted files of a text index.

Lines in each file are sorted by term in byte order, so a binary search finds a term in a few
small reads. Tasks access the files through PyArrow, on a shared mount, HDFS, S3 or GCS.
"""

import json
import re
import sys
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import InputPartition

# Sidecar file describing the hash partitioning: ``{"files": n}`` means a term is stored in file ``crc32(term) % n``.
LAYOUT_FILE = "_layout.json"
POSTINGS = pa.schema(
    {"term": pa.string(), "doc_id": pa.string(), "weight": pa.float64()}
)
SPLIT_BYTES = 128 << 20
# Sentinel that sorts after every term, since this byte never occurs in UTF-8.
BEYOND = b"\xff"

_PAGE_BYTES = 4 << 10
_BATCH_BYTES = 4 << 20

# A half-open term range: [low, high).
Bounds = tuple[bytes, bytes]


def exclusive_upper_bound(term: bytes) -> bytes:
    """Return the smallest byte string greater than ``term``."""
    return term + b"\0"


@dataclass
class Split(InputPartition):
    """An input partition: the lines that start in a file's byte range and have a term in the ``wanted`` ranges."""

    uri: str
    start: int
    stop: int
    wanted: list[Bounds]

    def read(self) -> Iterator[pa.RecordBatch]:
        """Yield the matching postings in record batches of bounded size."""
        filesystem, path = _locate(self.uri)
        with filesystem.open_input_file(path) as file:
            buffer = bytearray()
            for chunk in SortedFile(file).pieces(self.start, self.stop, self.wanted):
                buffer += chunk
                if len(buffer) >= _BATCH_BYTES:
                    yield _parse_postings(buffer)
                    buffer = bytearray()
            if buffer:
                yield _parse_postings(buffer)


class IndexFolder:
    """Lists the files of a completed index and plans splits over them."""

    def __init__(self, uri: str, split_bytes: int = SPLIT_BYTES):
        if split_bytes < 1:
            raise ValueError(f"a split needs at least one byte, not {split_bytes}")
        filesystem, path = _locate(uri)
        sizes = {
            info.base_name: info.size
            for info in filesystem.get_file_info(fs.FileSelector(path, True))
        }
        if "_SUCCESS" not in sizes:
            raise FileNotFoundError(f"{uri} holds no finished index")
        self._uri = uri
        self._split_bytes = split_bytes
        self._n_files = 1
        if LAYOUT_FILE in sizes:
            with filesystem.open_input_stream(f"{path}/{LAYOUT_FILE}") as layout:
                self._n_files = json.loads(layout.read())["files"]
        # Without a layout file, all files fall into one bucket, so each is searched for every term.
        self._files = defaultdict(list)
        for name, size in sorted(sizes.items()):
            if match := re.fullmatch(r"part-(?:r-)?(\d+)[^.]*(\.txt)?(\..*)?", name):
                if match[3]:
                    raise ValueError(
                        f"{name} is not plain text, so it cannot be searched"
                    )
                self._files[int(match[1]) % self._n_files].append((name, size))

    def splits_within(self, bounds: Bounds) -> list[Split]:
        """Return the splits for a range scan of all terms within ``bounds``."""
        return [
            split for bucket in self._files for split in self._splits(bucket, [bounds])
        ]

    def splits_of(self, terms: Iterable[bytes]) -> list[Split]:
        """Return the splits for point lookups of ``terms``, pruning files that none of them hash to."""
        ranges_by_bucket = defaultdict(list)
        for term in sorted(terms):
            ranges_by_bucket[zlib.crc32(term) % self._n_files].append(
                (term, exclusive_upper_bound(term))
            )
        return [
            split
            for bucket, ranges in ranges_by_bucket.items()
            for split in self._splits(bucket, ranges)
        ]

    def _splits(self, number: int, wanted: list[Bounds]) -> Iterator[Split]:
        for name, size in self._files.get(number, []):
            for start in range(0, size, self._split_bytes):
                yield Split(
                    f"{self._uri}/{name}",
                    start,
                    min(start + self._split_bytes, size),
                    wanted,
                )


class SortedFile:
    """An open index file that is binary searched through an LRU page cache."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._page = lru_cache(256)(
            lambda number: file.read_at(_PAGE_BYTES, number * _PAGE_BYTES)
        )

    def pieces(
        self, start: int, stop: int, wanted: Iterable[Bounds]
    ) -> Iterator[bytes]:
        """Yield chunks of complete lines that begin in ``[start, stop)`` and have a term in the ``wanted`` ranges."""
        first_term = self._term_from(start)
        next_term = self._term_from(stop)
        for low, high in wanted:
            if high <= first_term or low > next_term:
                continue
            offset, end = (
                self._line_from(
                    bisect_left(range(stop), bound, start, key=self._term_from)
                )
                for bound in (low, high)
            )
            while offset < end:
                chunk_end = self._line_from(min(offset + _BATCH_BYTES, end))
                yield self._file.read_at(chunk_end - offset, offset)
                offset = chunk_end

    def _line_from(self, offset: int) -> int:
        """Return the byte offset of the first line that starts at or after ``offset``."""
        return offset and offset - 1 + len(self._through_line_end(offset - 1))

    def _term_from(self, offset: int) -> bytes:
        line = self._through_line_end(self._line_from(offset))
        return line.rpartition(b"\t")[0] if line else BEYOND

    def _through_line_end(self, offset: int) -> bytes:
        text = bytearray()
        while offset + len(text) < self._size and not text.endswith(b"\n"):
            page_number, page_offset = divmod(offset + len(text), _PAGE_BYTES)
            page = self._page(page_number)
            text += page[page_offset : page.find(b"\n", page_offset) + 1 or None]
        return bytes(text)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = ("file", "", uri) if uri.startswith("/") else uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _parse_postings(text: bytearray) -> pa.RecordBatch:
    def rsplit_once(strings: pa.Array, separator: str) -> tuple[pa.Array, pa.Array]:
        parts = pc.split_pattern(strings, separator, max_splits=1, reverse=True)
        return pc.list_element(parts, 0), pc.list_element(parts, 1)

    lines = pc.split_pattern(
        pa.array([text.removesuffix(b"\n")], pa.string()), "\n"
    ).flatten()
    term, posting = rsplit_once(lines, "\t")
    doc_id, weight = rsplit_once(posting, ",")
    return pa.record_batch(
        [term, pc.replace_substring(doc_id, " ", "\t"), weight.cast(pa.float64())],
        POSTINGS,
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
