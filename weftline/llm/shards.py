"""Folders of binary shard files, written in parallel by tasks and committed with a manifest.

Each file is renamed to its final name only once it is complete. The manifest is written last, and readers
open only the files it lists. Writes are idempotent: a retried task writes the same bytes under the same names,
so executor loss and speculative execution are safe. Tasks access the files through PyArrow filesystems.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from weftline import session
from weftline.sources import files

_MANIFEST_FILE = "manifest.parquet"


@dataclass(frozen=True)
class ShardFolder:
    """Task-side handle to a shard folder. ``temporary`` names the staging subfolder for in-progress files."""

    uri: str
    temporary: str | None = None

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a staging file, and rename the file to ``name`` on success."""
        filesystem, root = self._locate()
        attempt_path = f"{root}/{self.temporary}/{name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            attempt_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(attempt_path, f"{root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, root = self._locate()
        return filesystem.open_input_file(f"{root}/{name}")

    def _locate(self) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = self.uri.partition(":")
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
        )


def commit_shards(
    spark: SparkSession, path: str, write_files: Callable[[ShardFolder], DataFrame]
) -> DataFrame:
    """Run ``write_files`` on the new folder ``path``, and commit the rows that it returns as the manifest."""
    if files.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    staging_dir = files.OwnedFolder(spark, path, "_temporary")
    files.make_folder(spark, staging_dir.path)
    try:
        commit_table(
            write_files(ShardFolder(_uri(spark, path), staging_dir.name)),
            f"{path}/{_MANIFEST_FILE}",
        )
    finally:
        staging_dir.remove()
    return open_shards(spark, path)[1]


def commit_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a staging folder, then move it to the new folder ``path`` once complete."""
    spark = df.sparkSession
    staging_dir = files.OwnedFolder(
        spark, files.split_path(spark, path)[0], "_temporary"
    )
    try:
        with session.discarding_shuffles(spark):
            df.write.parquet(staging_dir.path)
        files.move(spark, staging_dir.path, path)
    finally:
        staging_dir.remove()


def open_shards(spark: SparkSession, path: str) -> tuple[ShardFolder, DataFrame]:
    """Return a committed shard folder and its manifest."""
    if not files.exists(spark, f"{path}/{_MANIFEST_FILE}"):
        raise FileNotFoundError(f"{path} has no manifest, so it was never committed")
    return ShardFolder(_uri(spark, path)), spark.read.parquet(
        f"{path}/{_MANIFEST_FILE}"
    )


def _uri(spark: SparkSession, path: str) -> str:
    parent, name = files.split_path(spark, path)
    return f"{parent.removesuffix('/')}/{name}"
