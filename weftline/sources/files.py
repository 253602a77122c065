"""File operations using the Hadoop FileSystem API, so that paths resolve the same way as in Spark."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def split_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split ``path`` into its fully qualified parent folder and its base name."""
    filesystem, hadoop_path = _resolve(spark, path)
    qualified_path = filesystem.makeQualified(hadoop_path)
    return qualified_path.getParent().toString(), qualified_path.getName()


def get_size_and_file_count(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the total size in bytes and the number of files at or under ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless they exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    filesystem, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class OwnedFolder:
    """A uniquely named folder created by this process. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._spark = spark

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        filesystem, hadoop_path = _resolve(self._spark, self.path)
        filesystem.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        filesystem, hadoop_path = _resolve(self._spark, self.path)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
