"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

# Always write the _SUCCESS marker that `is_complete` checks, regardless of cluster defaults.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Hexadecimal IDs dominate table size. Zstandard compresses them by half, which Snappy cannot.
PARQUET_OPTIONS = {**WRITE_OPTIONS, "compression": "zstd"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or URI to an Arrow file system and path for use in Python tasks."""
    uri = re.sub("^s3[an]:", "s3:", f"file:{path}" if path.startswith("/") else path)
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively list each file's `path`, `length` and `modificationTime` without opening it.

    As usual in Spark, empty files and names starting with `_` or `.` are skipped.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    return reader.load(path, "binaryFile").drop("content")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None for a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the `_SUCCESS` marker that `is_complete` checks."""
    write_text(spark, f"{folder}/_SUCCESS", "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    temp_path = f"{path}.{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    _move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def _move(spark: SparkSession, path: str, destination: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    make_folder(spark, destination.rpartition("/")[0])
    if exists(spark, destination):
        raise FileExistsError(f"another run has written {destination}")
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, destination)[1]):
        raise OSError(f"cannot move {path} to {destination}")


def generate_sortable_id() -> str:
    """Return a unique ID that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


def current(spark: SparkSession, folder: str) -> str:
    """Return `folder`, or its staging path if `replacing` was interrupted between its renames."""
    if not exists(spark, folder):
        parent, _, name = folder.rpartition("/")
        for staging_path in glob(spark, f"{parent}/_incoming/{name}-[0-9]*"):
            if exists(spark, f"{parent}/_previous/{staging_path.rpartition('/')[2]}"):
                return staging_path
    return folder


def recover_interrupted_replace(spark: SparkSession, folder: str) -> None:
    """Complete the second rename if `replacing` was interrupted after the first."""
    if (current_path := current(spark, folder)) != folder:
        _move(spark, current_path, folder)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an unused path whose contents replace `folder` if the write succeeds.

    The old data stays in place until then, and is afterwards kept as a backup in the sibling
    `_previous` folder. Throughout the swap, `current` resolves to one of the two complete versions.
    """
    recover_interrupted_replace(spark, folder)
    if not exists(spark, folder):
        yield folder
        return
    parent, _, name = folder.rpartition("/")
    version_name = f"{name}-{generate_sortable_id()}"
    yield f"{parent}/_incoming/{version_name}"
    _move(spark, folder, f"{parent}/_previous/{version_name}")
    _move(spark, f"{parent}/_incoming/{version_name}", folder)


class Journal:
    """An append-only log of small, atomically written JSON files, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def numbers(self) -> list[int]:
        """Return all entry numbers in ascending order."""
        paths = glob(self.spark, f"{self.folder}/[0-9]*.json")
        return [int(path.rpartition("/")[2].removesuffix(".json")) for path in paths]

    def last_number(self) -> int:
        """Return the highest entry number, or 0 if the journal is empty."""
        return max(self.numbers(), default=0)

    def read(self, number: int) -> str:
        """Return the text of an entry."""
        return read_text(self.spark, self._path(number))

    def write(self, number: int, text: str) -> None:
        """Write an entry; fail if the number already exists."""
        write_text(self.spark, self._path(number), text)

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:08d}.json"
