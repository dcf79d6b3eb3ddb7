"""Direct access to the file systems Spark uses, for the few files Spark cannot write itself."""

import atexit
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 8 << 20


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path as Spark does, so it refers to the same location on every node."""
    spark_context = spark.sparkContext
    hadoop_path = spark_context._jvm.org.apache.hadoop.fs.Path(str(path))
    filesystem = hadoop_path.getFileSystem(spark_context._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def exists(uri: str) -> bool:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def make_folder(uri: str) -> None:
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)


def rename(source: str, target: str) -> None:
    """Move a file or directory within one file system. The target must not exist."""
    if exists(target):
        raise FileExistsError(target)
    make_folder(target.rpartition("/")[0])
    filesystem, path = resolve_filesystem(source)
    filesystem.move(path, resolve_filesystem(target)[1])


def create_temp_dir(parent_uri: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when this process exits."""
    uri = f"{parent_uri}/{prefix}{uuid.uuid4().hex}"
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)

    @atexit.register
    def cleanup() -> None:
        with suppress(OSError):
            filesystem.delete_dir(path)

    return uri


def open_file(uri: str) -> NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def names_in(folder: str) -> list[str]:
    """List a directory's entry names non-recursively. Return an empty list if it does not exist."""
    filesystem, path = resolve_filesystem(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return [entry.base_name for entry in entries]


def part_files(folder: str) -> list[str]:
    """List the part files in a directory, in partition order."""
    matches = filter(None, (re.match(r"part-(\d+)", name) for name in names_in(folder)))
    return [
        f"{folder}/{match.string}" for match in sorted(matches, key=lambda m: int(m[1]))
    ]


@contextmanager
def creating(uri: str) -> Iterator[NativeFile]:
    """Write a file atomically by writing to a temporary file and renaming it on success.

    The temporary file has a hidden, unique name, so retried and speculative task attempts are
    isolated from one another.
    """
    filesystem, path = resolve_filesystem(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


@contextmanager
def draft_folder(uri: str) -> Iterator[str]:
    """Create a directory, which must not already exist, and delete it if the block raises."""
    if exists(uri):
        raise FileExistsError(uri)
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)
    try:
        yield uri
    except BaseException:
        with suppress(OSError):
            filesystem.delete_dir(path)
        raise


def copy_files_to_stream(target: NativeFile, sources: Iterable[str]) -> None:
    """Append fully written files to an open stream, using a fixed-size buffer."""
    for source in sources:
        with open_file(source) as stream:
            shutil.copyfileobj(stream, target, _COPY_BUFFER_BYTES)
