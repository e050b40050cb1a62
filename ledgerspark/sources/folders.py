"""File operations that PySpark does not expose, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_FIRST_STRETCH_BYTES = 1 << 14
_LONGEST_STRETCH_BYTES = 1 << 24


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, as Spark's readers and writers would resolve it."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def read_chunks(spark: SparkSession, file_uri: str) -> Iterator[bytes]:
    """Yield a file's bytes in chunks of increasing size, decompressing as a text scan would."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(file_uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(path)
    raw_stream = path.getFileSystem(hadoop_conf).open(path)
    chunk_size = _FIRST_STRETCH_BYTES
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        while chunk := stream.readNBytes(chunk_size):
            yield bytes(chunk)
            chunk_size = min(2 * chunk_size, _LONGEST_STRETCH_BYTES)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{output_dir}/_SUCCESS")


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write bytes to a small file."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path)) as stream:
        stream.write(content)


class UniqueFolder:
    """A uniquely named directory that only its creator may delete."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.location = f"{prefix}-{uuid.uuid4().hex}"

    def publish(self, location: str) -> None:
        """Rename the completed directory to its final location, which must not already exist."""
        fs, path = _get_filesystem_and_path(self._spark, self.location)
        target = _get_filesystem_and_path(self._spark, location)[1]
        if fs.exists(target) or not fs.rename(path, target):
            raise OSError(f"Cannot rename {self.location} to {location}")
        self.location = location

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = _get_filesystem_and_path(self._spark, self.location)
        fs.delete(path, True)


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
