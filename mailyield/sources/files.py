"""Folder listing and marker file utilities for any file system Spark is configured to access."""

from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path with its file system scheme so it resolves identically on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one string, since every JVM call is a socket round trip.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def read_head_bytes(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file, decompressing based on its extension."""
    fs, hadoop_path = _resolve(spark, unquote(uri))
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codecs.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(size))


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the file's modification time in milliseconds since the epoch."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


class ManagedFolders:
    """Track the folders created by one run, so that cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, {}

    def claim(self, path: str, retention_key: object) -> None:
        """Register a folder that is about to be created. Existing folders are ignored."""
        if not exists(self._spark, path):
            self._made[path] = retention_key

    def remove_before(self, cutoff: object) -> None:
        """Delete the registered folders whose retention key is less than ``cutoff``."""
        for path in [path for path, key in self._made.items() if key < cutoff]:
            fs, hadoop_path = _resolve(self._spark, path)
            fs.delete(hadoop_path, True)
            del self._made[path]


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)
