"""Hadoop FileSystem helpers for file and directory operations that the DataFrame API does not provide."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a locally mounted (``file:``) file system rather than a distributed one."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory tree."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def row_groups(spark: SparkSession, path: str, enough: int) -> int:
    """Count the Parquet row groups under ``path``, stopping early once the count reaches ``enough``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    statuses = fs.listFiles(hadoop_path, True)
    count = 0
    while count < enough and statuses.hasNext():
        status = statuses.next()
        name = status.getPath().getName()
        if name.endswith(".parquet"):
            input_file = parquet.util.HadoopInputFile.fromStatus(status, fs.getConf())
            with closing(parquet.ParquetFileReader.open(input_file)) as reader:
                count += reader.getRowGroups().size()
        elif not name.startswith(("_", ".")):
            count += 1
    return count


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Read a small text file into a list of lines."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode().splitlines()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising ``FileExistsError`` if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the names matching a glob pattern in descending order, fetching each lazily from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    for index in reversed(range(len(matches))):
        yield matches[index].getPath().getName()
