"""File system utilities for any Hadoop-compatible storage that Spark can access."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

# By default, a file stream ignores files modified more than a week before the latest file seen.
FILES_OF_ANY_AGE = {"maxFileAge": "36500d"}


def _java_class(spark: SparkSession, name: str):
    """Look up a JVM class by its fully qualified name to avoid a classpath scan per segment."""
    return getattr(spark._jvm, name)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its scheme and authority."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, fetched from the JVM in a single call."""
    fs, hadoop_path = _resolve(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = _java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(joined.split("\0"))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if the path already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def reserve_path(spark: SparkSession, path: str) -> Callable[[], None]:
    """Check that a path does not exist yet and return a callback that deletes it recursively."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    return partial(fs.delete, hadoop_path, True)


def parquet_file_sizes(spark: SparkSession, directory: str) -> list[int]:
    """Return the size in bytes of each Parquet file in a directory."""
    fs, hadoop_path = _resolve(spark, f"{directory}/*.parquet")
    return [status.getLen() for status in fs.globStatus(hadoop_path) or ()]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
