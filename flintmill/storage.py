"""Path utilities for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `Path` and `FileSystem` for `path`. PySpark has no public API for this."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system that Spark resolves it to."""
    jvm_path, fs = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    jvm_path, fs = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories that match a glob pattern."""
    jvm_path, fs = hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(jvm_path) or ()]
