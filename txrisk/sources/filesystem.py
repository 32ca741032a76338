"""File utilities for any Hadoop-compatible file system that Spark can access."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so that equivalent paths compare equal."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.isFile(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, glob_path = resolve(spark, pattern)
    return bool(fs.globStatus(glob_path))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to the directory `path` was committed."""
    return exists(spark, f"{path}/_SUCCESS")


def list_folders_containing(
    spark: SparkSession, pattern: str, file_name: str
) -> list[str]:
    """Return the names of directories that match the glob `pattern` and contain `file_name`."""
    fs, glob_path = resolve(spark, f"{pattern}/{file_name}")
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(glob_path) or []
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")
