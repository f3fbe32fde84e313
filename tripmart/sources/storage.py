"""Helpers for directories and small text files on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, directory: str) -> set[str]:
    """Return the entry names in a small directory, or an empty set if it does not exist."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def fingerprint_folder(spark: SparkSession, directory: str) -> str | None:
    """Return a fingerprint that changes when part files are rewritten or deleted, or None if there are none."""
    fs, pattern = resolve(spark, f"{directory}/part-*")
    part_files = fs.globStatus(pattern)
    return (
        f"{len(part_files)} from {part_files[0].getPath().getName()}"
        if part_files
        else None
    )


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if a non-empty path is not Spark output, since overwriting deletes its contents."""
    if not count_matches(
        spark, f"{path}/{{_SUCCESS,_temporary,part-*}}"
    ) and list_child_names(spark, path):
        raise FileExistsError(
            f"{path} is not an earlier output and will not be replaced"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if the path already exists."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
