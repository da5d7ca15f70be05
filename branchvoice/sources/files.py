"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a job's required input does not exist yet."""


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return ``path`` if it exists; otherwise raise :class:`MissingInputError` with ``description`` in the message."""
    if not exists(spark, path):
        raise MissingInputError(f"No {description} found at {path}")
    return path


def count_entries(spark: SparkSession, folder: str) -> int:
    """Count the files and folders directly under ``folder``. Return 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def list_entries(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Map each name directly under ``folder``, in sorted order, to whether it is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, require_path(spark, folder, "folder"))
    return dict(
        sorted(
            (entry.getPath().getName(), entry.isDirectory())
            for entry in fs.listStatus(hadoop_path)
        )
    )


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small metadata or marker file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text`. Return an empty string if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
