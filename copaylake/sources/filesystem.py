"""Path utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def base_name(path: str) -> str:
    return str(path).rstrip("/").rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mean_file_size(spark: SparkSession, path: str) -> float:
    """Return the size of a file, or the mean size of the files under a folder, in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength() / max(summary.getFileCount(), 1)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``."""
    fs, hadoop_path = _resolve(spark, join(escape_glob(folder), pattern))
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't already exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(
    spark: SparkSession, path: str, temporary: bool = False
) -> Callable[[], None]:
    """Create a folder and return a callback that deletes it. Temporary folders are also deleted on application exit.

    Raises ``FileExistsError`` if the path exists, so cleanup can never delete pre-existing data.
    """
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    if temporary:
        fs.deleteOnExit(hadoop_path)

    def delete_folder() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return delete_folder


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
