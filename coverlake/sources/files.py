"""Storage-agnostic Hadoop FileSystem helpers for operations the DataFrame API lacks."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def count_entries(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the folder entries matching a glob pattern, or return 0 if the folder is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return (
        len(file_system.listStatus(hadoop_path, glob_filter))
        if file_system.exists(hadoop_path)
        else 0
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files in a folder and its subfolders."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    overwrite = True
    with closing(file_system.create(hadoop_path, overwrite)) as stream:
        stream.write(content)


class TemporaryFolder:
    """A uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/coverlake-{uuid.uuid4().hex}"
        self._file_system, self._made = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        recursive = True
        self._file_system.delete(self._made, recursive)
        self._file_system.cancelDeleteOnExit(self._made)
