"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating any missing parent directories. `path` must not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory with a single rename, creating missing parents. `target` must not exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if `path` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists, and is not replaced.")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise `ValueError` if the paths overlap, since writing to `target` could modify `source`."""
    shorter, longer = sorted(
        (qualify_path(spark, source), qualify_path(spark, target)), key=len
    )
    if f"{longer}/".startswith(f"{shorter}/"):
        raise ValueError(f"The output {target} must lie apart from the input {source}.")


class ScratchFolder:
    """A scratch directory owned by the current run. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.path = f"{prefix}.{uuid.uuid4().hex}"
        self._spark = spark

    def publish_as(self, target: str) -> None:
        """Move the directory to its final path with a single rename. `target` must not exist."""
        move(self._spark, self.path, target)
        self.path = target

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
