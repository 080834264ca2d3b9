"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support any location that Spark can read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def join_path(folder: str, name: str) -> str:
    """Return the path of ``name`` inside the folder."""
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at the location."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Check whether the location is a regular file."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.isFile(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the folder's sorted entry names, or an empty list if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file. This is atomic even on object stores."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.create(path, False).close()


def make_private_folder(spark: SparkSession, location: str) -> None:
    """Ensure the folder exists with owner-only permissions, if the file system supports them."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.mkdirs(path)
    filesystem.setPermission(
        path, spark._jvm.org.apache.hadoop.fs.permission.FsPermission("700")
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target must not already exist."""
    filesystem, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be moved to {target}.")


def get_file_status(spark: SparkSession, uri: str) -> tuple[str, int, int]:
    """Return a file's decoded path, size in bytes and modification time in epoch milliseconds."""
    filesystem, path = _get_filesystem_and_path(spark, spark._jvm.java.net.URI(uri))
    status = filesystem.getFileStatus(path)
    return path.toString(), status.getLen(), status.getModificationTime()


class TemporaryFolder:
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = join_path(parent, f"idweave-{uuid.uuid4().hex}")
        self._filesystem, self._path = _get_filesystem_and_path(spark, self.location)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)
