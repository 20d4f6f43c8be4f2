"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """Thin wrapper around the Hadoop FileSystem operations needed to publish a table."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def children(self) -> list[Folder]:
        """List the entries sorted by name, excluding those that Spark treats as hidden."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        names = sorted(status.getPath().getName() for status in fs.listStatus(path))
        return [self / name for name in names if not name.startswith(("_", "."))]

    def create(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``, which must not exist yet."""
        fs, path = self._open()
        _, destination = target._open()
        if not fs.exists(parent := destination.getParent()):
            fs.mkdirs(parent)
        if fs.exists(destination) or not fs.rename(path, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def move_files_into(self, target: Folder) -> list[str]:
        """Move all data files into ``target``, preserving the partition layout, and return their new paths."""
        moved_paths = []
        for entry in self.children():
            destination = target / entry.name
            is_partition = "=" in entry.name
            if is_partition and destination.exists():
                moved_paths += entry.move_files_into(destination)
            else:
                entry.move_to(destination)
                moved_paths += [
                    file.path
                    for file in (
                        destination.children() if is_partition else [destination]
                    )
                ]
        return moved_paths

    def _open(self):
        return self._files, self._hadoop_path(self.path)
