"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path resolved with the session's Hadoop configuration. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str, parent: "Folder | None" = None):
        self.spark = spark
        self.path = str(path)
        if parent:
            self._path_type = parent._path_type
            self.file_system = parent.file_system
        else:
            self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
            self.file_system = self.hadoop_path.getFileSystem(
                spark._jsc.hadoopConfiguration()
            )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @cached_property
    def hadoop_path(self):
        return self._path_type(self.path)

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self.file_system.mkdirs(self.hadoop_path)

    def move_to(self, target: "Folder") -> None:
        """Rename the directory. The target's parent must exist, and the target itself must not."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName()
            for child in self.file_system.listStatus(self.hadoop_path)
        )

    def size(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, including subdirectories."""
        summary = self.file_system.getContentSummary(self.hadoop_path)
        return summary.getFileCount(), summary.getLength()
