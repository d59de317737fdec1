"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path with the file system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        file_system, path = self.resolve()
        return file_system.exists(path)

    def mark(self, name: str) -> None:
        """Create an empty marker file called `name` in this folder."""
        file_system, path = (self / name).resolve()
        file_system.create(path).close()

    def has(self, name: str) -> bool:
        return (self / name).exists()

    def subfolders_with(self, name: str) -> list[str]:
        """Return the names of the subfolders that contain a file called `name`."""
        return [subfolder for subfolder, _ in self.marks(name)]

    def marks(self, pattern: str) -> list[tuple[str, str]]:
        """Return (subfolder, file name) for each file one level down that matches the glob."""
        file_system, path = (self / "*" / pattern).resolve()
        matches = (
            status.getPath().toString() for status in file_system.globStatus(path) or []
        )
        return sorted(tuple(path.split("/")[-2:]) for path in matches)

    def hidden_sibling(self) -> Folder:
        """Return an underscore-prefixed sibling folder, which Spark's readers ignore."""
        parent, _, name = self.path.rpartition("/")
        return Folder(self.spark, f"{parent}/_{name}")

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` objects for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )
