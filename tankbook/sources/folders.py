"""Folder operations on the Spark session's configured Hadoop file system."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a mounted disk, accessed with Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location on every node."""
        if urlsplit(self.path).scheme:
            return self.path
        filesystem, path = self.resolve()
        return filesystem.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        filesystem, path = self.resolve()
        if not filesystem.exists(path):
            return []
        jvm = self.spark._jvm
        statuses = filesystem.listStatus(path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of two per entry.
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )

    def create(self) -> None:
        filesystem, path = self.resolve()
        if not filesystem.mkdirs(path):
            raise OSError(f"Could not create {self.path}")

    def claim(self) -> bool:
        """Create the folder with a ``_claimed`` marker file. Return False if already claimed."""
        filesystem, path = (self / "_claimed").resolve()
        return filesystem.createNewFile(path)

    def settle(self, setting: str, initial_value: int) -> int:
        """Return the folder's stored value for ``setting``, persisting ``initial_value`` if unset."""
        setting_folder = self / f"_{setting}"
        if names := setting_folder.names():
            return int(names[0])
        (setting_folder / str(initial_value)).create()
        return initial_value
