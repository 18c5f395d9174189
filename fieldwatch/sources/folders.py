"""Folder operations on any Hadoop-compatible file system available to the Spark session."""

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Folder":
        return Folder(self._spark, self._path.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def is_complete(self) -> bool:
        """Return whether a Spark write to this folder has been committed."""
        return (self / "_SUCCESS").exists()

    def holds(self, pattern: str) -> bool:
        """Return whether any path in this folder matches a glob pattern."""
        return bool(self._files.globStatus((self / pattern)._path))

    def child_names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._files.createNewFile(self._path)

    def move_to(self, target: "Folder") -> None:
        if target.exists():
            raise FileExistsError(target.uri)
        target.parent.create()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def claim(self, name: str) -> "OwnFolder":
        """Return a child path owned by this run. The path must not exist yet."""
        return OwnFolder(self._spark, (self / name).uri)


class OwnFolder(Folder):
    """A new folder owned by this run. Only owned folders can be deleted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def create_until_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._path)
