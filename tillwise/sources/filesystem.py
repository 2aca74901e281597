"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A file or directory path. `location / "name"` returns a child, and `str(location)` returns the path string."""

    def __init__(self, spark: SparkSession | SparkContext, path: str) -> None:
        self._spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._path}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def read_text(self) -> str:
        fs, path = self._resolve()
        if not fs.exists(path):
            raise FileNotFoundError(f"No such file: {self}")
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file by writing a temporary file and renaming it, so readers never see a partial write."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(f"File exists: {self}")
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"Could not create {self}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Location):
    """A uniquely named directory that its creator can safely delete."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_when_spark_exits(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
