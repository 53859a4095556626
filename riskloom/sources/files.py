"""Path utilities for any file system that Spark is configured to use."""

import json
import time
import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return JavaClass(class_name, spark._jvm._gateway_client)


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        statuses = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        if not statuses:
            return []
        # Concatenate in the JVM, since fetching names individually costs three Py4J calls each.
        paths = _get_java_class(
            self._spark, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(statuses)
        listing = (
            _get_java_class(self._spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\n"))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self._location)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def touch(self) -> None:
        """Set this file's modification time to now."""
        self._files.setTimes(self._path, time.time_ns() // 1_000_000, -1)

    def staging_child(self) -> "SharedPath":
        """Return a unique staging path that Spark readers ignore until it is published."""
        return self / f"_staging-{uuid.uuid4().hex}"

    def publish_as(self, target: "SharedPath") -> None:
        """Atomically rename this path to ``target``. Never overwrites an existing path."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_json(self, name: str) -> dict:
        """Read the small JSON file ``name`` from this directory."""
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: dict) -> None:
        """Atomically write a small JSON file to this directory."""
        staging_path = self.staging_child()
        stream = self._files.create(staging_path._path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        staging_path.publish_as(self / name)
