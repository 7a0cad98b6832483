"""File operations missing from the DataFrame API, for any file system Spark supports."""

import uuid
from collections.abc import Callable, Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, location: str) -> bool:
        """Return whether a file or directory exists."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def names(self, directory: str) -> list[str]:
        """List the names of a directory's direct children. Empty if it does not exist."""
        fs, path = self._resolve(directory)
        if not fs.exists(path):
            return []
        # Join the paths in the JVM, since fetching them individually costs three Py4J calls each.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [
            location.rpartition("/")[2]
            for location in joined_paths.split("\0")
            if location
        ]

    def read_lines(self, location: str) -> list[str]:
        """Return the lines of a small text file, or an empty list if it does not exist."""
        fs, path = self._resolve(location)
        if not fs.exists(path):
            return []
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode().splitlines()

    def write_lines(self, location: str, lines: Iterable[str]) -> None:
        """Create a small text file. Fails if it exists."""
        fs, path = self._resolve(location)
        with closing(fs.create(path, False)) as stream:
            stream.write("".join(f"{line}\n" for line in lines).encode())

    def touch(self, location: str) -> None:
        """Create an empty file and its parent directories. Fails if the file exists."""
        fs, path = self._resolve(location)
        fs.create(path, False).close()

    def temporary_folder(self, parent: str) -> tuple[str, Callable[[], None]]:
        """Create a temporary directory in ``parent`` and return its path and a cleanup callback.

        The directory is also deleted on application exit. The library only ever deletes
        directories created by this method.
        """
        location = f"{parent}/scratch-{uuid.uuid4().hex}"
        fs, path = self._resolve(location)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

        def cleanup() -> None:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

        return location, cleanup

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path
