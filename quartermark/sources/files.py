"""Read and write small text files on any Hadoop-compatible file system."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems where rename is atomic and never overwrites an existing file.
_ATOMIC_RENAME_SCHEMES = ("hdfs", "viewfs", "webhdfs")


class Files:
    """Access to the files under a root directory by relative path."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = root
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._new_path(root).getFileSystem(hadoop_conf)

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        return [status.getPath().getName() for status in self._system.listStatus(path)]

    def read(self, relative_path: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, relative_path: str, text: str) -> bool:
        """Atomically create a file containing ``text``. Return False if it already exists.

        The file system rejects the second of two concurrent writers. On an object store a file
        becomes visible only once it is complete, so an exclusive create is sufficient.
        """
        target = self._path(relative_path)
        scheme = self._system.getUri().getScheme()
        try:
            if scheme == "file" or scheme in _ATOMIC_RENAME_SCHEMES:
                return self._create_from_draft(target, text, by_link=scheme == "file")
            self._write_new(target, text)
            return True
        except Py4JJavaError as error:
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise

    def _create_from_draft(self, target, text: str, by_link: bool) -> bool:
        temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
        self._write_new(temp_path, text)
        try:
            if not by_link:
                return self._system.rename(temp_path, target)
            # A local rename would overwrite an existing target, but a hard link does not.
            link, source = (
                self._system.pathToFile(path).toPath() for path in (target, temp_path)
            )
            self._jvm.java.nio.file.Files.createLink(link, source)
            return True
        finally:
            self._system.delete(temp_path, False)

    def _write_new(self, path, text: str) -> None:
        stream = self._system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _path(self, relative_path: str):
        return self._new_path(f"{self._root}/{relative_path}")
