"""A minimal wrapper around the Hadoop FileSystem API for the file operations that tables need."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SINGLE_WRITER_CONF = "spark.feedloom.singleWriter"

# File systems whose rename is atomic and fails if the target exists.
_EXCLUSIVE_RENAME_SCHEMES = {
    "hdfs",
    "webhdfs",
    "swebhdfs",
    "abfs",
    "abfss",
    "ofs",
    "o3fs",
}


class Folder:
    """A folder on a local, HDFS or object-store file system. `name` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it doesn't exist."""
        if not self._fs.exists(self._at(name)):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def address(self, name: str) -> str:
        """Return the fully qualified URI of a relative path."""
        return self._fs.makeQualified(self._at(name)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the fully qualified URIs of the entries that match a glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._at(pattern)) or []
        ]

    def exists(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._fs.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises `FileExistsError` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._at(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._claim(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def _claim(self, temp_path, target_path) -> bool:
        """Atomically rename the temp file to the target unless the target exists. Return whether it succeeded."""
        uri = self._fs.resolvePath(temp_path).toUri()
        if uri.getScheme() == "file":
            # A local rename would overwrite an existing target, whereas creating a hard link fails.
            local_path = self._spark._jvm.java.io.File(uri.getPath()).toPath()
            try:
                self._spark._jvm.java.nio.file.Files.createLink(
                    local_path.resolveSibling(target_path.getName()), local_path
                )
            except Py4JJavaError:
                if not self._fs.exists(target_path):
                    raise
                return False
            finally:
                self._fs.delete(temp_path, False)
            return True
        if (
            uri.getScheme() not in _EXCLUSIVE_RENAME_SCHEMES
            and self._spark.conf.get(SINGLE_WRITER_CONF, "false") != "true"
        ):
            raise OSError(
                f"{uri.getScheme()} can't create a file exclusively, so overlapping jobs could lose a write. "
                f"Set {SINGLE_WRITER_CONF}=true if only one job writes at a time."
            )
        return not self._fs.exists(target_path) and self._fs.rename(
            temp_path, target_path
        )
