"""Directory and marker file operations on any file system accessible to the Spark session."""

import posixpath
import uuid

from pyspark.sql import SparkSession

# Reader and writer options that disable Hadoop's checksum files on the local file system.
NO_CHECKSUM_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class HadoopDirectory:
    """A directory whose path is resolved the same way as by a Spark reader or writer."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._filesystem = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._filesystem.makeQualified(hadoop_path).toString()
        self.name = posixpath.basename(self.path)

    def child(self, name: str) -> str:
        """Return the full path of ``name`` in this directory."""
        return posixpath.join(self.path, name)

    def exists(self, name: str = "") -> bool:
        """Return whether the entry ``name`` or, by default, the directory itself exists."""
        return self._filesystem.exists(self._locate(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._filesystem.listStatus(self._locate(""))
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self, name: str = "") -> None:
        """Create the subdirectory ``name`` or, by default, this directory, including parents."""
        if not self._filesystem.mkdirs(self._locate(name)):
            raise OSError(f"cannot create {self.child(name)}")

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._filesystem.open(self._locate(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file; ``name`` must not already exist."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._filesystem.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry; ``new_name`` must not already exist."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.child(new_name)} already exists")
        if not self._filesystem.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"cannot rename {self.child(name)} to {new_name}")

    def _locate(self, name: str):
        return self._path_class(self.child(name))


class ScratchDirectory(HadoopDirectory):
    """A new, uniquely named directory under ``parent``; the only kind that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}"))
        self.create()

    def remove(self, name: str = "") -> None:
        """Recursively delete the entry ``name`` or, by default, the directory itself."""
        if name and name not in self.names():
            raise FileNotFoundError(f"{self.path} has no entry {name!r}")
        self._filesystem.delete(self._locate(name), True)
