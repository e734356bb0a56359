"""Folder listing and small-file I/O on any file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession

# File stream options. By default Spark skips files that are a week older than the newest one,
# and a late delivery that is moved into place keeps its old modification time.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Folder:
    """A folder on a Hadoop-compatible file system. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._store = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(self._root, name) if name else self._root

    @property
    def depth(self) -> int:
        """The number of components in the folder's absolute path."""
        return self._store.makeQualified(self._root).depth()

    def exists(self, name: str = "") -> bool:
        return self._store.exists(self._at(name))

    def create(self, name: str = "") -> None:
        self._store.mkdirs(self._at(name))

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on folders that the caller created."""
        if not self._store.delete(self._hadoop_path(self._root, name), True):
            raise OSError(f"could not remove {self._at(name).toString()}")

    def names(self, name: str = "") -> list[str]:
        """List a subfolder's direct children, excluding hidden and marker files."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._store.listStatus(self._at(name))
        )
        return sorted(
            entry for entry in entries if "=" in entry or entry[0] not in "._"
        )

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._at(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, so that readers never see partial content."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._store.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a completed file or folder to its final name, which must not already exist."""
        target = self._at(name)
        self._store.mkdirs(target.getParent())
        if self.exists(name) or not self._store.rename(self._at(temp_name), target):
            raise FileExistsError(f"could not publish {target.toString()}")
