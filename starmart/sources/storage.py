"""File utilities for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Storage:
    """File system client rooted at ``folder``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path(folder)
        self._files: JavaObject = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.folder: str = self._files.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry in the folder."""
        return f"{self.folder}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._files.exists(self._located(name))

    def names(self, name: str = ".") -> list[str]:
        """List a folder's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._located(name))
        entries = (status.getPath().getName() for status in statuses)
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._located(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._located(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create or replace a small file."""
        temp_name = f"{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._located(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name):
            self._move_over(temp_name, name)
        else:
            self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file, creating the destination folder if needed."""
        target = self._located(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._located(name), target):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time, if the file system supports it."""
        self._files.setTimes(self._located(name), epoch_millis, -1)

    def remove_at_exit(self) -> None:
        """Delete the folder on JVM exit. Intended for a folder that the caller has just created."""
        self._files.deleteOnExit(self._path(self.folder))

    def _move_over(self, source_name: str, target_name: str) -> None:
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(self._located(source_name), self._located(target_name), options)

    def _located(self, name: str) -> JavaObject:
        return self._path(self.path(name))
