"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that the cluster uses.
"""

from collections.abc import Callable
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)
        if is_instance_of(self._gateway, self._system, self._hadoop.ChecksumFileSystem):
            # Skip .crc files: editing a published file would cause a checksum error on read.
            self._system = self._system.getRawFileSystem()

    def names(self, directory: str, prefix: str) -> list[str]:
        """Return the sorted names in ``directory`` with ``prefix``, or [] if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if name.startswith(prefix))

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``, which resolves identically on every node."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, source: str, target: str) -> None:
        """Rename a staged file or directory to ``target``, failing if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def publish_over(self, source: str, target: str) -> None:
        """Rename a staged file to ``target``, overwriting any existing file."""
        if self._system.rename(self._path(source), self._path(target)):
            return
        # Some file systems, such as HDFS, need an explicit OVERWRITE when the target exists.
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        fs = self._system
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(self._path(source), self._path(target), options)

    def temporary_folder(self, parent: str) -> str:
        """Create a unique directory under ``parent`` that is deleted on application exit."""
        temp_dir = f"{parent}/tmp-{uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def disposable_folder(self, parent: str) -> tuple[str, Callable[[], object]]:
        """Create a ``temporary_folder`` and return it with a callback that deletes it early."""
        temp_dir = self.temporary_folder(parent)
        return temp_dir, lambda: self._system.delete(self._path(temp_dir), True)
