"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, so that programs other than Spark resolve the path the same way."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def signature(self, path: str) -> list[int]:
        """Return a file's size and modification time, used to detect whether it has been replaced."""
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        return [status.getLen(), status.getModificationTime()]

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, excluding hidden ones as Spark's readers do."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise (
                FileExistsError(path)
                if fs.exists(hadoop_path)
                else OSError(f"Cannot create {path}.")
            )

    def make_scratch_folder(self, parent: str) -> str:
        """Create a uniquely named directory under `parent` that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/tidemark-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under `parent` that is deleted when the block exits."""
        path = self.make_scratch_folder(parent)
        fs, hadoop_path = self._locate(path)
        try:
            yield path
        finally:
            if fs.delete(hadoop_path, True):
                fs.cancelDeleteOnExit(hadoop_path)
