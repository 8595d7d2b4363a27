"""Small-file operations on whichever file system Spark is configured for."""

from datetime import datetime, timedelta
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import SparkSession

from stockhouse.functions.times import EPOCH


def is_storage_error(spark: SparkSession, error: Exception) -> bool:
    """Return whether the error is a Python or JVM file I/O failure, which may be transient."""
    if isinstance(error, Py4JJavaError | StreamingQueryException):
        java_error = (
            error.java_exception if isinstance(error, Py4JJavaError) else error._origin
        )
        io_error_class = spark._jvm.java.lang.Class.forName("java.io.IOException")
        return (
            spark._jvm.org.apache.commons.lang3.exception.ExceptionUtils.indexOfType(
                java_error, io_error_class
            )
            >= 0
        )
    if isinstance(error, PySparkException):
        return (error.getCondition() or "").startswith(
            ("PATH_NOT_FOUND", "FAILED_READ_FILE")
        )
    return isinstance(error, OSError)


class SharedPath:
    """A local, HDFS or object store path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, independent of the working directory and default file system."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def modified_at(self) -> datetime:
        return EPOCH + timedelta(
            milliseconds=self._system.getFileStatus(self._path).getModificationTime()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        if not statuses:
            return []
        # Build a single string in the JVM, because fetching entries one at a time over Py4J is slow.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        entry_names = f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[
            1:
        ]
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a new text file to this directory."""
        temp_path = self / f".{uuid4().hex}"
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self / name)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path; an existing target is never overwritten."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)


class NewFolder(SharedPath):
    """A uniquely named directory created under ``parent``. Only directories created this way can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self.make_folder()

    def discard(self) -> None:
        self._system.delete(self._path, True)


class TemporaryFolder(NewFolder):
    """A new directory that is deleted on application exit, unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        super().discard()
        self._system.cancelDeleteOnExit(self._path)
