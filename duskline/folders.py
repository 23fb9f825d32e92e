"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_JOB_OUTPUT_PATTERN = re.compile(
    r"part-\d+.*|bucket=\d+|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


class Folder:
    """A directory on any Hadoop file system, resolved from its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def depth(self) -> int:
        """The number of components after the scheme in the fully qualified URI, including any host or bucket."""
        qualified = self._files.makeQualified(self._root)
        return qualified.depth() + bool(qualified.toUri().getAuthority())

    @property
    def uri(self) -> str:
        """The fully qualified URI, usable by programs that do not share Spark's default file system."""
        return self._files.makeQualified(self._root).toString()

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def names(self, subfolder: str = "") -> list[str]:
        """List entry names in this directory or ``subfolder``, non-recursively. Return an empty list if missing."""
        folder = self._hadoop_path(self.child(subfolder))
        if not self._files.exists(folder):
            return []
        # Join the paths in the JVM so that a listing of any size reaches Python in a single Py4J call.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(folder)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def exists(self, name: str) -> bool:
        """Return whether the entry exists in this directory."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def move(self, name: str, new_path: str) -> None:
        """Move an entry to ``new_path``, which must not already exist."""
        target = self._hadoop_path(new_path)
        self._files.mkdirs(target.getParent())
        if not self.exists(name) or not self._files.rename(
            self._hadoop_path(self.child(name)), target
        ):
            raise OSError(f"Could not move {self.child(name)} to {new_path}")

    def check_replaceable(self) -> None:
        """Raise if the directory is unsafe to overwrite because it contains anything other than Spark job output."""
        unexpected_names = [
            name for name in self.names() if not _JOB_OUTPUT_PATTERN.fullmatch(name)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{self.path} is not replaced, because it holds {unexpected_names[0]!r}"
            )

    def read_text(self, name: str) -> str:
        """Read a small text file. Return an empty string if it does not exist."""
        path = self._hadoop_path(self.child(name))
        if not self._files.exists(path):
            return ""
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._files.create(self._hadoop_path(self.child(name)), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class OwnedFolder(Folder):
    """A uniquely named directory that this run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")
        self._files.mkdirs(self._root)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._root, True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._files.deleteOnExit(self._root)
