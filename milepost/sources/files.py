"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_BYTE_ORDER_MARK = "\ufeff"


class Folder:
    """A directory on any file system available to the Spark session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._root)

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists in the directory, or whether the directory exists if no name is given."""
        return self._fs.exists(self._child(name))

    def file_names(self) -> list[str]:
        """Return the sorted file names (non-recursive), or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._root)
            if status.isFile()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._child(pattern)) or ()
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def n_bytes(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def first_line(self, name: str) -> str:
        """Return the first non-blank line of a UTF-8 file without reading the rest, or "" if there is none."""
        with closing(self._fs.open(self._child(name))) as stream:
            reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
            lines = iter(
                getattr(self._jvm, "java.io.BufferedReader")(reader).readLine, None
            )
            lines_without_bom = (line.removeprefix(_BYTE_ORDER_MARK) for line in lines)
            return next((line for line in lines_without_bom if line.strip(" \t")), "")

    def write_line(self, name: str, line: str) -> None:
        """Atomically create a single-line file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._child(temp_name))) as stream:
            stream.write(f"{line}\n".encode())
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Raise ``FileExistsError`` if the target already exists."""
        target = self._child(new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")


class ManagedFolder(Folder):
    """A uniquely named directory created by this application. The library never deletes unmanaged directories."""

    def __init__(
        self,
        spark: SparkSession,
        parent_dir: str,
        prefix: str,
        is_temporary: bool = False,
    ):
        """Create the directory. If ``is_temporary`` is set, it is deleted on application exit at the latest."""
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{self.name}")
        self.create()
        if is_temporary:
            self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
