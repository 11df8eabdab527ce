"""File utilities that work on any file system the cluster is configured for."""

import json
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_children: set[str] = set()

    def _child(self, name: str):
        return self._to_path(self._root, name)

    def _matching(self, pattern: str):
        return (
            self._fs.globStatus(self._to_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )

    def resolve(self, relative_path: str) -> str:
        """Resolve ``relative_path`` against this folder, normalizing ``.`` and ``..`` segments."""
        return self._to_path(self._child(relative_path).toString()).toString()

    def address(self, name: str) -> str:
        """Return the fully qualified URI of a child, including the file system scheme."""
        return self._fs.makeQualified(self._child(name)).toUri().toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matching(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._matching(pattern)
        return matches[-1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size of a file or subfolder in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        temp_path = self._child(f"_pending-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def new_child(self, prefix: str, temporary: bool = False) -> str:
        """Generate a unique subfolder name. Temporary subfolders are deleted when Spark exits."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own_children.add(name)
        if temporary:
            self._fs.mkdirs(self._child(name))
            self._fs.deleteOnExit(self._child(name))
        return name

    def discard_own(self, names: set[str]) -> None:
        """Delete the given paths, skipping any outside the subfolders this instance allocated."""
        for name in names:
            if name.partition("/")[0] in self._own_children:
                self._fs.delete(self._child(name), True)


class Journal:
    """A single-writer log of numbered JSON files. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._newest = 0

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the journal is empty."""
        version = self._find_newest()
        return (
            json.loads(self._folder.read_text(_entry_name(version))) if version else {}
        )

    def record(self, entry: dict) -> None:
        """Append an entry, making it the current state."""
        self._folder.create_text(
            _entry_name(self._find_newest() + 1), json.dumps(entry, indent=1)
        )

    def _find_newest(self) -> int:
        """Return the latest version, probing forward from the cached one to avoid relisting."""
        if not self._newest:
            self._newest = int(
                (self._folder.last_name("*.json") or "0").removesuffix(".json")
            )
        while self._folder.has(_entry_name(self._newest + 1)):
            self._newest += 1
        return self._newest


def _entry_name(version: int) -> str:
    return f"{version:010d}.json"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
