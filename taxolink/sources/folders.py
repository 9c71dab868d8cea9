"""Folders on any Hadoop file system, and versioned outputs with atomic commits.

Nothing here overwrites or deletes. Output is replaced by publishing a newer version, so a job
that fails midway leaves the previous version intact and readers never see partial data.
"""

import contextlib
import copy
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"
_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"
_VERSION_NAME = re.compile(r"v(\d+)(?:-(.*))?")

PathLike = str | os.PathLike


class Folder:
    """A path with the few file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)
        unqualified = self._hadoop_path(os.fspath(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(unqualified).toString()

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def _path(self):
        return self._hadoop_path(self.path)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this folder."""
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        matches = (
            self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def write_text(self, text: str = "") -> None:
        """Create a small text file at this path; fails if it already exists."""
        with contextlib.closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the small text file at this path."""
        with contextlib.closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode(errors="replace")

    def move_to(self, destination: "Folder") -> None:
        """Rename this folder to a path that does not exist yet."""
        self._fs.mkdirs(destination._path.getParent())
        if destination.exists() or not self._fs.rename(self._path, destination._path):
            raise OSError(f"cannot move {self.path} to {destination.path}")


@dataclass(frozen=True, order=True)
class Version:
    """A committed version: its number, the label it was published with and its path."""

    number: int
    label: str
    path: str


class VersionedOutput:
    """An output versioned as ``v000001``, ``v000002-label``, ... Assumes a single writer."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def _matching(self, pattern: str) -> list[Version]:
        names = (path.split("/")[0] for path in self.folder.find(pattern))
        return sorted(
            Version(int(match[1]), match[2] or "", f"{self.folder.path}/{match[0]}")
            for match in map(_VERSION_NAME.fullmatch, names)
            if match
        )

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return self._matching(f"v*/{COMMIT_MARKER}")

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self.committed(), default=None)

    @contextlib.contextmanager
    def publishing(self, label: str = "") -> Iterator[Folder]:
        """Yield a new version folder to write to, and commit it if the block succeeds."""
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"a version label takes letters, digits, '_', '.' and '-': {label!r}"
            )
        number = 1 + max(
            (version.number for version in self._matching("v*")), default=0
        )
        folder = self.folder / (f"v{number:06d}-{label}" if label else f"v{number:06d}")
        yield folder
        (folder / COMMIT_MARKER).write_text()
