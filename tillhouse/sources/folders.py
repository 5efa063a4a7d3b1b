"""Manage directories and small JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already published the same version."""


def folder_name(principal: str) -> str:
    """Return a directory name for a principal, percent-encoded so that any characters are safe."""
    return f"for-{quote(principal, safe='')}"


def small_file_options(spark: SparkSession) -> dict[str, str]:
    """Return options for writing many small files to a new directory that is not read until the job succeeds.

    Each task commits its own files, which the driver would otherwise rename sequentially. Checksum files are
    disabled on the local file system, where Hadoop may fork a process for every file it creates.
    """
    options = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    if spark._jsc.hadoopConfiguration().get("fs.file.impl") is None:
        options |= {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    return options


class Folder:
    """A file system path, accessed using the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> Folder:
        """Return this directory with a fully qualified path, including the file system scheme."""
        return Folder(
            self.spark, self._files.makeQualified(self._hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def create(self) -> Folder:
        self._files.mkdirs(self._hadoop_path)
        return self

    def create_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._files.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, without fetching the others from the JVM."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        matches = self._files.globStatus(
            Folder(self.spark, f"{escaped_path}/{pattern}")._hadoop_path
        )
        return matches[-1].getPath().getName() if matches else None

    def move_to(self, target: Folder) -> bool:
        """Rename this path unless the target exists, and return whether the rename succeeded."""
        return not target.exists() and self._files.rename(
            self._hadoop_path, target._hadoop_path
        )

    def rename(self, target: Folder) -> None:
        """Rename this path like :meth:`move_to`, but raise ``OSError`` on failure."""
        if not self.move_to(target):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._files.create((self / name)._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class Journal:
    """A commit log of versioned JSON records in one directory, where the highest version is current.

    Each record is committed atomically with a single rename, so readers never see a partial write.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if the journal is empty."""
        name = self._folder.last_name("*.json")
        return int(name.removesuffix(".json")) if name else 0

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest version number and its record, or ``(0, None)`` if the journal is empty."""
        version = self.latest_number()
        return version, (
            json.loads(self._folder.read_text(f"{version:010d}.json"))
            if version
            else None
        )

    def publish(self, version: int, record: dict) -> None:
        temp_name = f"{uuid.uuid4().hex}.draft"
        self._folder.write_text(temp_name, json.dumps(record))
        if not (self._folder / temp_name).move_to(
            self._folder / f"{version:010d}.json"
        ):
            raise ConcurrentWriteError(
                f"version {version} of {self._folder.path} is already published"
            )
