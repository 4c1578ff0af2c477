"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible to the cluster."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self) -> tuple[Any, Any]:
        """Return the Hadoop FileSystem and Path objects for this location."""
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self.hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        fs, path = self.hadoop()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int | None:
        """Return the total size in bytes of all files under the path, or None if it doesn't exist."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else None

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def publish_json(self, content: Any) -> None:
        """Atomically create a small JSON file. Never overwrites an existing file."""
        fs, path = self.hadoop()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, sort_keys=True).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path} has been written by another job")

    def fingerprint(self) -> str | None:
        """Return a digest that changes when data files are added, removed or rewritten. Reads only metadata."""
        if not self.exists():
            return None
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        count, digest = files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"{count} files, digest {digest}"


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark a path as job output that later runs may overwrite. Raises if the path exists without a marker.

    The marker file is written first, next to the output, so partially written output can be overwritten too.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    marker = Location(spark, f"{parent}{separator}_outputs/{name}.json")
    if marker.exists():
        return
    if Location(spark, path).exists():
        raise FileExistsError(
            f"{path} wasn't written by this library and won't be replaced; choose another folder"
        )
    marker.publish_json({"output": name})


@dataclass(frozen=True)
class Journal:
    """An append-only log of JSON files, versioned from 0. The latest entry describes the current state."""

    folder: Location

    def _entry(self, version: int) -> Location:
        return self.folder / f"{version:010d}.json"

    def newest(self, known_version: int = -1) -> int:
        """Return the latest version, or -1 if empty. Binary searches from `known_version`, which is assumed to exist."""
        offset = 1
        while self._entry(known_version + offset).exists():
            offset *= 2
        candidates = range(known_version + 1, known_version + offset)
        return known_version + bisect_left(
            candidates, True, key=lambda version: not self._entry(version).exists()
        )

    def read(self, version: int) -> dict:
        """Read the entry for a version, or return an empty dict if the version is negative."""
        return self._entry(version).read_json() if version >= 0 else {}

    def add(self, version: int, entry: dict) -> None:
        """Append an entry. Versions must be consecutive."""
        if version > 0 and not self._entry(version - 1).exists():
            raise ValueError(f"Entry {version} would leave a gap in {self.folder.path}")
        self._entry(version).publish_json(entry)
