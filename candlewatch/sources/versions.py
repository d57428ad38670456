"""Datasets published in numbered versions.

A version is written to a folder of its own beside the earlier ones.  Only when it is complete does a small entry under
``_versions`` name that folder, so readers see all of a version or nothing of it, and a run that dies leaves the earlier
versions readable.

Versions that are no longer wanted can be withdrawn.  Their data is deleted if this object wrote it; versions of earlier
runs are only marked as withdrawn, and their folders stay for their owner to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_ENTRIES = "_versions"
_WITHDRAWN = ".withdrawn"


class VersionedDataset:
    """The versions of the dataset at ``root``, a folder on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: dict[int, str] = {}

    def _entry(self, number: int):
        return self._new_path(f"{self.root}/{_ENTRIES}/{number:08d}")

    def numbers(self) -> list[int]:
        """Numbers of the versions that can be read, oldest first."""
        entries = self._new_path(f"{self.root}/{_ENTRIES}")
        if not self._files.exists(entries):
            return []
        names = {entry.getPath().getName() for entry in self._files.listStatus(entries)}
        return sorted(int(name) for name in names if name.isdigit() and name + _WITHDRAWN not in names)

    def _last_number(self) -> int:
        """The highest number given so far, withdrawn versions included."""
        entries = self._new_path(f"{self.root}/{_ENTRIES}")
        names = [entry.getPath().getName() for entry in self._files.listStatus(entries)] if self._files.exists(entries) else []
        return max((int(name) for name in names if name.isdigit()), default=0)

    def path(self, number: int | None = None) -> str:
        """Folder of version ``number``, by default of the newest one."""
        numbers = self.numbers()
        number = number or max(numbers, default=0)
        if number not in numbers:
            raise ValueError(f"{self.root} has no version {number}" if number else f"{self.root} has no version yet")
        stream = self._files.open(self._entry(number))
        try:
            return f"{self.root}/{stream.readUTF()}"
        finally:
            stream.close()

    def publish(self, write: Callable[[str], object]) -> int:
        """Let ``write`` fill a new folder, then show it to readers as the next version.  Returns its number.

        If ``write`` raises an error, what it has written so far is deleted.
        """
        folder = f"data-{uuid.uuid4().hex}"
        try:
            write(f"{self.root}/{folder}")
        except BaseException:
            self._files.delete(self._new_path(f"{self.root}/{folder}"), True)
            raise
        number = self._last_number() + 1
        # Fails if another run has published this number in the meantime.
        stream = self._files.create(self._entry(number), False)
        try:
            stream.writeUTF(folder)
        finally:
            stream.close()
        self._written[number] = folder
        return number

    def keep_newest(self, keep: int) -> list[int]:
        """Withdraw all but the newest ``keep`` versions and return their numbers."""
        if keep < 1:
            raise ValueError("at least one version must stay")
        expired = self.numbers()[:-keep]
        for number in expired:
            self._files.create(self._new_path(f"{self._entry(number).toString()}{_WITHDRAWN}"), True).close()
            if number in self._written:
                self._files.delete(self._new_path(f"{self.root}/{self._written.pop(number)}"), True)
        return expired
