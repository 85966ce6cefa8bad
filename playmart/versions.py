"""Replace a table's files without a moment in which they are missing.

Each write goes to a new folder ``<table>/v000007``. Spark puts a ``_SUCCESS`` file into it once
all data are there, which makes it the table's current version; until then readers keep the
one before. A write that breaks off leaves a folder without that file, which nobody reads.

Superseded folders are removed if this object wrote them. Those of earlier runs are only
listed, for whoever owns the storage to delete.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Versions:
    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self._written: set[str] = set()
        self.superseded: list[str] = []

    def _path(self, path: str):
        """A Hadoop path and its file system, so that any storage works that Spark writes to."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _numbers(self, name: str, finished: bool) -> list[int]:
        pattern, fs = self._path(f"{self.location}/{name}/v[0-9]*" + ("/_SUCCESS" if finished else ""))
        found = [str(s.getPath().toString()) for s in fs.globStatus(pattern) or []]
        return sorted(int(p.removesuffix("/_SUCCESS").rsplit("/v", 1)[1]) for p in found)

    def current(self, name: str) -> str | None:
        """The folder that holds the table now."""
        numbers = self._numbers(name, finished=True)
        return self._folder(name, numbers[-1]) if numbers else None

    def following(self, name: str) -> str:
        """A folder that no write has used yet, not even a broken one."""
        return self._folder(name, max(self._numbers(name, finished=False), default=0) + 1)

    def _folder(self, name: str, number: int) -> str:
        return f"{self.location}/{name}/v{number:06d}"

    def replaced(self, old: str | None, new: str) -> None:
        """Note that ``new`` was written, and remove ``old`` if this object wrote it."""
        self._written.add(new)
        if old in self._written:
            path, fs = self._path(old)
            fs.delete(path, True)
            self._written.remove(old)
        elif old:
            self.superseded.append(old)
