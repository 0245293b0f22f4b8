"""Versioned Parquet tables with an atomic publish step.

Plain Parquet has no transactions, so a table is a folder of immutable
version folders (``v000001``, ``v000002`` ...) plus a small ``_CURRENT``
pointer files (``_CURRENT.000001`` ...), the last of which names the published
one. A job writes a new version next to the one readers use, tests it, then
adds the next pointer with a single rename; nothing is replaced, so a stop at
any moment leaves a published version. Readers never see a half-written
version, a failed test leaves the previous version published, and a rerun
simply writes another version.

File-system calls go through Hadoop's ``FileSystem`` API so the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


class HadoopFS:
    """Small wrapper over Hadoop's FileSystem for markers and listings."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def list_names(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path)))

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(str(line))
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def pointers(self, folder: str) -> list[str]:
        return [n for n in self.list_names(folder) if n.startswith(f"{POINTER}.")]

    def read_pointer(self, folder: str) -> str | None:
        """Text of the last pointer file in ``folder``."""
        names = self.pointers(folder)
        return self.read_text(f"{folder}/{names[-1]}") if names else None

    def add_pointer(self, folder: str, text: str) -> None:
        """Write the next pointer to a temporary name, then rename it into place."""
        names = self.pointers(folder)
        path = f"{folder}/{POINTER}.{int(names[-1].rsplit('.', 1)[1]) + 1 if names else 1:09d}"
        fs = self._fs(folder)
        tmp = f"{folder}/._tmp_{uuid.uuid4().hex}"
        out = fs.create(self._path(tmp), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(self._path(path)) or not fs.rename(self._path(tmp), self._path(path)):
            raise OSError(f"could not publish {path}")

    def is_folder(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs(path).getFileStatus(self._path(path)).isDirectory())

    def delete_tree(self, path: str) -> None:
        self._fs(path).delete(self._path(path), True)


class VersionedTable:
    """A table folder holding immutable versions and a published pointer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fs = HadoopFS(spark)
        self.written_here: list[str] = []

    # -- listing -----------------------------------------------------------
    def versions(self) -> list[str]:
        names = [n for n in self.fs.list_names(self.path) if n.startswith("v") and n[1:].isdigit()]
        return [n for n in names if self.fs.exists(f"{self.path}/{n}/_SUCCESS")]

    def _pointer(self) -> list[str]:
        text = self.fs.read_pointer(self.path)
        return text.strip().split("\n") if text else []

    def current(self) -> str | None:
        """Name of the published version, if any."""
        pointer = self._pointer()
        return pointer[0] if pointer else None

    def cursor(self) -> str | None:
        """Progress marker published together with the current version."""
        pointer = self._pointer()
        return pointer[1] if len(pointer) > 1 and pointer[1] else None

    def version_path(self, version: str) -> str:
        return f"{self.path}/{version}"

    def read(self, version: str | None = None) -> DataFrame | None:
        version = version or self.current()
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    # -- writing -----------------------------------------------------------
    def next_version(self) -> str:
        taken = [int(n[1:]) for n in self.fs.list_names(self.path) if n.startswith("v") and n[1:].isdigit()]
        return f"v{(max(taken) + 1 if taken else 1):06d}"

    def write(self, df: DataFrame, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
        """Write ``df`` as a new, unpublished version and return its name."""
        version = self.next_version()
        writer = df.write.mode("errorifexists").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.version_path(version))
        self.written_here.append(version)
        return version

    def publish(self, version: str, cursor: str | None = None) -> None:
        """Make ``version`` the one readers see, with an optional progress cursor."""
        if not self.fs.exists(f"{self.version_path(version)}/_SUCCESS"):
            raise RuntimeError(f"version {version} of {self.path} is incomplete")
        self.fs.add_pointer(self.path, version + ("\n" + cursor if cursor else ""))

    def drop_superseded_written_here(self) -> list[str]:
        """Remove versions this object wrote earlier in the run, except the published one.

        Erasure uses this so no copy of deleted rows survives in versions it
        made; versions written by earlier runs are left to their owner.
        """
        current = self.current()
        removed = []
        for name in list(self.written_here):
            if name != current:
                self.fs.delete_tree(self.version_path(name))
                self.written_here.remove(name)
                removed.append(name)
        return removed

    def versions_of_earlier_runs(self) -> list[str]:
        """Versions that this object has not written."""
        return [v for v in self.versions() if v not in self.written_here]

    def versions_before_current(self) -> list[str]:
        current = self.current()
        return [v for v in self.versions() if current is None or v < current]


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written folder with the writer's schema and column order."""
    df = spark.read.schema(like.schema).parquet(path)
    return df.select(*like.columns)
