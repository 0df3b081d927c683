"""A stored table that keeps the latest row of each key while writers go on appending to it.

Every append is a small folder of its own. A compaction merges what is there into one
snapshot, so that readers open that snapshot and a short tail of later appends.

Nothing is changed in place. An append or snapshot exists once its empty marker file does, and
a snapshot lists the appends that it holds. Readers take the newest snapshot and every append
that it doesn't list. A compaction that stops halfway leaves no marker and therefore no trace,
and appends made while it runs stay in the tail.

Files go one compaction after the snapshot that replaced them, so that a reader that has just
listed them can finish. Each process removes only what it wrote itself. Appends of earlier
processes stay on disk, but no reader opens them again once a snapshot holds them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_EVERY = 32
#: Files of a snapshot at most; with the tail, readers stay well below a hundred.
SNAPSHOT_FILES = 16


@dataclass(frozen=True)
class Listing:
    """What a table consisted of at one moment."""

    snapshots: list[str]
    appends: list[str]
    merged: set[str]

    @property
    def tail(self) -> list[str]:
        return [name for name in self.appends if name not in self.merged]

    @property
    def parts(self) -> list[str]:
        return self.snapshots[-1:] + self.tail


class LatestRows:
    """The table under ``path``: one current row per ``key``, the one that is largest by ``order``.

    ``order`` should leave no ties between different rows of a key. Tables of ``compact_every``
    appends are compacted on their own; ``None`` leaves that to the caller.
    """

    def __init__(self, path: str, schema: str, key: Sequence[str], order: Sequence[str], compact_every: int | None = COMPACT_EVERY):
        self.path = path.rstrip("/")
        self.schema, self.key, self.order = schema, list(key), list(order)
        self.compact_every = compact_every
        self._own: set[str] = set()
        self._waiting: int | None = None

    def append(self, rows: DataFrame) -> None:
        """Add rows; all of them become visible at once."""
        spark = rows.sparkSession
        if self._waiting is None:
            self._waiting = len(self._names(spark, "write-"))
        self._store(rows, f"write-{uuid.uuid4().hex}")
        self._waiting += 1
        if self.compact_every and self._waiting >= self.compact_every:
            self.compact(spark)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every stored row that no compaction has dropped yet."""
        return self._read(spark, self.listing(spark))

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per key."""
        return self._latest(self.rows(spark))

    def compact(self, spark: SparkSession) -> None:
        """Merge the newest snapshot and the tail into a new snapshot, then remove files that no reader needs."""
        now = self.listing(spark)
        if now.tail:
            generation = int(now.snapshots[-1].split("-")[1]) + 1 if now.snapshots else 0
            name = f"snapshot-{generation:012d}-{uuid.uuid4().hex}"
            self._write_text(spark, f"merged/{name}", "\n".join(now.appends))
            self._store(self._latest(self._read(spark, now)).coalesce(SNAPSHOT_FILES), name)
            for old in sorted(self._own & (now.merged | set(now.snapshots[:-1]))):
                self._remove(spark, old)
        self._waiting = 0

    def listing(self, spark: SparkSession) -> Listing:
        names = self._names(spark, "")
        snapshots = [n for n in names if n.startswith("snapshot-")]
        merged = {r.value for r in spark.read.text(f"{self.path}/merged/{snapshots[-1]}").collect()} if snapshots else set()
        return Listing(snapshots, [n for n in names if n.startswith("write-")], merged)

    def _latest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in self.key]
        best = F.max_by(F.struct(*others), F.struct(*self.order)).alias("_latest")
        return rows.groupBy(*self.key).agg(best).select(*[c if c in self.key else f"_latest.{c}" for c in rows.columns])

    def _read(self, spark: SparkSession, listing: Listing) -> DataFrame:
        if not listing.parts:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{name}" for name in listing.parts])

    def _store(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("errorifexists").parquet(f"{self.path}/data/{name}")
        self._write_text(rows.sparkSession, f"present/{name}", "")
        self._own.add(name)

    def _files(self, spark: SparkSession, name: str):
        """The file system that holds ``name``, and its path there."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, spark: SparkSession, prefix: str) -> list[str]:
        files, path = self._files(spark, "present")
        found = [f.getPath().getName() for f in files.listStatus(path)] if files.exists(path) else []
        return sorted(n for n in found if n.startswith(prefix))

    def _write_text(self, spark: SparkSession, name: str, text: str) -> None:
        files, path = self._files(spark, name)
        out = files.create(path, False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def _remove(self, spark: SparkSession, name: str) -> None:
        """Remove an append or snapshot of this process, its marker first."""
        for part in ("present", "data", "merged"):
            files, path = self._files(spark, f"{part}/{name}")
            files.delete(path, True)
        self._own.discard(name)
