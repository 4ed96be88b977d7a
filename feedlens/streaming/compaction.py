"""Live counts that stay small however long their stream runs.

Each micro-batch adds a folder with the counts that it changed. Compaction writes the
latest count of every group part into one snapshot, which stands for all folders up to
its batch. A folder counts once Spark has marked it complete, so readers see the same
counts before, during and after a compaction, also if it stops halfway.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.streaming.stateful import latest_counts


class LiveCounts:
    """The results of :func:`~feedlens.streaming.stateful.count_updates` per ``group`` (columns and types), stored under ``root``.

    One stream writes to it at a time; any session may read. After every
    ``compact_after`` micro-batches the counts are compacted. Replaced folders stay for
    readers that have already listed them and go with the next compaction. Only
    folders written through this object are removed; those of an earlier run are
    left to the storage's retention policy.
    """

    def __init__(self, spark: SparkSession, root: str, group: str, compact_after: int = 20):
        self.spark, self.root, self.compact_after = spark, root, compact_after
        self.group = T.StructType.fromDDL(group).names
        self.schema = f"{group}, part int, count long"
        self._own: set[str] = set()
        self._replaced: list[str] = []

    def _files(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def folders(self) -> list[str]:
        """What readers need: the latest complete snapshot and the complete updates after it."""
        path, files = self._files()
        marks = files.globStatus(self.spark._jvm.org.apache.hadoop.fs.Path(path, "*/_SUCCESS")) or []
        names = sorted(mark.getPath().getParent().getName() for mark in marks)
        snapshots = [name for name in names if name.endswith("snapshot")]
        start = snapshots[-1:]
        return start + [name for name in names if name.endswith("update") and name[:20] > "".join(start)[:20]]

    def _write(self, rows: DataFrame, batch: int, kind: str) -> None:
        name = f"{batch:020d}-{uuid.uuid4().hex}-{kind}"
        self._own.add(name)
        rows.write.parquet(f"{self.root}/{name}")

    def _updates(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{name}" for name in folders])

    def compact(self) -> None:
        """Fold all complete folders into one, then remove what the compaction before has replaced."""
        folders = self.folders()
        if len(folders) > 1:
            latest = self._updates(folders).groupBy(*self.group, "part").agg(F.max("count").alias("count"))
            self._write(latest, int(folders[-1][:20]), "snapshot")
        path, files = self._files()
        for name in self._replaced:
            files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(path, name), True)
        self._own -= set(self._replaced)
        self._replaced = [name for name in folders if name in self._own] if len(folders) > 1 else []

    def start(self, updates: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Keep the counts up to date from a stream of ``updates``; by default it takes what is available and stops.

        A micro-batch that is repeated after a failure writes its counts again, which
        changes nothing, since the largest count of a part is its latest.
        """

        def store(changed: DataFrame, batch: int) -> None:
            self._write(changed, batch, "update")
            if len(self.folders()) > self.compact_after:
                self.compact()

        writer = updates.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        return writer.foreachBatch(store).trigger(**(trigger or {"availableNow": True})).start()

    def read(self, name: str) -> DataFrame:
        """The count of each group as of now, as column ``name``."""
        return latest_counts(self._updates(self.folders()), self.group, name)
