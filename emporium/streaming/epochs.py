"""Exactly-once outputs for ``foreachBatch`` streams.

Each micro-batch writes its outputs under ``root/epoch=<n>/attempt=<uuid>/``
and then drops a ``_COMMITTED`` marker there.  A batch whose epoch already
has a committed attempt is skipped, so a restart that replays the epoch adds
nothing twice; an attempt cut short leaves no marker and is never read.
Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emporium.session import _fs, list_names, path_exists

MARKER = "_COMMITTED"


class EpochLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _epoch_dir(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch:012d}"

    def committed_attempt(self, epoch: int) -> str | None:
        d = self._epoch_dir(epoch)
        for attempt in list_names(self.spark, d):
            if path_exists(self.spark, f"{d}/{attempt}/{MARKER}"):
                return f"{d}/{attempt}"
        return None

    def committed(self) -> list[str]:
        """Committed attempt folders in epoch order."""
        out = []
        for e in list_names(self.spark, self.root):
            if e.startswith("epoch="):
                a = self.committed_attempt(int(e.split("=", 1)[1]))
                if a:
                    out.append(a)
        return out

    def write(self, epoch: int, frames: dict[str, DataFrame]) -> None:
        if self.committed_attempt(epoch) is not None:
            return
        attempt = f"{self._epoch_dir(epoch)}/attempt={uuid.uuid4().hex}"
        for name, df in frames.items():
            df.write.parquet(f"{attempt}/{name}")
        fs, p = _fs(self.spark, f"{attempt}/{MARKER}")
        fs.create(p, False).close()

    def read(self, name: str, schema: str) -> DataFrame:
        paths = [f"{a}/{name}" for a in self.committed()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
