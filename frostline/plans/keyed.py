"""A stored table of rows by key that is changed in batches and merged when read.

Each batch writes only the rows of the keys it changes, into a folder of its own; a reader takes the newest
row of every key. Once the changes outgrow the table they are merged into a new base, so over time
a changed row is written about twice, whatever the size of the table.

A batch counts from the moment its line is in the log. A run that stops before that leaves a folder
which nobody reads, and the batch can simply run again; a batch already in the log is skipped. One
process may write to a table at a time; any number may read it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.sources.tables import read_if_present

LOG_SCHEMA = "sequence long, batch_id string, folder string, n_rows long, is_base boolean"

#: Changed rows that are always left to be merged by readers.
LEAST_CHANGES = 100_000
#: Change folders that readers merge at most.
MOST_FOLDERS = 50

SEQUENCE, DELETED = "_sequence", "_deleted"


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], most_folders: int = MOST_FOLDERS):
        self.spark, self.root, self.keys, self.most_folders = spark, root, keys, most_folders
        self.log_path = os.path.join(root, "_log")
        # The log is read once; afterwards this object knows what it has added.
        log = read_if_present(spark, self.log_path, LOG_SCHEMA)
        self._entries = [] if log is None else sorted(tuple(r) for r in log.collect())

    def _live(self) -> list[tuple]:
        """Log entries that make up the table: the last base and the changes after it."""
        bases = [i for i, entry in enumerate(self._entries) if entry[4]]
        return self._entries[bases[-1] :] if bases else self._entries

    def applied(self, batch_id: str) -> bool:
        """Whether the batch is part of the table."""
        return any(entry[1] == batch_id for entry in self._entries)

    def _add(self, rows: DataFrame, batch_id: str | None, is_base: bool) -> None:
        sequence = len(self._entries)
        folder = f"{'base' if is_base else 'changes'}-{sequence:09d}-{uuid.uuid4().hex[:8]}"
        path = os.path.join(self.root, folder)
        rows.withColumn(SEQUENCE, F.lit(sequence).cast("long")).write.parquet(path)
        entry = (sequence, batch_id, folder, self.spark.read.parquet(path).count(), is_base)
        self.spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._entries.append(entry)

    def apply(self, batch_id: str, rows: DataFrame, deleted: Column | None = None) -> bool:
        """Put `rows` in place of those with the same keys; False if the batch was applied before.

        `rows` has one row per changed key. Where `deleted` holds, the key leaves the table. NULL is
        a key value like any other.
        """
        if self.applied(batch_id):
            return False
        gone = F.lit(False) if deleted is None else F.coalesce(deleted, F.lit(False))
        self._add(rows.withColumn(DELETED, gone), batch_id, is_base=False)
        live = self._live()
        base_rows = sum(entry[3] for entry in live if entry[4])
        changed = sum(entry[3] for entry in live if not entry[4])
        if len(live) > self.most_folders or changed > max(base_rows, LEAST_CHANGES):
            self._add(self._newest().where(~F.col(DELETED)), None, is_base=True)
        return True

    def _newest(self) -> DataFrame:
        live = self._live()
        rows = self.spark.read.parquet(*[os.path.join(self.root, entry[2]) for entry in live])
        if len(live) == 1:
            return rows.drop(SEQUENCE)
        others = [c for c in rows.columns if c not in (*self.keys, SEQUENCE)]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), SEQUENCE).alias("_row"))
        return newest.select(*self.keys, "_row.*").select(*[c for c in rows.columns if c != SEQUENCE])

    def read(self) -> DataFrame | None:
        """The newest row of every key; None before the first batch."""
        return self._newest().where(~F.col(DELETED)).drop(DELETED) if self._entries else None
