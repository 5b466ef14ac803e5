"""A stored table replaced by versions, with a log of the batches merged into it.

Each merge writes a complete new version beside the old one and then appends one row to the
log, so a failure half way leaves the previous version current and the batch unlogged; rerunning
the batch is then safe. A batch already in the log is skipped, which makes merges idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostline.sources.tables import read_if_present

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("applied_at", T.TimestampType()),
    ]
)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log_path = os.path.join(root, "_batches")

    def _log(self) -> DataFrame | None:
        return read_if_present(self.spark, self.log_path, LOG_SCHEMA)

    def _status(self, batch_id: str) -> tuple[bool, int]:
        """(batch already logged, current version) in one pass over the small batch log."""
        log = self._log()
        if log is None:
            return False, 0
        row = log.agg(
            F.max(F.col("batch_id") == batch_id).alias("seen"), F.max("version").alias("v")
        ).first()
        return bool(row.seen), int(row.v or 0)

    def applied(self, batch_id: str) -> bool:
        """Whether ``batch_id`` was already merged."""
        return self._status(batch_id)[0]

    def current_version(self) -> int:
        return self._status("")[1]

    def version_path(self, version: int) -> str:
        return os.path.join(self.root, f"v{version:06d}")

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v == 0 else self.spark.read.parquet(self.version_path(v))

    def commit(self, batch_id: str, new_state: DataFrame) -> bool:
        """Store ``new_state`` as the next version and log ``batch_id``; skip a logged batch."""
        seen, current = self._status(batch_id)
        if seen:
            return False
        v = current + 1
        new_state.write.mode("overwrite").parquet(self.version_path(v))
        entry = self.spark.createDataFrame([(batch_id, v)], "batch_id string, version int")
        entry.withColumn("applied_at", F.current_timestamp()).write.mode("append").parquet(
            self.log_path
        )
        return True
