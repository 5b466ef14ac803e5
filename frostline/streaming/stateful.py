"""Starting streams that keep state."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

#: Partitions of a stream's state: this many, or two for each core if that is more.
LEAST_PARTITIONS = 32
_SETTING = "spark.sql.shuffle.partitions"


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state is in no more partitions than the machines can use.

    Every micro-batch opens and commits the state of every partition, however few rows it gets, so
    each one more than that only costs time. A session that sets fewer shuffle partitions keeps
    its number, and a stream that goes on from a checkpoint that of its first start.
    """
    usual = spark.conf.get(_SETTING)
    spark.conf.set(_SETTING, str(min(int(usual), max(LEAST_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))))
    try:
        # The stream takes a copy of the settings here.
        return writer.start()
    finally:
        spark.conf.set(_SETTING, usual)
