"""The live operations board: topic to raw table, reject table and board, kept current together.

The first query decodes every record once and stores it, accepted or rejected, through one file sink; the
two tables are partitions of what it stores. The second query streams the accepted readings from there,
keeps each container's state, and puts the containers that changed on the board. Both resume from
their checkpoints. The sink's commit log names the files that count, also to the second query, so a stop
in the middle of a batch neither loses nor repeats a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.operators import state
from frostline.operators.board import BOARD_SCHEMA, operations_board
from frostline.plans.keyed import KeyedTable
from frostline.schemas import READING, READING_COLUMNS
from frostline.session import cut_lineage
from frostline.sources import messages
from frostline.streaming.stateful import start_with_state

#: The trial devices' clocks, whose texts name no zone, run at this offset.
DEVICE_ZONE = "+08:00"

ACCEPTED, REJECTED = "accepted", "rejected"

_STORED = (
    "topic_partition int, topic_offset long, published_at timestamp, value binary, status string, field string, "
    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READING.fields)
    + ", outcome string"
)


def _records_path(root: str) -> str:
    return os.path.join(root, "records")


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval) if interval else writer


def start_landing(
    records: DataFrame, root: str, zone: str = DEVICE_ZONE, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Decode topic records and store them below ``root``, accepted and rejected ones apart."""
    outcome = F.when(F.col("status") == messages.STATUS_ACCEPTED, ACCEPTED).otherwise(REJECTED)
    decoded = messages.decode_messages(records, zone=zone).withColumn("outcome", outcome)
    # The reading is all there is to know of an accepted record.
    kept = decoded.withColumn("value", F.when(F.col("outcome") == REJECTED, F.col("value")))
    writer = (
        kept.writeStream.format("parquet").partitionBy("outcome").outputMode("append")
        .option("path", _records_path(root))
        .option("checkpointLocation", os.path.join(root, "checkpoints", "records"))
    )
    return _trigger(writer, available_now, interval).start()


def start_board(
    spark: SparkSession,
    root: str,
    spoilage_reference: DataFrame,
    metadata: DataFrame,
    markets: DataFrame,
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the board below ``root`` current from the readings stored there.

    Rules, registry and markets are looked up when a container changes.
    """
    source = spark.readStream.schema(_STORED)
    if max_files_per_trigger:
        source = source.option("maxFilesPerTrigger", str(max_files_per_trigger))
    readings = source.parquet(_records_path(root)).where(F.col("outcome") == ACCEPTED)
    checkpoint = os.path.join(root, "checkpoints", "board")
    table = KeyedTable(spark, os.path.join(root, "board"), ["container_id"])

    def update(changed: DataFrame, epoch: int) -> None:
        # The board reads them twice, and they come out of the stream's own state.
        states = cut_lineage(state.finish_state(changed))
        table.apply(f"{checkpoint}#{epoch}", operations_board(states, spoilage_reference, metadata, markets))

    writer = (
        state.partial_state(state.valid_readings(readings)).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(update)
    )
    return start_with_state(spark, _trigger(writer, available_now, interval))


def run_board(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    spoilage_reference: DataFrame,
    metadata: DataFrame,
    markets: DataFrame,
    zone: str = DEVICE_ZONE,
    until_caught_up: bool = False,
    interval: str = "10 seconds",
) -> None:
    """Consume the topic until stopped, or until everything published so far is on the board.

    Returns when caught up; otherwise runs until a query fails, which is raised, or is stopped.
    """
    dimensions = (spoilage_reference, metadata, markets)
    if until_caught_up:
        start_landing(records, root, zone, available_now=True).awaitTermination()
        start_board(spark, root, *dimensions, available_now=True).awaitTermination()
        return
    queries = [start_landing(records, root, zone, interval=interval), start_board(spark, root, *dimensions, interval=interval)]
    try:
        while all(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(timeout=5)
    finally:
        for query in queries:
            query.stop()


def read_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """The raw table: accepted readings with their topic position."""
    stored = spark.read.schema(_STORED).parquet(_records_path(root))
    return stored.where(F.col("outcome") == ACCEPTED).select("topic_partition", "topic_offset", *READING_COLUMNS)


def read_rejected_messages(spark: SparkSession, root: str) -> DataFrame:
    """The reject table: records that are no readings, with the reason."""
    stored = spark.read.schema(_STORED).parquet(_records_path(root))
    return stored.where(F.col("outcome") == REJECTED).select(
        "topic_partition", "topic_offset", "published_at", "status", "field", "value"
    )


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The board as of the last finished update."""
    board = KeyedTable(spark, os.path.join(root, "board"), ["container_id"]).read()
    return spark.createDataFrame([], BOARD_SCHEMA) if board is None else board
