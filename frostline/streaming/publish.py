"""Publishing readings to the telemetry topic as they are stored.

A broker numbers the records it receives. Where the topic is a folder of record files, the stream numbers them
itself: the next offset of every topic partition is part of its state, which commits together with
the files, so offsets have no gap and no repeat, also over restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from frostline.sources.messages import topic_records

DEFAULT_PARTITIONS = 8


def _number(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Give the records of one topic partition the next offsets, a run of records at a time."""
    following = state.get[0] if state.exists else 0
    for frame in frames:
        offsets = np.arange(following, following + len(frame))
        following += len(frame)
        yield pd.DataFrame({"topic_partition": np.int32(key[0]), "topic_offset": offsets, "value": frame["value"].to_numpy()})
    state.update((following,))


def _started(writer, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def start_publishing(
    readings: DataFrame,
    topic_path: str,
    checkpoint: str,
    partitions: int = DEFAULT_PARTITIONS,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish a stream of readings to a folder in the topic record layout, each reading once.

    Records are dealt out evenly over the topic's partitions. Read the folder with Spark, which
    goes by the sink's commit log.
    """
    # With a fixed seed, a task that runs again deals its rows out as before.
    dealt = topic_records(readings).select(F.floor(F.rand(1) * partitions).cast("int").alias("topic_partition"), "value")
    numbered = dealt.groupBy("topic_partition").applyInPandasWithState(
        _number, "topic_partition int, topic_offset long, value binary", "following long", "append", GroupStateTimeout.NoTimeout
    )
    records = numbered.select(
        "topic_partition", "topic_offset", F.current_timestamp().alias("published_at"), F.lit(None).cast("binary").alias("key"), "value"
    )
    return _started(records.writeStream.format("parquet").option("path", topic_path), checkpoint, available_now, interval)


def start_publishing_to_broker(
    readings: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    **options,
) -> StreamingQuery:
    """Publish a stream of readings to a broker's topic; needs the Spark Kafka connector.

    The connector repeats the records of a batch that failed part way.
    """
    writer = topic_records(readings).writeStream.format("kafka").options(
        **{"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **options}
    )
    return _started(writer, checkpoint, available_now, interval)
