"""Notifications of temperature excursions, sent once each as readings arrive.

Every container has a small state: the time of its latest reading and, while an excursion lasts, when it
began and how far it went. A micro-batch is grouped by container, its readings are put in publication order,
and those that change the state from inside to outside the ideal band, or back, are sent. State and sink
commit together, so a restart repeats nothing, and cutting the topic into other batches changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from frostline.operators.joins import bounded_broadcast
from frostline.operators.state import valid_readings
from frostline.sources import messages
from frostline.streaming.stateful import start_with_state

#: Times are microseconds since 1970. opened_us is NULL while the container is inside the band.
STATE = "latest_us long, opened_us long, peak double"
CHANGES = "topic_partition int, topic_offset long, container_id string, event string, event_us long, opened_us long, commodity_type string, temperature_c double, peak_deviation_c double"


def band_changes(readings: pd.DataFrame, latest: int | None, opened: int | None, peak: float | None):
    """Readings that open or close an excursion, and the state after all of them.

    `readings` holds one container's readings in publication order: event_us, outside (of the band) and
    deviation. One that is not later than all before it is ignored. Returns the changes with
    `event`, `opened_us` and `peak_deviation_c`, and the new (latest, opened, peak).
    """
    times = readings["event_us"].to_numpy()
    before = np.maximum.accumulate(np.concatenate(([np.iinfo(np.int64).min if latest is None else latest], times)))
    rows = readings[times > before[:-1]]
    if rows.empty:
        return rows.assign(event=[], opened_us=[], peak_deviation_c=[]), (latest, opened, peak)
    outside = rows["outside"].to_numpy()
    changed = outside != np.concatenate(([opened is not None], outside[:-1]))
    # Episodes by number; 0 is the one that was open before this batch.
    episode = np.cumsum(changed & outside)
    starts = np.concatenate(([-1 if opened is None else opened], rows["event_us"].to_numpy()[changed & outside]))
    peaks = np.concatenate(([-np.inf if peak is None else peak], np.full(episode[-1], -np.inf)))
    deviation = np.where(outside, rows["deviation"].to_numpy(), -np.inf)
    np.maximum.at(peaks, episode, deviation)
    # An opening row knows only its own deviation, a closing row the whole episode's.
    out = rows[changed].assign(
        event=np.where(outside, "opened", "closed")[changed],
        opened_us=starts[episode][changed],
        peak_deviation_c=np.where(outside, deviation, peaks[episode])[changed],
    )
    is_open = bool(outside[-1])
    after = (int(before[-1]), int(starts[-1]) if is_open else None, float(peaks[-1]) if is_open else None)
    return out, after


def _advance(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(frames)).sort_values(["published_us", "topic_partition", "topic_offset"])
    changes, after = band_changes(rows, *(state.get if state.exists else (None, None, None)))
    state.update(after)
    if len(changes):
        yield changes[[column.split()[0] for column in CHANGES.split(", ")]]


def excursion_alerts(records: DataFrame, spoilage_reference: DataFrame, zone: str = "+08:00") -> DataFrame:
    """Stream of topic records -> one row when an excursion opens and one when it closes.

    Looks at accepted, valid readings whose commodity has a rule. A reading happens at its own time, or at
    its publication if that was earlier; late, tied and resent ones are ignored. `peak_deviation_c`
    is the largest distance outside the band since `opened_ts`. The source must deliver a container's records
    in publication order from one micro-batch to the next, as a topic partition does. A container's
    readings of one micro-batch must fit in a task, so bound the batches of a long backlog.
    """
    rules = bounded_broadcast(spoilage_reference.select("commodity_type", "ideal_temp_min_c", "ideal_temp_max_c"))
    decoded = messages.decode_messages(records, zone=zone).where(F.col("status") == messages.STATUS_ACCEPTED)
    t, low, high = F.col("temperature_c"), F.col("ideal_temp_min_c"), F.col("ideal_temp_max_c")
    rows = valid_readings(decoded).join(rules, "commodity_type").select(
        "topic_partition", "topic_offset", "container_id", "commodity_type", "temperature_c",
        F.unix_micros("published_at").alias("published_us"),
        F.unix_micros(F.least("timestamp", "published_at")).alias("event_us"),
        F.coalesce((t > high) | (t < low), F.lit(False)).alias("outside"),
        F.greatest(t - high, low - t).alias("deviation"),
    )
    changes = rows.groupBy("container_id").applyInPandasWithState(_advance, CHANGES, STATE, "append", GroupStateTimeout.NoTimeout)
    return changes.select(
        "topic_partition", "topic_offset", "container_id", "event", F.timestamp_micros("event_us").alias("event_ts"),
        F.timestamp_micros("opened_us").alias("opened_ts"), "commodity_type", "temperature_c", "peak_deviation_c",
    )


def start_excursion_alerts(
    records: DataFrame,
    spoilage_reference: DataFrame,
    path: str,
    checkpoint: str,
    zone: str = "+08:00",
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Append excursion notifications to the table at `path` as records arrive."""
    writer = (
        excursion_alerts(records, spoilage_reference, zone).writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return start_with_state(records.sparkSession, writer)
