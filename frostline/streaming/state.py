"""Live aggregates from the telemetry stream: summaries, container state, scores and windows.

Streaming aggregations keep their state in the checkpoint's state store and emit changed groups
in update mode. Each micro-batch of changed groups is applied to a keyed table under its epoch id,
so a micro-batch replayed after a restart changes nothing. Only the changed rows are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.operators import spoilage, state
from frostline.plans.keyed import KeyedTable
from frostline.sources import messages
from frostline.streaming.stateful import start_with_state

WINDOW_KEYS = ["container_id", "window_start"]


def _accepted(records: DataFrame) -> DataFrame:
    return messages.accepted_readings(messages.decode_messages(records), with_position=False)


def _start(agg: DataFrame, checkpoint: str, handler, available_now: bool) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        # Epoch numbers start anew with every checkpoint, so its path belongs to a batch's name.
        .foreachBatch(lambda batch, epoch: handler(batch, f"{checkpoint}#{epoch}"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state(agg.sparkSession, writer)


def _upserter(spark: SparkSession, store_root: str, keys: list[str]):
    table = KeyedTable(spark, store_root, keys)
    return lambda batch, batch_id: table.apply(batch_id, batch)


def start_commodity_summary(
    spark: SparkSession, records: DataFrame, store_root: str, checkpoint: str, available_now=True
) -> StreamingQuery:
    """Per-commodity sums and counts, kept current as records arrive."""
    agg = _accepted(records).groupBy("commodity_type").agg(
        F.sum("temperature_c").alias("sum_temperature"),
        F.count("temperature_c").alias("n_temperature"),
        F.sum("humidity_pct").alias("sum_humidity"),
        F.count("humidity_pct").alias("n_humidity"),
        F.count(F.lit(1)).alias("total_readings"),
        F.count_if(F.col("anomaly")).alias("anomalies"),
    )
    return _start(agg, checkpoint, _upserter(spark, store_root, ["commodity_type"]), available_now)


def read_commodity_summary(spark: SparkSession, store_root: str) -> DataFrame:
    t = KeyedTable(spark, store_root, ["commodity_type"]).read()
    return t.select(
        "commodity_type",
        (F.col("sum_temperature") / F.col("n_temperature")).alias("avg_temperature"),
        (F.col("sum_humidity") / F.col("n_humidity")).alias("avg_humidity"),
        F.col("total_readings").cast("long").alias("total_readings"),
        F.col("anomalies").cast("long").alias("anomalies"),
    )


def _state_agg(records: DataFrame) -> DataFrame:
    return state.partial_state(state.valid_readings(_accepted(records)))


def start_container_state(
    spark: SparkSession, records: DataFrame, store_root: str, checkpoint: str, available_now=True
) -> StreamingQuery:
    """Every container's mergeable state; a late reading never displaces a newer current one."""
    return _start(
        _state_agg(records), checkpoint, _upserter(spark, store_root, ["container_id"]), available_now
    )


def read_container_state(spark: SparkSession, store_root: str) -> DataFrame:
    return state.finish_state(KeyedTable(spark, store_root, ["container_id"]).read())


SCORE_COLUMNS = [
    "container_id",
    "commodity_type",
    "hours_elapsed",
    "remaining_shelf_life_hours",
    "spoilage_pct",
    "risk_level",
]


def start_spoilage_scores(
    spark: SparkSession,
    records: DataFrame,
    spoilage_reference: DataFrame,
    store_root: str,
    checkpoint: str,
    available_now=True,
) -> StreamingQuery:
    """Spoilage and risk per container, rescored for the containers each micro-batch touches.

    Containers whose current commodity has no rule are removed from the score table.
    """
    table = KeyedTable(spark, store_root, ["container_id"])

    def score(batch: DataFrame, batch_id: str) -> None:
        scored = spoilage.score_every_container(state.finish_state(batch), spoilage_reference)
        table.apply(batch_id, scored.select(*SCORE_COLUMNS, "has_rule"), deleted=~F.col("has_rule"))

    return _start(_state_agg(records), checkpoint, score, available_now)


def read_spoilage_scores(spark: SparkSession, store_root: str) -> DataFrame:
    return KeyedTable(spark, store_root, ["container_id"]).read().select(*SCORE_COLUMNS)


def _hourly(readings: DataFrame, threshold: float) -> DataFrame:
    return (
        readings.where(F.col("container_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("container_id", F.window("timestamp", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("temperature_c") > F.lit(threshold)).alias("alerts"),
            F.max("temperature_c").alias("max_temperature"),
        )
        .select(
            "container_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "readings",
            "alerts",
            "max_temperature",
        )
    )


def start_windowed_alert_counts(
    spark: SparkSession,
    records: DataFrame,
    store_root: str,
    checkpoint: str,
    threshold: float = 6.0,
    available_now=True,
) -> StreamingQuery:
    """Hourly event-time windows per container, updated whenever a late record arrives.

    No watermark: every window stays open, so state grows with container-hours seen. Use
    :func:`start_watermarked_window_counts` to bound it.
    """
    agg = _hourly(_accepted(records), threshold)
    return _start(agg, checkpoint, _upserter(spark, store_root, WINDOW_KEYS), available_now)


def read_windowed_counts(spark: SparkSession, store_root: str) -> DataFrame:
    return KeyedTable(spark, store_root, WINDOW_KEYS).read().select(
        "container_id", "window_start", "window_end",
        F.col("readings").cast("long").alias("readings"),
        F.col("alerts").cast("long").alias("alerts"),
        "max_temperature",
    )


def start_watermarked_window_counts(
    records: DataFrame,
    path: str,
    checkpoint: str,
    threshold: float = 6.0,
    watermark: str = "1 hour",
    available_now=True,
    zone: str = "UTC",
) -> StreamingQuery:
    """Hourly windows finalised once the event-time watermark passes them, then appended.

    Records older than the watermark (max event time seen minus ``watermark``) are dropped, so
    state holds only the windows still open. ``zone`` is that of devices whose clock text names
    none. A reading stamped later than it was published counts at its publication, so a device
    whose clock runs ahead cannot move the watermark past the others.
    """
    decoded = messages.decode_messages(records, zone=zone).where(F.col("status") == messages.STATUS_ACCEPTED)
    happened = F.when(F.col("timestamp").isNotNull(), F.least("timestamp", "published_at"))
    readings = decoded.withColumn("timestamp", happened).withWatermark("timestamp", watermark)
    agg = _hourly(readings, threshold)
    writer = (
        agg.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with_state(agg.sparkSession, writer)
