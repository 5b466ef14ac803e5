"""Incremental refreshes: merge batches of new readings into stored marts and state.

Both stores keep mergeable aggregates (sums, counts, extremes and the latest reading as an
ordered struct), so merging a batch is one aggregation over the stored rows and the batch's
partial rows, and the result after any sequence of batches equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import state
from frostline.plans.versioned import VersionedTable

HISTORY_KEYS = ["container_id", "commodity_type"]


def _history_partial(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*HISTORY_KEYS).agg(
        F.sum("temperature_c").alias("sum_temperature"),
        F.count("temperature_c").alias("n_temperature"),
        F.max("temperature_c").alias("max_temperature"),
        F.min("temperature_c").alias("min_temperature"),
        F.count(F.lit(1)).alias("total_readings"),
    )


def _history_merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*HISTORY_KEYS).agg(
        F.sum("sum_temperature").alias("sum_temperature"),
        F.sum("n_temperature").alias("n_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.min("min_temperature").alias("min_temperature"),
        F.sum("total_readings").alias("total_readings"),
    )


def merge_history_batch(
    spark: SparkSession, store_root: str, batch_id: str, batch: DataFrame
) -> bool:
    """Merge one batch of readings into the stored container-history aggregates."""
    table = VersionedTable(spark, store_root)
    if table.applied(batch_id):
        return False
    part = _history_partial(batch)
    old = table.read()
    merged = part if old is None else _history_merge(old.unionByName(part))
    return table.commit(batch_id, merged)


def read_history_mart(spark: SparkSession, store_root: str) -> DataFrame:
    """The container-history mart from the stored aggregates."""
    agg = VersionedTable(spark, store_root).read()
    return agg.select(
        *HISTORY_KEYS,
        (F.col("sum_temperature") / F.col("n_temperature")).alias("avg_temperature"),
        "max_temperature",
        "min_temperature",
        F.col("total_readings").cast("long").alias("total_readings"),
    )


def merge_state_batch(
    spark: SparkSession, store_root: str, batch_id: str, batch: DataFrame
) -> bool:
    """Merge one batch of readings into the stored container state (upsert by container)."""
    table = VersionedTable(spark, store_root)
    if table.applied(batch_id):
        return False
    part = state.partial_state(state.valid_readings(batch))
    old = table.read()
    merged = part if old is None else state.merge_partial_states(old.unionByName(part))
    return table.commit(batch_id, merged)


def read_state_table(spark: SparkSession, store_root: str) -> DataFrame:
    """The published container state from the stored partial state."""
    return state.finish_state(VersionedTable(spark, store_root).read())


def weekly_batches(readings: DataFrame) -> list[tuple[str, DataFrame]]:
    """Split readings into landing batches by UTC week of the reading time (NULL time apart).

    The week list is read from the data (a handful of values); each batch is a filter that the
    Parquet scan can push down.
    """
    week = F.floor(F.unix_micros("timestamp") / F.lit(7 * 86_400_000_000))
    weeks = sorted(
        r[0] for r in readings.select(week.alias("w")).where(F.col("w").isNotNull()).distinct().collect()
    )
    out = [(f"week-{w}", readings.where(week == w)) for w in weeks]
    out.append(("week-none", readings.where(F.col("timestamp").isNull())))
    return out
