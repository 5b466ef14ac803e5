"""Spoilage of every load: a container starts a new one when it is reloaded with another commodity.

A load may span a container's whole history, but is found in pieces. Readings are shuffled once, by container
and time bucket; within a bucket, consecutive readings of one commodity are reduced to a mergeable
state. What is left are a few rows per bucket, which are put in order and merged where a load goes on
from one bucket to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.timecols import MICROS_PER_HOUR
from frostline.operators import spoilage, state
from frostline.operators.joins import bounded_broadcast

LOAD_COLUMNS = [
    "container_id",
    "load_no",
    "commodity_type",
    "load_start_ts",
    "load_end_ts",
    "readings",
    "hours_elapsed",
    "remaining_shelf_life_hours",
    "spoilage_pct",
    "risk_level",
]


def _changes(label: str, window) -> F.Column:
    """1 where `label` differs from the row before, also in the first row."""
    return F.when(F.col(label) == F.lag(label).over(window), 0).otherwise(1)


def load_spoilage(
    readings: DataFrame, spoilage_reference: DataFrame, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Every load with its time span and its spoilage, numbered from 1 per container.

    Only valid readings whose commodity has a rule count, so a typing variant or an unknown name never
    splits a load. A commodity that comes back after another one is a new load.
    """
    known = bounded_broadcast(spoilage_reference.select("commodity_type").distinct())
    rows = state.valid_readings(readings).join(known, "commodity_type", "left_semi").withColumn(
        "_bucket", F.floor(F.unix_micros("timestamp") / F.lit(bucket_micros))
    )
    within = Window.partitionBy("container_id", "_bucket").orderBy("timestamp", "reading_id", "temperature_c", "commodity_type")
    marked = rows.withColumn("_new", _changes("commodity_type", within))
    pieces = state.partial_state(
        marked.withColumn("_piece", F.sum("_new").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))),
        "_bucket", "_piece", "commodity_type",
    )
    along = Window.partitionBy("container_id").orderBy("_bucket", "_piece")
    numbered = pieces.withColumn("_new", _changes("commodity_type", along)).withColumn(
        "load_no", F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    loads = state.finish_state(state.merge_partial_states(numbered, "load_no"), "load_no")
    scored = spoilage.score_spoilage(spoilage.with_deviations(spoilage.with_rules(loads, spoilage_reference)))
    return scored.withColumnsRenamed(
        {"first_reading_ts": "load_start_ts", "latest_reading_ts": "load_end_ts", "total_valid_readings": "readings"}
    ).select(*LOAD_COLUMNS)


# Expected-result SQL (DuckDB dialect): loads are numbered with windows over whole containers, and each is
# then scored as if it were a container of its own.

LOAD_SPOILAGE_SQL = f"""
WITH o AS (
  SELECT r.*, lag(r.commodity_type) OVER w AS before,
         row_number() OVER w AS place
  FROM main.raw_readings r JOIN main.spoilage_reference s ON s.commodity_type = r.commodity_type
  WHERE container_id IS NOT NULL AND timestamp IS NOT NULL AND temperature_c IS NOT NULL AND humidity_pct IS NOT NULL
  WINDOW w AS (PARTITION BY container_id ORDER BY timestamp, reading_id NULLS FIRST, temperature_c, r.commodity_type)),
n AS (
  SELECT *, sum(CASE WHEN commodity_type = before THEN 0 ELSE 1 END)
              OVER (PARTITION BY container_id ORDER BY place)::INTEGER AS load_no
  FROM o),
raw_readings AS (SELECT * REPLACE (container_id || '/' || load_no AS container_id) FROM n)
SELECT regexp_replace(container_id, '/[0-9]+$', '') AS container_id,
       regexp_extract(container_id, '/([0-9]+)$', 1)::INTEGER AS load_no, commodity_type,
       first_reading_ts AS load_start_ts, latest_reading_ts AS load_end_ts, total_valid_readings AS readings,
       hours_elapsed, remaining_shelf_life_hours, spoilage_pct, risk_level
FROM ({spoilage.TIME_TO_SPOILAGE_SQL})
"""
