"""Shelf life, spoilage and risk tier of every container.

Deviations are taken from the mean conditions, so warm and cold spells cancel; the peak deviation
is reported but does not drive risk. Every min, max and arithmetic step propagates NULL, so an
unknown operand gives an unknown result, and an unknown spoilage reads as 0 % and 'Low'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from frostline.functions.nulls import strict_greatest, strict_least
from frostline.operators.joins import bounded_broadcast

# Spoilage thresholds (percent of shelf life used) at which each risk tier starts.
RISK_TIERS = [(90.0, "Critical"), (70.0, "High"), (40.0, "Medium")]
LOWEST_TIER = "Low"

SPOILAGE_COLUMNS = [
    "container_id",
    "commodity_type",
    "first_reading_ts",
    "latest_reading_ts",
    "hours_elapsed",
    "current_temperature_c",
    "current_humidity_pct",
    "current_gps_lat",
    "current_gps_lon",
    "avg_temperature_c",
    "avg_humidity_pct",
    "avg_temp_deviation_c",
    "avg_humidity_deviation_pct",
    "peak_temp_deviation_c",
    "anomaly_reading_count",
    "total_valid_readings",
    "degradation_factor",
    "remaining_shelf_life_hours",
    "spoilage_pct",
    "risk_level",
]


def band_deviation(value, low, high):
    """Distance of a value outside the band [low, high]: 0 inside, NULL if any operand is."""
    zero = F.lit(0.0)
    return strict_greatest(zero, value - high) + strict_greatest(zero, low - value)


def risk_level_col(spoilage_pct) -> F.Column:
    expr = None
    for threshold, name in RISK_TIERS:
        cond = spoilage_pct >= F.lit(threshold)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(LOWEST_TIER)


def with_rules(state: DataFrame, spoilage_reference: DataFrame) -> DataFrame:
    """Attach each container's shelf-life rule by its current commodity; rule-less ones drop."""
    return state.join(bounded_broadcast(spoilage_reference), "commodity_type", "inner")


def with_deviations(joined: DataFrame) -> DataFrame:
    zero = F.lit(0.0)
    return joined.withColumns(
        {
            "avg_temp_deviation_c": band_deviation(
                F.col("avg_temperature_c"), F.col("ideal_temp_min_c"), F.col("ideal_temp_max_c")
            ),
            "avg_humidity_deviation_pct": band_deviation(
                F.col("avg_humidity_pct"),
                F.col("ideal_humidity_min_pct"),
                F.col("ideal_humidity_max_pct"),
            ),
            "peak_temp_deviation_c": strict_greatest(
                zero,
                F.col("max_temperature_c") - F.col("ideal_temp_max_c"),
                F.col("ideal_temp_min_c") - F.col("min_temperature_c"),
            ),
        }
    )


def band_deviations(state: DataFrame, spoilage_reference: DataFrame) -> DataFrame:
    """How far each container's mean and extreme conditions sit outside its ideal band."""
    return with_deviations(with_rules(state, spoilage_reference)).select(
        "container_id",
        "commodity_type",
        "avg_temp_deviation_c",
        "avg_humidity_deviation_pct",
        "peak_temp_deviation_c",
    )


def score_spoilage(with_dev: DataFrame) -> DataFrame:
    """Degradation factor, effective shelf life, spoilage percentage and risk tier."""
    factor = (
        F.lit(1.0)
        + F.col("avg_temp_deviation_c") * F.col("temp_spoilage_rate_per_degree")
        + F.col("avg_humidity_deviation_pct") * F.col("humidity_spoilage_rate_per_pct")
    )
    life = F.try_divide(F.col("base_shelf_life_hours"), factor)
    raw_pct = F.round(F.try_divide(F.lit(100.0) * F.col("hours_elapsed"), life), 2)
    pct = F.coalesce(strict_least(F.lit(100.0), raw_pct), F.lit(0.0))
    return with_dev.withColumns(
        {
            "degradation_factor": factor,
            "remaining_shelf_life_hours": F.round(life, 1),
            "spoilage_pct": pct,
            "risk_level": risk_level_col(pct),
        }
    )


def time_to_spoilage(state: DataFrame, spoilage_reference: DataFrame) -> DataFrame:
    """Effective shelf life, share of it used up, and risk tier of every container with a rule."""
    return score_spoilage(with_deviations(with_rules(state, spoilage_reference))).select(
        *SPOILAGE_COLUMNS
    )


def score_every_container(state: DataFrame, spoilage_reference: DataFrame) -> DataFrame:
    """As :func:`time_to_spoilage`, with containers whose commodity has no rule kept.

    ``has_rule`` tells them apart; their scores are NULL.
    """
    rules = bounded_broadcast(spoilage_reference.withColumn("has_rule", F.lit(True)))
    scored = score_spoilage(with_deviations(state.join(rules, "commodity_type", "left")))
    known = F.coalesce(F.col("has_rule"), F.lit(False))
    own = [F.when(known, F.col(c)).alias(c) if c in ("spoilage_pct", "risk_level") else F.col(c) for c in SPOILAGE_COLUMNS]
    return scored.select(*own, known.alias("has_rule"))


def risk_tier_summary(spoilage: DataFrame) -> DataFrame:
    """Containers per (commodity, risk tier) with mean and maximum spoilage."""
    return spoilage.groupBy("commodity_type", "risk_level").agg(
        F.count(F.lit(1)).alias("containers"),
        F.avg("spoilage_pct").alias("avg_spoilage_pct"),
        F.max("spoilage_pct").alias("max_spoilage_pct"),
    )


def top_at_risk_containers(spoilage: DataFrame, k: int = 100) -> DataFrame:
    """The k containers with the highest spoilage (ties by container id), ranked 1 to k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at most
    k rows per partition, so only the watch list ever reaches a single task.
    """
    order = [F.col("spoilage_pct").desc_nulls_last(), F.col("container_id").asc_nulls_last()]
    top = spoilage.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).alias("rank"),
        "container_id",
        "commodity_type",
        "spoilage_pct",
        "risk_level",
        "remaining_shelf_life_hours",
    )


# Expected-result SQL (DuckDB dialect) stating each result over the stored tables; tests compare the
# DataFrame jobs above with these statements. DuckDB's greatest/least skip NULL operands, so the
# statements guard them explicitly, and round through decimal text to round half away from zero
# on the shortest decimal form.


def _sql_strict(fn: str, *args: str) -> str:
    nulls = " OR ".join(f"({a}) IS NULL" for a in args)
    return f"CASE WHEN {nulls} THEN NULL ELSE {fn}({', '.join(args)}) END"


def _sql_round(x: str, n: int) -> str:
    return f"round(({x})::VARCHAR::DECIMAL(38,12), {n})::DOUBLE"


def _sql_band(v: str, lo: str, hi: str) -> str:
    return f"({_sql_strict('greatest', '0::DOUBLE', f'{v} - {hi}')} + {_sql_strict('greatest', '0::DOUBLE', f'{lo} - {v}')})"


def _spoilage_sql() -> str:
    from frostline.operators.state import CONTAINER_STATE_SQL

    life = "(base_shelf_life_hours / NULLIF(degradation_factor, 0))"
    raw_pct = _sql_round(f"100::DOUBLE * hours_elapsed / NULLIF({life}, 0)", 2)
    return f"""
WITH s AS ({CONTAINER_STATE_SQL}),
j AS (SELECT s.*, r.* EXCLUDE (commodity_type) FROM s JOIN spoilage_reference r USING (commodity_type)),
d AS (
  SELECT *,
    {_sql_band('avg_temperature_c', 'ideal_temp_min_c', 'ideal_temp_max_c')} AS avg_temp_deviation_c,
    {_sql_band('avg_humidity_pct', 'ideal_humidity_min_pct', 'ideal_humidity_max_pct')} AS avg_humidity_deviation_pct,
    {_sql_strict('greatest', '0::DOUBLE', 'max_temperature_c - ideal_temp_max_c', 'ideal_temp_min_c - min_temperature_c')} AS peak_temp_deviation_c
  FROM j),
f AS (
  SELECT *, 1::DOUBLE + avg_temp_deviation_c * temp_spoilage_rate_per_degree
            + avg_humidity_deviation_pct * humidity_spoilage_rate_per_pct AS degradation_factor
  FROM d),
p AS (
  SELECT *, {_sql_round(life, 1)} AS remaining_shelf_life_hours,
         coalesce({_sql_strict('least', '100::DOUBLE', raw_pct)}, 0::DOUBLE) AS spoilage_pct
  FROM f)
SELECT container_id, commodity_type, first_reading_ts, latest_reading_ts, hours_elapsed,
       current_temperature_c, current_humidity_pct, current_gps_lat, current_gps_lon,
       avg_temperature_c, avg_humidity_pct, avg_temp_deviation_c, avg_humidity_deviation_pct,
       peak_temp_deviation_c, anomaly_reading_count, total_valid_readings, degradation_factor,
       remaining_shelf_life_hours, spoilage_pct,
       CASE WHEN spoilage_pct >= 90 THEN 'Critical' WHEN spoilage_pct >= 70 THEN 'High'
            WHEN spoilage_pct >= 40 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM p
"""


TIME_TO_SPOILAGE_SQL = _spoilage_sql()

BAND_DEVIATIONS_SQL = f"""
SELECT container_id, commodity_type, avg_temp_deviation_c, avg_humidity_deviation_pct,
       peak_temp_deviation_c
FROM ({TIME_TO_SPOILAGE_SQL})
"""

RISK_TIER_SUMMARY_SQL = f"""
SELECT commodity_type, risk_level, count(*)::BIGINT AS containers,
       avg(spoilage_pct) AS avg_spoilage_pct, max(spoilage_pct) AS max_spoilage_pct
FROM ({TIME_TO_SPOILAGE_SQL}) GROUP BY 1, 2
"""

TOP_AT_RISK_CONTAINERS_SQL = f"""
SELECT row_number() OVER (ORDER BY spoilage_pct DESC, container_id)::INTEGER AS rank,
       container_id, commodity_type, spoilage_pct, risk_level, remaining_shelf_life_hours
FROM ({TIME_TO_SPOILAGE_SQL})
ORDER BY spoilage_pct DESC, container_id LIMIT 100
"""
