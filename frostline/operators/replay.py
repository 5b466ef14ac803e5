"""Spoilage replayed day by day: each container's score as known at the end of every UTC day.

Recomputing the state from all readings for every day would read the data once per day. Instead
readings are reduced once to mergeable per-(container, day) states, each container's days are
laid out from its first day to the last day of the data, and the states are merged cumulatively
by a window over that container's days (a few dozen rows per container, so no skew).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.timecols import utc_date
from frostline.operators import arbitrage, spoilage, state
from frostline.sources.values import evaluate_once


def states_so_far(daily: DataFrame, time: str = "as_of_date", *keep: str) -> DataFrame:
    """Partial states per container and ``time`` -> those of all times up to each one."""
    upto = (
        Window.partitionBy("container_id")
        .orderBy(time)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "container_id",
        time,
        *keep,
        F.min("first_reading_ts").over(upto).alias("first_reading_ts"),
        F.max("latest_reading_ts").over(upto).alias("latest_reading_ts"),
        F.max("current").over(upto).alias("current"),
        F.sum("sum_temperature_c").over(upto).alias("sum_temperature_c"),
        F.max("max_temperature_c").over(upto).alias("max_temperature_c"),
        F.min("min_temperature_c").over(upto).alias("min_temperature_c"),
        F.sum("sum_humidity_pct").over(upto).alias("sum_humidity_pct"),
        F.sum("anomaly_reading_count").over(upto).alias("anomaly_reading_count"),
        F.sum("total_valid_readings").over(upto).alias("total_valid_readings"),
    )


def spoilage_as_of_daily(readings: DataFrame, spoilage_reference: DataFrame) -> DataFrame:
    """time_to_spoilage as of the end of every day, for every container seen by then."""
    valid = state.valid_readings(readings).withColumn("day", utc_date(F.col("timestamp")))
    daily = state.partial_state(valid, "day")
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return spoilage_columns(daily.limit(0).withColumnRenamed("day", "as_of_date"))
    firsts = daily.groupBy("container_id").agg(F.min("day").alias("first_day"))
    grid = firsts.select(
        "container_id",
        F.explode(F.sequence(F.col("first_day"), F.lit(last_day))).alias("as_of_date"),
    )
    lined = grid.join(
        daily.withColumnRenamed("day", "as_of_date"), ["container_id", "as_of_date"], "left"
    )
    cumulative = states_so_far(lined)
    finished = state.finish_state(cumulative, "as_of_date")
    scored = spoilage.score_spoilage(
        spoilage.with_deviations(spoilage.with_rules(finished, spoilage_reference))
    )
    return scored.select(
        "as_of_date", "container_id", "commodity_type", "hours_elapsed", "spoilage_pct", "risk_level"
    )


def spoilage_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("as_of_date").cast("date"),
        "container_id",
        F.col("current.commodity_type").alias("commodity_type"),
        F.lit(None).cast("double").alias("hours_elapsed"),
        F.lit(None).cast("double").alias("spoilage_pct"),
        F.lit(None).cast("string").alias("risk_level"),
    )


def recommendation_history(
    readings: DataFrame, spoilage_reference: DataFrame, metadata: DataFrame, markets: DataFrame
) -> DataFrame:
    """Which market was the best advice for a container, from when to when, and at what profit.

    The best market is found for every day on which the container reported, from what was known at the
    end of it. Consecutive days with the same market are one period, which lasts until the day before the next
    begins; the last one is open. Days without a market of known profit are passed over.
    """
    daily = state.partial_state(state.valid_readings(readings).withColumn("as_of_date", utc_date(F.col("timestamp"))), "as_of_date")
    scored = spoilage.score_spoilage(
        spoilage.with_deviations(spoilage.with_rules(state.finish_state(states_so_far(daily), "as_of_date"), spoilage_reference))
    )
    # Every day meets every market, so the distance and the profit are each worked out once per pair.
    candidates = evaluate_once(arbitrage.candidate_markets(scored, metadata, markets, keep=("as_of_date",)))
    pairs = evaluate_once(arbitrage.market_economics(candidates).select("container_id", "as_of_date", "market_id", "profit"))
    # Highest profit first, then market id. As an aggregation this combines before the shuffle.
    first = F.min(F.struct((-F.col("profit")).alias("loss"), "market_id")).alias("best")
    best = pairs.where(F.col("profit").isNotNull()).groupBy("container_id", "as_of_date").agg(first)
    days = Window.partitionBy("container_id").orderBy("as_of_date")
    advice = best.select("container_id", "as_of_date", "best.market_id", (-F.col("best.loss")).alias("profit"))
    same = F.col("market_id") == F.lag("market_id").over(days)
    numbered = advice.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_period", F.sum("_new").over(days))
    periods = numbered.groupBy("container_id", "_period", "market_id").agg(
        F.min("as_of_date").alias("valid_from"),
        F.min_by("profit", "as_of_date").alias("first_profit"),
        F.max_by("profit", "as_of_date").alias("last_profit"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("container_id").orderBy("valid_from"))
    return periods.select(
        "container_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "market_id", "first_profit", "last_profit"
    )


# Expected-result SQL (DuckDB dialect): every container is copied for each of its days, with the readings up to
# then, and the best market is found for each copy as for a container.

RECOMMENDATION_HISTORY_SQL = f"""
WITH v AS (
  SELECT *, (timestamp AT TIME ZONE 'UTC')::DATE AS day FROM main.raw_readings
  WHERE container_id IS NOT NULL AND timestamp IS NOT NULL AND temperature_c IS NOT NULL AND humidity_pct IS NOT NULL),
days AS (SELECT DISTINCT container_id AS own_id, day AS as_of FROM v),
raw_readings AS (
  SELECT v.* REPLACE (own_id || '/' || as_of AS container_id) FROM v JOIN days ON own_id = container_id AND day <= as_of),
container_metadata AS (
  SELECT c.* REPLACE (own_id || '/' || as_of AS container_id) FROM main.container_metadata c JOIN days ON own_id = container_id),
best AS (
  SELECT regexp_replace(container_id, '/[-0-9]+$', '') AS container_id,
         regexp_extract(container_id, '/([-0-9]+)$', 1)::DATE AS day, market_id, profit
  FROM ({arbitrage.BEST_MARKET_SQL}) WHERE profit IS NOT NULL),
marked AS (
  SELECT *, lag(market_id) OVER (PARTITION BY container_id ORDER BY day) AS before FROM best),
numbered AS (
  SELECT *, sum(CASE WHEN market_id = before THEN 0 ELSE 1 END) OVER (PARTITION BY container_id ORDER BY day) AS period
  FROM marked),
periods AS (
  SELECT container_id, period, market_id, min(day) AS valid_from,
         arg_min(profit, day) AS first_profit, arg_max(profit, day) AS last_profit
  FROM numbered GROUP BY ALL)
SELECT container_id, valid_from,
       (lead(valid_from) OVER (PARTITION BY container_id ORDER BY valid_from) - 1)::DATE AS valid_to,
       market_id, first_profit, last_profit
FROM periods
"""


TIER_ORDER = {"Low": 0, "Medium": 1, "High": 2, "Critical": 3}


def risk_tier_changes(daily: DataFrame) -> DataFrame:
    """Days on which a container's risk tier differed from the day before, for escalation alerts.

    ``daily`` is :func:`spoilage_as_of_daily` output. A container's first scored day is not a
    change; a day without a score (its commodity then had no rule) breaks the comparison. The
    window per container spans its days only, so it is small whatever the fleet size.
    """
    rank = F.create_map(*[x for k, v in TIER_ORDER.items() for x in (F.lit(k), F.lit(v))])
    days = Window.partitionBy("container_id").orderBy("as_of_date")
    prev = daily.select(
        "as_of_date",
        "container_id",
        "commodity_type",
        "spoilage_pct",
        "risk_level",
        F.lag("risk_level").over(days).alias("previous_risk_level"),
        F.lag("as_of_date").over(days).alias("_prev_date"),
    )
    changed = prev.where(
        (F.col("_prev_date") == F.date_sub(F.col("as_of_date"), 1))
        & (F.col("previous_risk_level") != F.col("risk_level"))
    )
    return changed.select(
        "as_of_date",
        "container_id",
        "commodity_type",
        "previous_risk_level",
        "risk_level",
        "spoilage_pct",
        F.when(rank[F.col("risk_level")] > rank[F.col("previous_risk_level")], "up")
        .otherwise("down")
        .alias("direction"),
    )
