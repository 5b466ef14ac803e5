"""Spoilage arbitrage: the most profitable market to send each container to.

Plan shape. The container-level inputs (spoilage scores and the registry) both grow with the
fleet and are joined with a shuffle on ``container_id``. Markets are a fixed-size dimension and
are broadcast after a size check, so the fan-out to every (container, market) pair happens inside
the tasks that already hold each container: the ranking window and the baseline join, both keyed
on ``container_id``, reuse that partitioning instead of shuffling the fan-out again.
No market is pre-filtered by distance, since a far market can still win on price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.geo import haversine_km
from frostline.functions.nulls import strict_greatest, strict_least
from frostline.operators.joins import bounded_broadcast

CANDIDATE_COLUMNS = [
    "container_id",
    "commodity_type",
    "risk_level",
    "spoilage_pct",
    "remaining_shelf_life_hours",
    "quantity_units",
    "origin_market_id",
    "market_id",
    "market_name",
    "price_per_unit",
    "avg_transport_speed_kmh",
    "transport_cost_per_unit_per_km",
    "distance_km",
]

ECONOMICS_COLUMNS = [
    "container_id",
    "market_id",
    "market_name",
    "origin_market_id",
    "distance_km",
    "transit_hours",
    "projected_spoilage_pct_at_arrival",
    "effective_yield",
    "transport_cost",
    "revenue",
    "profit",
]

BEST_COLUMNS = [
    "container_id",
    "market_id",
    "market_name",
    "distance_km",
    "transit_hours",
    "projected_spoilage_pct_at_arrival",
    "effective_yield",
    "transport_cost",
    "revenue",
    "profit",
]

ARBITRAGE_COLUMNS = [
    "container_id",
    "risk_level",
    "spoilage_pct",
    "recommended_market",
    "estimated_profit",
    "commodity_type",
    "recommended_market_id",
    "distance_to_market_km",
    "transit_hours",
    "projected_spoilage_pct_at_arrival",
    "effective_yield",
    "projected_revenue",
    "projected_transport_cost",
    "recommended_market_profit",
    "origin_sell_now_profit",
]


def _markets_for_join(markets: DataFrame) -> DataFrame:
    return bounded_broadcast(
        markets.select(
            "market_id",
            "market_name",
            "commodity_type",
            "price_per_unit",
            "avg_transport_speed_kmh",
            "transport_cost_per_unit_per_km",
            F.col("gps_lat").alias("market_lat"),
            F.col("gps_lon").alias("market_lon"),
        )
    )


def candidate_markets(
    spoilage: DataFrame, metadata: DataFrame, markets: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every assessed, registered container paired with every market trading its commodity.

    Columns of ``spoilage`` named in ``keep`` are carried along.
    """
    containers = spoilage.select(
        *keep,
        "container_id",
        "commodity_type",
        "risk_level",
        "spoilage_pct",
        "remaining_shelf_life_hours",
        "current_gps_lat",
        "current_gps_lon",
    ).join(
        metadata.select("container_id", "quantity_units", "origin_market_id"),
        "container_id",
        "inner",
    )
    paired = containers.join(_markets_for_join(markets), "commodity_type", "inner")
    return paired.withColumn(
        "distance_km",
        haversine_km(
            F.col("current_gps_lat"),
            F.col("current_gps_lon"),
            F.col("market_lat"),
            F.col("market_lon"),
        ),
    ).select(*keep, *CANDIDATE_COLUMNS)


def market_economics(candidates: DataFrame) -> DataFrame:
    """Transit time, spoilage on arrival, yield, revenue, transport cost and profit per pair.

    Uses the published (rounded) spoilage and shelf life; nothing here is rounded. The steps
    are composed as expressions and added in one projection.
    """
    transit = F.try_divide(F.col("distance_km"), F.col("avg_transport_speed_kmh"))
    projected = strict_least(
        F.lit(100.0),
        F.col("spoilage_pct")
        + F.try_divide(F.lit(100.0) * transit, F.col("remaining_shelf_life_hours")),
    )
    yield_ = strict_greatest(F.lit(0.0), F.lit(1.0) - projected / F.lit(100.0))
    cost = F.col("distance_km") * F.col("transport_cost_per_unit_per_km") * F.col("quantity_units")
    revenue = F.col("price_per_unit") * yield_ * F.col("quantity_units")
    return candidates.withColumns(
        {
            "transit_hours": transit,
            "projected_spoilage_pct_at_arrival": projected,
            "effective_yield": yield_,
            "transport_cost": cost,
            "revenue": revenue,
            "profit": revenue - cost,
        }
    )


def _rank_window():
    return Window.partitionBy("container_id").orderBy(
        F.col("profit").desc_nulls_last(), F.col("market_id").asc_nulls_last()
    )


def ranked_markets(economics: DataFrame) -> DataFrame:
    """Each container's markets numbered from 1 by profit (NULL last), then market id."""
    return economics.select(
        "container_id",
        "market_id",
        "profit",
        F.row_number().over(_rank_window()).alias("profit_rank"),
    )


def top_ranked(economics: DataFrame) -> DataFrame:
    """Economics rows ranked first for their container, all columns kept.

    Filtering ``row_number() == 1`` lets Spark insert a per-partition group limit before the
    window, so each container keeps one candidate as early as possible.
    """
    return (
        economics.withColumn("profit_rank", F.row_number().over(_rank_window()))
        .where(F.col("profit_rank") == 1)
        .drop("profit_rank")
    )


def best_market(economics: DataFrame) -> DataFrame:
    """The most profitable market of every container."""
    return top_ranked(economics).select(*BEST_COLUMNS)


def origin_baseline(economics: DataFrame) -> DataFrame:
    """Profit of sending each container back to its own origin market, trip charged."""
    return economics.where(F.col("market_id") == F.col("origin_market_id")).select(
        "container_id",
        "origin_market_id",
        F.col("profit").alias("origin_sell_now_profit"),
    )


def recommend(best: DataFrame, baseline: DataFrame) -> DataFrame:
    """Best market per container with its gain over the origin baseline, rounded for output.

    ``best`` is :func:`top_ranked` output, which still carries the container's spoilage columns.
    """
    joined = best.join(
        baseline.select("container_id", "origin_sell_now_profit"), "container_id", "left"
    )
    return round_recommendations(joined)


def round_recommendations(joined: DataFrame) -> DataFrame:
    """Published recommendation columns: gain over the baseline (0 if none) and rounded audit values."""
    base = F.coalesce(F.col("origin_sell_now_profit"), F.lit(0.0))
    return joined.select(
        "container_id",
        "risk_level",
        "spoilage_pct",
        F.col("market_name").alias("recommended_market"),
        F.round(F.col("profit") - base, 2).alias("estimated_profit"),
        "commodity_type",
        F.col("market_id").alias("recommended_market_id"),
        F.round("distance_km", 1).alias("distance_to_market_km"),
        F.round("transit_hours", 1).alias("transit_hours"),
        F.round("projected_spoilage_pct_at_arrival", 2).alias("projected_spoilage_pct_at_arrival"),
        F.round("effective_yield", 3).alias("effective_yield"),
        F.round("revenue", 2).alias("projected_revenue"),
        F.round("transport_cost", 2).alias("projected_transport_cost"),
        F.round("profit", 2).alias("recommended_market_profit"),
        F.round(base, 2).alias("origin_sell_now_profit"),
    )


def order_recommendations(recs: DataFrame) -> DataFrame:
    return recs.orderBy(
        F.col("estimated_profit").desc_nulls_last(), F.col("container_id").asc_nulls_last()
    )


def best_with_baselines(economics: DataFrame) -> DataFrame:
    """Top-ranked market per container with each origin-market profit beside it, in one pass.

    Both the ranking and the origin profits are window expressions over the container's
    candidates, which already sit together in one partition, so the candidates are neither
    recomputed for a second branch nor joined back. Each origin row of the container becomes
    one output row (several with repeated registry or market rows); none leaves one row with
    no baseline.
    """
    everything = Window.partitionBy("container_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    origin = F.when(
        F.col("market_id") == F.col("origin_market_id"), F.struct(F.col("profit").alias("p"))
    )
    ranked = economics.withColumns(
        {
            "profit_rank": F.row_number().over(_rank_window()),
            "_origins": F.collect_list(origin).over(everything),
        }
    )
    best = ranked.where(F.col("profit_rank") == 1)
    return best.select(
        *economics.columns,
        F.explode_outer("_origins").alias("_origin"),
    ).select(*economics.columns, F.col("_origin.p").alias("origin_sell_now_profit"))


def recommendations(spoilage: DataFrame, metadata: DataFrame, markets: DataFrame) -> DataFrame:
    """Recommended market per container and the gain over its origin, in no order."""
    economics = market_economics(candidate_markets(spoilage, metadata, markets))
    return round_recommendations(best_with_baselines(economics))


def spoilage_arbitrage(spoilage: DataFrame, metadata: DataFrame, markets: DataFrame) -> DataFrame:
    """The recommendations, best gains first."""
    return order_recommendations(recommendations(spoilage, metadata, markets))


def nearest_market(spoilage: DataFrame, markets: DataFrame) -> DataFrame:
    """Closest market trading each container's commodity (NULL distances last, then market id).

    The choice is a ``min`` over a struct led by the sort key, so it is one aggregation on the
    container key with partial combining; no window or second shuffle is needed.
    """
    pairs = spoilage.select(
        "container_id", "commodity_type", "current_gps_lat", "current_gps_lon"
    ).join(_markets_for_join(markets), "commodity_type", "inner")
    dist = haversine_km(
        F.col("current_gps_lat"), F.col("current_gps_lon"), F.col("market_lat"), F.col("market_lon")
    )
    pairs = pairs.withColumn("distance_km", dist)
    best = pairs.groupBy("container_id", "commodity_type").agg(
        F.min(
            F.struct(
                F.col("distance_km").isNull().alias("unknown"),
                F.col("distance_km").alias("distance_km"),
                F.col("market_id").alias("market_id"),
                F.col("market_name").alias("market_name"),
            )
        ).alias("m")
    )
    return best.select(
        "container_id",
        "commodity_type",
        F.col("m.market_id").alias("market_id"),
        F.col("m.market_name").alias("market_name"),
        F.col("m.distance_km").alias("distance_km"),
    )


def market_recommendation_summary(recs: DataFrame) -> DataFrame:
    """Containers, recommendations and total expected gain per recommended market."""
    return recs.groupBy("recommended_market_id", "recommended_market").agg(
        F.count_distinct("container_id").alias("containers"),
        F.count(F.lit(1)).alias("recommendations"),
        F.sum("estimated_profit").alias("total_estimated_profit"),
        F.avg("projected_spoilage_pct_at_arrival").alias("avg_projected_spoilage_pct"),
    )


def arbitrage_by_commodity(recs: DataFrame) -> DataFrame:
    """Expected diversion gain per (commodity, risk tier)."""
    return recs.groupBy("commodity_type", "risk_level").agg(
        F.count_distinct("container_id").alias("containers"),
        F.count_distinct(
            F.when(F.col("estimated_profit") > 0, F.col("container_id"))
        ).alias("gaining_containers"),
        F.sum("estimated_profit").alias("total_estimated_profit"),
        F.count(F.lit(1)).alias("recommendations"),
    )


# Expected-result SQL (DuckDB dialect) stating each result over the stored tables; tests compare the
# DataFrame jobs above with these statements.


def _arbitrage_sql() -> dict[str, str]:
    from frostline.operators.spoilage import TIME_TO_SPOILAGE_SQL, _sql_round, _sql_strict

    a = (
        "power(sin(radians(m.gps_lat - s.current_gps_lat) / 2), 2) + cos(radians(s.current_gps_lat))"
        " * cos(radians(m.gps_lat)) * power(sin(radians(m.gps_lon - s.current_gps_lon) / 2), 2)"
    )
    dist = f"2 * 6371 * asin(sqrt({_sql_strict('least', '1::DOUBLE', a)}))"
    candidates = f"""
SELECT s.container_id, s.commodity_type, s.risk_level, s.spoilage_pct, s.remaining_shelf_life_hours,
       c.quantity_units, c.origin_market_id, m.market_id, m.market_name, m.price_per_unit,
       m.avg_transport_speed_kmh, m.transport_cost_per_unit_per_km, {dist} AS distance_km
FROM ({TIME_TO_SPOILAGE_SQL}) s
JOIN container_metadata c ON c.container_id = s.container_id
JOIN market_price_data m ON m.commodity_type = s.commodity_type
"""
    projected = _sql_strict(
        "least",
        "100::DOUBLE",
        "spoilage_pct + 100::DOUBLE * transit_hours / NULLIF(remaining_shelf_life_hours, 0)",
    )
    econ_full = f"""
WITH c AS ({candidates}),
t AS (SELECT *, distance_km / NULLIF(avg_transport_speed_kmh, 0) AS transit_hours FROM c),
p AS (SELECT *, {projected} AS projected_spoilage_pct_at_arrival FROM t),
y AS (SELECT *, {_sql_strict('greatest', '0::DOUBLE', '1 - projected_spoilage_pct_at_arrival / 100')}
                AS effective_yield,
             distance_km * transport_cost_per_unit_per_km * quantity_units AS transport_cost
      FROM p),
r AS (SELECT *, price_per_unit * effective_yield * quantity_units AS revenue FROM y)
SELECT *, revenue - transport_cost AS profit FROM r
"""
    economics = f"""
SELECT container_id, market_id, market_name, origin_market_id, distance_km, transit_hours,
       projected_spoilage_pct_at_arrival, effective_yield, transport_cost, revenue, profit
FROM ({econ_full})
"""
    ranked_full = f"""
SELECT *, row_number() OVER (PARTITION BY container_id
                             ORDER BY profit DESC NULLS LAST, market_id) AS profit_rank
FROM ({econ_full})
"""
    ranked = f"SELECT container_id, market_id, profit, profit_rank::INTEGER AS profit_rank FROM ({ranked_full})"
    best = f"""
SELECT container_id, market_id, market_name, distance_km, transit_hours,
       projected_spoilage_pct_at_arrival, effective_yield, transport_cost, revenue, profit
FROM ({ranked_full}) WHERE profit_rank = 1
"""
    baseline = f"""
SELECT container_id, origin_market_id, profit AS origin_sell_now_profit
FROM ({econ_full}) WHERE market_id = origin_market_id
"""
    gain = "coalesce(o.origin_sell_now_profit, 0::DOUBLE)"
    recs = f"""
SELECT b.container_id, b.risk_level, b.spoilage_pct, b.market_name AS recommended_market,
       {_sql_round(f'b.profit - {gain}', 2)} AS estimated_profit, b.commodity_type,
       b.market_id AS recommended_market_id,
       {_sql_round('b.distance_km', 1)} AS distance_to_market_km,
       {_sql_round('b.transit_hours', 1)} AS transit_hours,
       {_sql_round('b.projected_spoilage_pct_at_arrival', 2)} AS projected_spoilage_pct_at_arrival,
       {_sql_round('b.effective_yield', 3)} AS effective_yield,
       {_sql_round('b.revenue', 2)} AS projected_revenue,
       {_sql_round('b.transport_cost', 2)} AS projected_transport_cost,
       {_sql_round('b.profit', 2)} AS recommended_market_profit,
       {_sql_round(gain, 2)} AS origin_sell_now_profit
FROM (SELECT * FROM ({ranked_full}) WHERE profit_rank = 1) b
LEFT JOIN ({baseline}) o ON o.container_id = b.container_id
ORDER BY estimated_profit DESC NULLS LAST, b.container_id
"""
    nearest = f"""
SELECT container_id, commodity_type, market_id, market_name, distance_km FROM (
  SELECT s.container_id, s.commodity_type, m.market_id, m.market_name, {dist} AS distance_km,
         row_number() OVER (PARTITION BY s.container_id
                            ORDER BY {dist} NULLS LAST, m.market_id) AS rn
  FROM ({TIME_TO_SPOILAGE_SQL}) s JOIN market_price_data m ON m.commodity_type = s.commodity_type)
WHERE rn = 1
"""
    summary = f"""
SELECT recommended_market_id, recommended_market, count(DISTINCT container_id)::BIGINT AS containers,
       count(*)::BIGINT AS recommendations, sum(estimated_profit) AS total_estimated_profit,
       avg(projected_spoilage_pct_at_arrival) AS avg_projected_spoilage_pct
FROM ({recs}) GROUP BY 1, 2
"""
    by_commodity = f"""
SELECT commodity_type, risk_level, count(DISTINCT container_id)::BIGINT AS containers,
       count(DISTINCT container_id) FILTER (WHERE estimated_profit > 0)::BIGINT AS gaining_containers,
       sum(estimated_profit) AS total_estimated_profit, count(*)::BIGINT AS recommendations
FROM ({recs}) GROUP BY 1, 2
"""
    return {
        "candidates": candidates,
        "economics": economics,
        "ranked": ranked,
        "best": best,
        "baseline": baseline,
        "recs": recs,
        "nearest": nearest,
        "summary": summary,
        "by_commodity": by_commodity,
    }


_SQL = _arbitrage_sql()
CANDIDATE_MARKETS_SQL = _SQL["candidates"]
MARKET_ECONOMICS_SQL = _SQL["economics"]
RANKED_MARKETS_SQL = _SQL["ranked"]
BEST_MARKET_SQL = _SQL["best"]
ORIGIN_BASELINE_SQL = _SQL["baseline"]
SPOILAGE_ARBITRAGE_SQL = _SQL["recs"]
NEAREST_MARKET_SQL = _SQL["nearest"]
MARKET_RECOMMENDATION_SUMMARY_SQL = _SQL["summary"]
ARBITRAGE_BY_COMMODITY_SQL = _SQL["by_commodity"]
