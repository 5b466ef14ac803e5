"""The operations board: each container's condition, spoilage risk and best market in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators import arbitrage, spoilage

BOARD_SCHEMA = (
    "container_id string, commodity_type string, latest_reading_ts timestamp, current_temperature_c double, "
    "spoilage_pct double, risk_level string, best_market_id string, best_market_profit double"
)
BOARD_COLUMNS = [column.split()[0] for column in BOARD_SCHEMA.split(", ")]


def operations_board(
    states: DataFrame, spoilage_reference: DataFrame, metadata: DataFrame, markets: DataFrame
) -> DataFrame:
    """One row per container of ``states`` (container state columns).

    Spoilage is NULL for a commodity without a shelf-life rule, the market for a container that is
    not registered or whose commodity nobody trades. ``states`` is read twice.
    """
    scored = spoilage.score_every_container(states, spoilage_reference)
    candidates = arbitrage.candidate_markets(scored.where("has_rule"), metadata, markets)
    best = arbitrage.best_market(arbitrage.market_economics(candidates)).select(
        "container_id", F.col("market_id").alias("best_market_id"), F.col("profit").alias("best_market_profit")
    )
    return scored.join(best, "container_id", "left").select(*BOARD_COLUMNS)
