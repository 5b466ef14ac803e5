"""What loads were worth when they reached a market, after the spoilage known by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.nulls import strict_greatest
from frostline.functions.timecols import MICROS_PER_HOUR
from frostline.operators import replay, spoilage, state
from frostline.operators.joins import bounded_broadcast
from frostline.operators.visits import market_visits
from frostline.session import cut_lineage


def states_at(readings: DataFrame, moments: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Container state at each of `moments` (container_id, as_of), from the readings up to it.

    Every reading is summed up once, in the stretch of time that ends at the next moment or with its
    bucket. Buckets spread a busy container over tasks; only their sums meet.
    """
    moments = moments.select("container_id", "as_of").distinct()
    both = state.valid_readings(readings).withColumn("_moment", F.lit(None).cast("timestamp")).unionByName(
        moments.select("container_id", F.col("as_of").alias("timestamp"), F.col("as_of").alias("_moment")), allowMissingColumns=True
    )
    bucket = F.floor(F.unix_micros("timestamp") / F.lit(bucket_micros))
    # From the latest reading back, the least moment so far is the next one.
    later = Window.partitionBy("container_id", "_bucket").orderBy(F.col("timestamp").desc())
    bucket_end = F.timestamp_micros((F.col("_bucket") + 1) * F.lit(bucket_micros))
    placed = both.withColumn("_bucket", bucket).withColumn("as_of", F.coalesce(F.min("_moment").over(later), bucket_end))
    stretches = state.partial_state(placed.where(F.col("_moment").isNull()), "as_of")
    lined = stretches.join(moments.withColumn("_asked", F.lit(True)), ["container_id", "as_of"], "full")
    so_far = replay.states_so_far(lined, "as_of", "_asked").where("_asked AND current IS NOT NULL")
    return state.finish_state(so_far, "as_of")


def arrival_values(
    readings: DataFrame, spoilage_reference: DataFrame, metadata: DataFrame, markets: DataFrame
) -> DataFrame:
    """Value of every load at every market it visited: in full, as it arrived, and what spoilage took.

    Repeated registrations or prices give a row each. Visits of containers without a registration, a
    shelf-life rule or a price for their load are left out; a NULL price or quantity gives NULL values.
    """
    visits = cut_lineage(market_visits(readings, markets).select("container_id", "market_id", "arrived_ts"))
    states = states_at(readings, visits.withColumnRenamed("arrived_ts", "as_of"))
    scored = spoilage.score_spoilage(spoilage.with_deviations(spoilage.with_rules(states, spoilage_reference)))
    arrived = visits.join(
        scored.select("container_id", F.col("as_of").alias("arrived_ts"), "commodity_type", "spoilage_pct"), ["container_id", "arrived_ts"]
    )
    priced = arrived.join(metadata.select("container_id", "quantity_units"), "container_id").join(
        bounded_broadcast(markets.select("market_id", "commodity_type", "price_per_unit")), ["market_id", "commodity_type"]
    )
    full = F.col("price_per_unit") * F.col("quantity_units")
    left = full * strict_greatest(F.lit(0.0), F.lit(1.0) - F.col("spoilage_pct") / F.lit(100.0))
    return priced.select(
        "container_id", "market_id", "arrived_ts", "commodity_type", "spoilage_pct",
        full.alias("full_value"), left.alias("arrival_value"), (full - left).alias("spoilage_loss"),
    )
