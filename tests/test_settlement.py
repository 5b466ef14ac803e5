"""Value of loads on arrival against a recomputation for every visit."""

import os

import pytest
from pyspark.sql import functions as F

from frostline.operators.settlement import arrival_values, states_at
from frostline.operators.spoilage import time_to_spoilage
from frostline.operators.state import container_state
from frostline.operators.visits import market_visits
from frostline.sources.tables import read_table
from tests.builders import at, reading, readings_df


@pytest.mark.parametrize("bucket_micros", [3_600_000_000, 1_000_000])
def test_states_at_moments(spark, bucket_micros):
    """Readings made up for the test: on a moment, on a bucket's edge, and none since the last moment."""
    times = [0, 0.25, 0.25, 0.5, 1, 1, 2.5, 7]
    rows = [reading(at(t), "C1", t=float(i), rid=str(i)) for i, t in enumerate(times)] + [reading(at(0.25), "C1", t=None)]
    asked = [0.25, 0.3, 0.4, 1, 2, 6, 8, -1]
    moments = spark.createDataFrame([("C1", at(t)) for t in [*asked, 8]] + [("C2", at(1))], "container_id string, as_of timestamp")
    found = states_at(readings_df(spark, rows), moments, bucket_micros).collect()
    got = {r.as_of.astimezone(at(0).tzinfo): (r.total_valid_readings, r.max_temperature_c) for r in found}
    want = {at(t): [i for i, u in enumerate(times) if u <= t] for t in asked}
    assert len(found) == len(got) and got == {t: (len(seen), float(max(seen))) for t, seen in want.items() if seen}


def test_arrival_values_equal_recomputation(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    raw, rules, registry, markets = (
        read_table(spark, folder, t) for t in ("raw_readings", "spoilage_reference", "container_metadata", "market_price_data")
    )
    visits = market_visits(raw, markets).select("container_id", "market_id", "arrived_ts")
    # Each visit gets the readings up to it, as if it were a container of its own.
    visit = F.to_json(F.struct("container_id", "market_id", "arrived_ts"))
    copies = visits.withColumn("visit", visit).join(raw, "container_id").where("timestamp <= arrived_ts")
    scored = time_to_spoilage(container_state(copies.drop("container_id").withColumnRenamed("visit", "container_id")), rules)
    want = (
        visits.withColumn("visit", visit)
        .join(scored.select(F.col("container_id").alias("visit"), "commodity_type", "spoilage_pct"), "visit")
        .join(registry, "container_id")
        .join(markets, ["market_id", "commodity_type"])
        .selectExpr("container_id", "market_id", "arrived_ts", "commodity_type", "spoilage_pct", "price_per_unit * quantity_units AS full_value")
    )
    found = arrival_values(raw, rules, registry, markets).toPandas()
    key = ["container_id", "market_id", "arrived_ts", "commodity_type", "full_value"]
    found, want = (d.sort_values(key).reset_index(drop=True) for d in (found, want.toPandas()))
    assert len(want) and found[key].equals(want[key])
    assert (found.spoilage_pct - want.spoilage_pct).abs().max() < 0.011
    left = want.full_value * (1 - found.spoilage_pct / 100).clip(lower=0)
    assert (found.arrival_value - left).abs().max() < 1e-6
    assert (found.full_value - found.arrival_value - found.spoilage_loss).abs().max() < 1e-6
