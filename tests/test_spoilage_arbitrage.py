"""The worked example and edge cases of spoilage scoring and market choice, on made-up rows."""

import pytest

from frostline.operators import arbitrage, spoilage, state
from tests.builders import at, markets_df, metadata_df, reading, readings_df, rules_df

DAIRY_RULE = ("Dairy", 1.0, 4.0, 70.0, 85.0, 240.0, 0.10, 0.02)


def _example(spark, origin="MK1"):
    raw = readings_df(
        spark,
        [
            reading(at(0), t=3.0, h=85.0, rid="a"),
            reading(at(48), t=9.0, h=90.0, rid="b"),
        ],
    )
    scores = spoilage.time_to_spoilage(state.container_state(raw), rules_df(spark, [DAIRY_RULE]))
    meta = metadata_df(spark, [("C1", 1000.0, origin)])
    markets = markets_df(
        spark,
        [
            ("MK1", "One", "Dairy", 10.0, 60.0, 0.001, 0.0, 0.0),
            ("MK2", "Two", "Dairy", 12.0, 60.0, 0.001, 0.0, 1.0),
            ("MK3", "Three", "Dairy", 30.0, 60.0, 0.001, 0.0, 90.0),
        ],
    )
    return scores, meta, markets


def test_time_to_spoilage_example(spark):
    scores, _, _ = _example(spark)
    r = scores.collect()[0]
    assert r.avg_temp_deviation_c == pytest.approx(2.0)
    assert r.avg_humidity_deviation_pct == pytest.approx(2.5)
    assert r.peak_temp_deviation_c == pytest.approx(5.0)
    assert r.degradation_factor == pytest.approx(1.25)
    assert r.remaining_shelf_life_hours == 192.0
    assert r.spoilage_pct == 25.0
    assert r.risk_level == "Low"


def test_market_ranking_example(spark):
    scores, meta, markets = _example(spark)
    econ = arbitrage.market_economics(arbitrage.candidate_markets(scores, meta, markets))
    ranks = {r.market_id: r.profit_rank for r in arbitrage.ranked_markets(econ).collect()}
    assert ranks == {"MK2": 1, "MK1": 2, "MK3": 3}
    rec = arbitrage.spoilage_arbitrage(scores, meta, markets).collect()[0]
    assert rec.recommended_market_id == "MK2"
    assert rec.recommended_market_profit == 8772.98
    assert rec.estimated_profit == 1272.98
    assert rec.origin_sell_now_profit == 7500.0


@pytest.mark.parametrize("origin,baseline,gain", [("MK3", -10007.54, 18780.52), ("NOPE", 0.0, 8772.98)])
def test_baseline_rules(spark, origin, baseline, gain):
    scores, meta, markets = _example(spark, origin)
    rec = arbitrage.spoilage_arbitrage(scores, meta, markets).collect()[0]
    assert rec.origin_sell_now_profit == baseline
    assert rec.estimated_profit == gain


def test_tiers_and_caps(spark):
    # Made-up containers whose elapsed hours give chosen raw spoilage over a 100-hour life.
    rule = ("Meat", -100.0, 100.0, 0.0, 100.0, 100.0, 0.1, 0.1)
    rows = []
    for cid, hours in [("a", 39.99), ("b", 40.0), ("c", 70.0), ("d", 89.996), ("e", 250.0)]:
        rows += [reading(at(0), cid=cid, com="Meat"), reading(at(hours), cid=cid, com="Meat")]
    got = {
        r.container_id: (r.spoilage_pct, r.risk_level)
        for r in spoilage.time_to_spoilage(
            state.container_state(readings_df(spark, rows)), rules_df(spark, [rule])
        ).collect()
    }
    assert got == {
        "a": (39.99, "Low"),
        "b": (40.0, "Medium"),
        "c": (70.0, "High"),
        "d": (90.0, "Critical"),
        "e": (100.0, "Critical"),
    }


def test_zero_or_unknown_life_reads_low(spark):
    rules = rules_df(
        spark,
        [("Dairy", 1.0, 4.0, 70.0, 85.0, 0.0, 0.1, 0.02), ("Meat", 1.0, 4.0, 70.0, 85.0, None, 0.1, 0.02)],
    )
    raw = readings_df(
        spark,
        [reading(at(0)), reading(at(10)), reading(at(0), cid="C2", com="Meat"), reading(at(5), cid="C2", com="Meat")],
    )
    for r in spoilage.time_to_spoilage(state.container_state(raw), rules).collect():
        assert (r.spoilage_pct, r.risk_level) == (0.0, "Low")


def test_state_picks_latest_and_ties_by_reading_id(spark):
    raw = readings_df(
        spark,
        [
            reading(at(0), com="Dairy", t=1.0, rid="z"),
            reading(at(5), com="Meat", t=2.0, rid="a"),
            reading(at(5), com="Meat", t=7.0, rid="b"),
            reading(at(9), com="Meat", t=None, rid="c"),  # not valid: no temperature
            reading(at(1), com="Fish", t=3.0, rid=None),
        ],
    )
    r = state.container_state(raw).collect()[0]
    assert r.commodity_type == "Meat"
    assert r.current_temperature_c == 7.0
    assert r.total_valid_readings == 4
    assert r.hours_elapsed == 5.0


def test_peak_and_mean_deviation_cancel(spark):
    raw = readings_df(spark, [reading(at(0), t=-5.0), reading(at(1), t=10.0)])
    r = spoilage.band_deviations(state.container_state(raw), rules_df(spark, [DAIRY_RULE])).collect()[0]
    assert r.avg_temp_deviation_c == 0.0
    assert r.peak_temp_deviation_c == 6.0


def test_zero_speed_and_null_longitude(spark):
    scores, meta, _ = _example(spark)
    markets = markets_df(
        spark,
        [
            ("MK1", "One", "Dairy", 10.0, 0.0, 0.001, 0.0, 0.0),
            ("MK2", "Two", "Dairy", 12.0, 60.0, 0.001, 0.0, None),
            ("MK4", "Four", "Dairy", 1.0, 60.0, 0.001, 0.0, 2.0),
        ],
    )
    econ = {r.market_id: r for r in arbitrage.market_economics(arbitrage.candidate_markets(scores, meta, markets)).collect()}
    assert econ["MK1"].profit is None and econ["MK2"].distance_km is None
    best = arbitrage.best_market(arbitrage.market_economics(arbitrage.candidate_markets(scores, meta, markets))).collect()
    assert [b.market_id for b in best] == ["MK4"]


def test_equal_profit_goes_to_smaller_market_id(spark):
    scores, meta, _ = _example(spark)
    markets = markets_df(
        spark,
        [("MK9", "Nine", "Dairy", 10.0, 60.0, 0.001, 0.0, 0.0), ("MK5", "Five", "Dairy", 10.0, 60.0, 0.001, 0.0, 0.0)],
    )
    best = arbitrage.best_market(arbitrage.market_economics(arbitrage.candidate_markets(scores, meta, markets))).collect()
    assert best[0].market_id == "MK5"


def test_haversine_examples(spark):
    from pyspark.sql import functions as F

    from frostline.functions.geo import haversine_km

    df = spark.createDataFrame([(0.0, 179.5, 0.0, -179.5), (0.0, 0.0, 0.0, 180.0), (0.0, None, 1.0, 1.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(F.round(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")), 1)).collect()]
    assert got == [111.2, 20015.1, None]


def test_join_form_of_the_recommendation_agrees(spark, sf001):
    from frostline.sources.tables import read_table

    scores = spoilage.time_to_spoilage(
        state.container_state(read_table(spark, sf001, "raw_readings")),
        read_table(spark, sf001, "spoilage_reference"),
    )
    meta, markets = read_table(spark, sf001, "container_metadata"), read_table(spark, sf001, "market_price_data")
    econ = arbitrage.market_economics(arbitrage.candidate_markets(scores, meta, markets))
    joined = arbitrage.recommend(arbitrage.top_ranked(econ), arbitrage.origin_baseline(econ))
    one_pass = arbitrage.spoilage_arbitrage(scores, meta, markets)
    assert joined.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(joined).count() == 0
