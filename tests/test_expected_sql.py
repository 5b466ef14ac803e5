"""Every query with an expected-result statement equals it, on sf0.01 and on the odd tables."""

import pytest

from frostline import queries as q
from frostline.operators import arbitrage, loads, marts, quality, replay, sequences, sketches, spoilage, state, visits
from frostline.sources import messages
from tests.compare import diff, duckdb_for

CASES = [
    (q.staged_readings, marts.STAGED_READINGS_SQL),
    (q.temperature_status, marts.TEMPERATURE_STATUS_SQL),
    (q.commodity_summary, marts.COMMODITY_SUMMARY_SQL),
    (q.container_history, marts.CONTAINER_HISTORY_SQL),
    (q.sensor_pricing, marts.SENSOR_PRICING_SQL),
    (q.commodity_daily_conditions, marts.COMMODITY_DAILY_CONDITIONS_SQL),
    (q.container_hourly_conditions, marts.CONTAINER_HOURLY_CONDITIONS_SQL),
    (q.band_compliance_daily, marts.BAND_COMPLIANCE_DAILY_SQL),
    (q.city_price_spread, marts.CITY_PRICE_SPREAD_SQL),
    (q.price_lists, marts.PRICE_LISTS_SQL),
    (q.source_tests, quality.SOURCE_TESTS_SQL),
    (q.duplicate_reading_ids, quality.DUPLICATE_READING_IDS_SQL),
    (q.null_key_report, quality.NULL_KEY_REPORT_SQL),
    (q.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    (q.deduplicated_readings, quality.DEDUPLICATED_READINGS_SQL),
    (q.range_validation, quality.RANGE_VALIDATION_SQL),
    (q.dimension_key_check, quality.DIMENSION_KEY_CHECK_SQL),
    (q.orphan_containers, quality.ORPHAN_CONTAINERS_SQL),
    (q.unpriced_readings, quality.UNPRICED_READINGS_SQL),
    (q.commodity_mismatch, quality.COMMODITY_MISMATCH_SQL),
    (q.container_state, state.CONTAINER_STATE_SQL),
    (q.band_deviations, spoilage.BAND_DEVIATIONS_SQL),
    (q.time_to_spoilage, spoilage.TIME_TO_SPOILAGE_SQL),
    (q.spoilage_refresh, spoilage.TIME_TO_SPOILAGE_SQL),
    (q.risk_tier_summary, spoilage.RISK_TIER_SUMMARY_SQL),
    (q.top_at_risk_containers, spoilage.TOP_AT_RISK_CONTAINERS_SQL),
    (q.candidate_markets, arbitrage.CANDIDATE_MARKETS_SQL),
    (q.market_economics, arbitrage.MARKET_ECONOMICS_SQL),
    (q.ranked_markets, arbitrage.RANKED_MARKETS_SQL),
    (q.best_market, arbitrage.BEST_MARKET_SQL),
    (q.origin_baseline, arbitrage.ORIGIN_BASELINE_SQL),
    (q.spoilage_arbitrage, arbitrage.SPOILAGE_ARBITRAGE_SQL),
    (q.arbitrage_refresh, arbitrage.SPOILAGE_ARBITRAGE_SQL),
    (q.nearest_market, arbitrage.NEAREST_MARKET_SQL),
    (q.market_recommendation_summary, arbitrage.MARKET_RECOMMENDATION_SUMMARY_SQL),
    (q.arbitrage_by_commodity, arbitrage.ARBITRAGE_BY_COMMODITY_SQL),
    (q.sensor_silence_gaps, sequences.SENSOR_SILENCE_GAPS_SQL),
    (q.container_track_distance, sequences.CONTAINER_TRACK_DISTANCE_SQL),
    (q.gps_jump_outliers, sequences.GPS_JUMP_OUTLIERS_SQL),
    (q.temperature_rolling_mean, sequences.TEMPERATURE_ROLLING_MEAN_SQL),
    (q.excursion_episodes, sequences.EXCURSION_EPISODES_SQL),
    (q.time_out_of_band, sequences.TIME_OUT_OF_BAND_SQL),
    (q.load_spoilage, loads.LOAD_SPOILAGE_SQL),
    (q.market_visits, visits.MARKET_VISITS_SQL),
    (q.recommendation_history, replay.RECOMMENDATION_HISTORY_SQL),
    (q.exact_temperature_percentiles, sketches.EXACT_TEMPERATURE_PERCENTILES_SQL),
    (q.resent_messages, messages.RESENT_MESSAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    problems = diff(job(spark, tables), duckdb_for(tables), sql, rel=1e-6, abs_=1e-6)
    assert not problems, "\n".join(problems)


def test_arbitrage_is_sorted(spark, sf001):
    rows = q.spoilage_arbitrage(spark, sf001).collect()
    keys = [(-(r.estimated_profit if r.estimated_profit is not None else float("-inf")), r.container_id) for r in rows]
    assert keys == sorted(keys)
