"""Named queries over a folder of stored tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame. Jobs that write (exports, stored
tables) put their output in a fresh folder below the session's work folder
(``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import (
    arbitrage,
    dispatch,
    learning,
    loads,
    marts,
    merge,
    names,
    quality,
    replay,
    sequences,
    settlement,
    sketches,
    spoilage,
    state,
    visits,
)
from frostline.operators.joins import spread_for_cpu
from frostline.plans import incremental, jobs
from frostline.session import work_path
from frostline.sources import files, messages
from frostline.sources.tables import read_table


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "raw_readings")


def _spoilage(spark: SparkSession, d: str) -> DataFrame:
    return spoilage.time_to_spoilage(
        state.container_state(marts.staged_readings(_raw(spark, d))),
        read_table(spark, d, "spoilage_reference"),
    )


def _economics(spark: SparkSession, d: str) -> DataFrame:
    return arbitrage.market_economics(
        arbitrage.candidate_markets(
            _spoilage(spark, d),
            read_table(spark, d, "container_metadata"),
            read_table(spark, d, "market_price_data"),
        )
    )


def _decoded(spark: SparkSession, d: str) -> DataFrame:
    return messages.decode_messages(spread_for_cpu(read_table(spark, d, "sensor_messages")))


# Reporting layer ---------------------------------------------------------------------------


def staged_readings(spark: SparkSession, d: str) -> DataFrame:
    return marts.staged_readings(_raw(spark, d))


def temperature_status(spark: SparkSession, d: str) -> DataFrame:
    return marts.sensor_clean(marts.staged_readings(_raw(spark, d)))


def commodity_summary(spark: SparkSession, d: str) -> DataFrame:
    return marts.commodity_summary(marts.sensor_clean(_raw(spark, d)))


def container_history(spark: SparkSession, d: str) -> DataFrame:
    return marts.container_history(marts.sensor_clean(_raw(spark, d)))


def sensor_pricing(spark: SparkSession, d: str) -> DataFrame:
    return marts.sensor_pricing(
        marts.sensor_clean(_raw(spark, d)), read_table(spark, d, "commodity_prices")
    )


def commodity_daily_conditions(spark: SparkSession, d: str) -> DataFrame:
    return marts.commodity_daily_conditions(_raw(spark, d))


def container_hourly_conditions(spark: SparkSession, d: str) -> DataFrame:
    return marts.container_hourly_conditions(_raw(spark, d))


def band_compliance_daily(spark: SparkSession, d: str) -> DataFrame:
    return marts.band_compliance_daily(_raw(spark, d), read_table(spark, d, "spoilage_reference"))


def city_price_spread(spark: SparkSession, d: str) -> DataFrame:
    return marts.city_price_spread(read_table(spark, d, "city_prices"))


def price_lists(spark: SparkSession, d: str) -> DataFrame:
    return jobs.publish_price_lists(
        spark,
        read_table(spark, d, "commodity_prices"),
        read_table(spark, d, "city_prices"),
        work_path(spark, "dimensions"),
    )


# Quality -----------------------------------------------------------------------------------


def source_tests(spark: SparkSession, d: str) -> DataFrame:
    return quality.source_tests(marts.staged_readings(_raw(spark, d)))


def duplicate_reading_ids(spark: SparkSession, d: str) -> DataFrame:
    return quality.duplicate_reading_ids(_raw(spark, d))


def null_key_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.null_key_report(_raw(spark, d))


def exact_duplicate_rows(spark: SparkSession, d: str) -> DataFrame:
    return quality.exact_duplicate_rows(_raw(spark, d))


def range_validation(spark: SparkSession, d: str) -> DataFrame:
    root = work_path(spark, "range_validation")
    return jobs.range_validation(spark, _raw(spark, d), f"{root}/quarantine", f"{root}/clean")


def dimension_key_check(spark: SparkSession, d: str) -> DataFrame:
    return quality.dimension_key_check(
        read_table(spark, d, "commodity_prices"),
        read_table(spark, d, "spoilage_reference"),
        read_table(spark, d, "container_metadata"),
        read_table(spark, d, "market_price_data"),
    )


def orphan_containers(spark: SparkSession, d: str) -> DataFrame:
    return quality.orphan_containers(_raw(spark, d), read_table(spark, d, "container_metadata"))


def unpriced_readings(spark: SparkSession, d: str) -> DataFrame:
    return quality.unpriced_readings(_raw(spark, d), read_table(spark, d, "commodity_prices"))


def commodity_mismatch(spark: SparkSession, d: str) -> DataFrame:
    return quality.commodity_mismatch(_raw(spark, d))


# Spoilage ----------------------------------------------------------------------------------


def container_state(spark: SparkSession, d: str) -> DataFrame:
    return state.container_state(marts.staged_readings(_raw(spark, d)))


def band_deviations(spark: SparkSession, d: str) -> DataFrame:
    return spoilage.band_deviations(
        state.container_state(_raw(spark, d)), read_table(spark, d, "spoilage_reference")
    )


def time_to_spoilage(spark: SparkSession, d: str) -> DataFrame:
    return _spoilage(spark, d)


def risk_tier_summary(spark: SparkSession, d: str) -> DataFrame:
    return spoilage.risk_tier_summary(_spoilage(spark, d))


def top_at_risk_containers(spark: SparkSession, d: str) -> DataFrame:
    return spoilage.top_at_risk_containers(_spoilage(spark, d))


# Arbitrage ---------------------------------------------------------------------------------


def candidate_markets(spark: SparkSession, d: str) -> DataFrame:
    return arbitrage.candidate_markets(
        _spoilage(spark, d),
        read_table(spark, d, "container_metadata"),
        read_table(spark, d, "market_price_data"),
    )


def market_economics(spark: SparkSession, d: str) -> DataFrame:
    return _economics(spark, d).select(*arbitrage.ECONOMICS_COLUMNS)


def ranked_markets(spark: SparkSession, d: str) -> DataFrame:
    return arbitrage.ranked_markets(_economics(spark, d))


def best_market(spark: SparkSession, d: str) -> DataFrame:
    return arbitrage.best_market(_economics(spark, d))


def origin_baseline(spark: SparkSession, d: str) -> DataFrame:
    return arbitrage.origin_baseline(_economics(spark, d))


def spoilage_arbitrage(spark: SparkSession, d: str) -> DataFrame:
    return arbitrage.spoilage_arbitrage(
        _spoilage(spark, d),
        read_table(spark, d, "container_metadata"),
        read_table(spark, d, "market_price_data"),
    )


def dispatch_delay_plan(spark: SparkSession, d: str) -> DataFrame:
    return dispatch.dispatch_delay_plan(_economics(spark, d))


def _recommendations(spark: SparkSession, d: str) -> DataFrame:
    return arbitrage.recommendations(
        _spoilage(spark, d),
        read_table(spark, d, "container_metadata"),
        read_table(spark, d, "market_price_data"),
    )


def nearest_market(spark: SparkSession, d: str) -> DataFrame:
    return arbitrage.nearest_market(_spoilage(spark, d), read_table(spark, d, "market_price_data"))


def market_recommendation_summary(spark: SparkSession, d: str) -> DataFrame:
    return arbitrage.market_recommendation_summary(_recommendations(spark, d))


def arbitrage_by_commodity(spark: SparkSession, d: str) -> DataFrame:
    return arbitrage.arbitrage_by_commodity(_recommendations(spark, d))


# Sequences and distributions ---------------------------------------------------------------


def sensor_silence_gaps(spark: SparkSession, d: str) -> DataFrame:
    return sequences.sensor_silence_gaps(_raw(spark, d))


def container_track_distance(spark: SparkSession, d: str) -> DataFrame:
    return sequences.container_track_distance(_raw(spark, d))


def gps_jump_outliers(spark: SparkSession, d: str) -> DataFrame:
    return sequences.gps_jump_outliers(_raw(spark, d))


def temperature_rolling_mean(spark: SparkSession, d: str) -> DataFrame:
    return sequences.temperature_rolling_mean(_raw(spark, d))


def excursion_episodes(spark: SparkSession, d: str) -> DataFrame:
    return sequences.excursion_episodes(_raw(spark, d), read_table(spark, d, "spoilage_reference"))


def time_out_of_band(spark: SparkSession, d: str) -> DataFrame:
    return sequences.time_out_of_band(_raw(spark, d), read_table(spark, d, "spoilage_reference"))


def load_spoilage(spark: SparkSession, d: str) -> DataFrame:
    return loads.load_spoilage(_raw(spark, d), read_table(spark, d, "spoilage_reference"))


def market_visits(spark: SparkSession, d: str) -> DataFrame:
    return visits.market_visits(_raw(spark, d), read_table(spark, d, "market_price_data"))


def arrival_values(spark: SparkSession, d: str) -> DataFrame:
    return settlement.arrival_values(
        _raw(spark, d),
        read_table(spark, d, "spoilage_reference"),
        read_table(spark, d, "container_metadata"),
        read_table(spark, d, "market_price_data"),
    )


def approx_distinct_containers_daily(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_distinct_containers_daily(_raw(spark, d))


def approx_temperature_percentiles(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_temperature_percentiles(_raw(spark, d))


def exact_temperature_percentiles(spark: SparkSession, d: str) -> DataFrame:
    return sketches.exact_temperature_percentiles(_raw(spark, d))


def heavy_hitter_containers(spark: SparkSession, d: str) -> DataFrame:
    return sketches.heavy_hitter_containers(_raw(spark, d))


# Topic records and CSV exports -------------------------------------------------------------


def message_decode(spark: SparkSession, d: str) -> DataFrame:
    return _decoded(spark, d).select(*messages.DECODED_COLUMNS)


def rejected_messages(spark: SparkSession, d: str) -> DataFrame:
    return messages.rejected_records(_decoded(spark, d))


def reject_reason_summary(spark: SparkSession, d: str) -> DataFrame:
    return messages.reject_reason_summary(_decoded(spark, d))


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    return messages.late_arrivals(_decoded(spark, d))


def resent_messages(spark: SparkSession, d: str) -> DataFrame:
    return messages.resent_messages(read_table(spark, d, "sensor_messages"))


def message_key_profile(spark: SparkSession, d: str) -> DataFrame:
    return messages.message_key_profile(spread_for_cpu(read_table(spark, d, "sensor_messages")))


def message_encode(spark: SparkSession, d: str) -> DataFrame:
    return messages.encode_readings(_raw(spark, d))


def message_publish(spark: SparkSession, d: str) -> DataFrame:
    topic = work_path(spark, "published_topic")
    return jobs.publish_to_topic_folder(spark, _raw(spark, d), topic).select(
        F.lit(None).cast("binary").alias("key"), "value"
    )


# File round trips --------------------------------------------------------------------------


def csv_round_trip(spark: SparkSession, d: str) -> DataFrame:
    path = work_path(spark, "csv_export")
    files.write_readings_csv(_raw(spark, d), path)
    return files.read_readings_csv(spark, path)


def json_round_trip(spark: SparkSession, d: str) -> DataFrame:
    lines_path = work_path(spark, "json_lines_export")
    array_path = work_path(spark, "json_array_export")
    raw = _raw(spark, d)
    files.write_readings_json_lines(raw, lines_path)
    files.write_readings_json_array(raw, array_path)
    from_lines = files.read_readings_json(spark, lines_path)
    from_arrays = files.read_readings_json(spark, array_path, array_files=True)
    differing = files.differing_rows(from_lines, from_arrays)
    if differing:
        raise ValueError(f"{differing} rows differ between the JSON exports {lines_path} and {array_path}")
    return from_lines


def readings_partitioned_write(spark: SparkSession, d: str) -> DataFrame:
    path = work_path(spark, "readings_by_date")
    files.write_readings_partitioned(_raw(spark, d), path)
    return files.read_readings_partitioned(spark, path)


def deduplicated_readings(spark: SparkSession, d: str) -> DataFrame:
    path = work_path(spark, "deduplicated_readings")
    quality.deduplicated_readings(_raw(spark, d)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reading_name_repair(spark: SparkSession, d: str) -> DataFrame:
    path = work_path(spark, "repaired_readings")
    names.repair_names(
        _raw(spark, d), read_table(spark, d, "container_metadata"), read_table(spark, d, "spoilage_reference")
    ).write.parquet(path)
    return spark.read.parquet(path)


# Scheduled jobs ----------------------------------------------------------------------------


def mart_build(spark: SparkSession, d: str) -> DataFrame:
    return jobs.mart_build(
        spark, _raw(spark, d), read_table(spark, d, "commodity_prices"), work_path(spark, "marts")
    )


def _refresh_spoilage(spark: SparkSession, d: str) -> tuple[DataFrame, str]:
    spoilage_path = work_path(spark, "time_to_spoilage")
    table = jobs.spoilage_refresh(
        spark,
        _raw(spark, d),
        read_table(spark, d, "spoilage_reference"),
        work_path(spark, "container_state"),
        spoilage_path,
    )
    return table, spoilage_path


def spoilage_refresh(spark: SparkSession, d: str) -> DataFrame:
    return _refresh_spoilage(spark, d)[0]


def arbitrage_refresh(spark: SparkSession, d: str) -> DataFrame:
    _, spoilage_path = _refresh_spoilage(spark, d)
    return jobs.arbitrage_refresh(
        spark,
        spoilage_path,
        read_table(spark, d, "container_metadata"),
        read_table(spark, d, "market_price_data"),
        work_path(spark, "spoilage_arbitrage"),
    )


def incremental_mart_refresh(spark: SparkSession, d: str) -> DataFrame:
    root = work_path(spark, "container_history_store")
    for batch_id, batch in incremental.weekly_batches(_raw(spark, d)):
        incremental.merge_history_batch(spark, root, batch_id, batch)
    return incremental.read_history_mart(spark, root)


def container_state_upsert(spark: SparkSession, d: str) -> DataFrame:
    root = work_path(spark, "container_state_store")
    # Newest week first: later batches then carry older readings, as late landings do.
    for batch_id, batch in reversed(incremental.weekly_batches(_raw(spark, d))):
        incremental.merge_state_batch(spark, root, batch_id, batch)
    return incremental.read_state_table(spark, root)


def spoilage_as_of_daily(spark: SparkSession, d: str) -> DataFrame:
    return replay.spoilage_as_of_daily(_raw(spark, d), read_table(spark, d, "spoilage_reference"))


def risk_tier_changes(spark: SparkSession, d: str) -> DataFrame:
    return replay.risk_tier_changes(spoilage_as_of_daily(spark, d))


def recommendation_history(spark: SparkSession, d: str) -> DataFrame:
    return replay.recommendation_history(
        _raw(spark, d),
        read_table(spark, d, "spoilage_reference"),
        read_table(spark, d, "container_metadata"),
        read_table(spark, d, "market_price_data"),
    )


# Models ------------------------------------------------------------------------------------


def lane_clustering(spark: SparkSession, d: str) -> DataFrame:
    return learning.lane_clustering(state.container_state(_raw(spark, d)))


def anomaly_flag_model(spark: SparkSession, d: str) -> DataFrame:
    return learning.anomaly_flag_model(
        _raw(spark, d), read_table(spark, d, "spoilage_reference"), work_path(spark, "anomaly_model")
    )


def temperature_forecast(spark: SparkSession, d: str) -> DataFrame:
    return learning.temperature_forecast(_raw(spark, d))
