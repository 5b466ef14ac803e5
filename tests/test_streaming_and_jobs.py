"""Streaming ingest with restarts, live state against batch results, and rerunnable jobs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from frostline.operators import marts, state
from frostline.plans import incremental, jobs
from frostline.schemas import READING_COLUMNS
from frostline.session import work_path
from frostline.sources import messages
from frostline.sources.tables import read_table
from frostline.streaming import state as live
from frostline.streaming.sources import topic_mirror_stream
from frostline.streaming.stateful import LEAST_PARTITIONS


def _mirror(spark, sf001, chunks=3):
    """Write the topic records as several files so a stream reads them in several batches."""
    folder = work_path(spark, "mirror")
    recs = read_table(spark, sf001, "sensor_messages")
    for i in range(chunks):
        recs.where(F.col("topic_offset") % chunks == i).coalesce(1).write.parquet(os.path.join(folder, f"c{i}"))
    return folder + "/*"


def _batch_accepted(spark, sf001):
    return messages.accepted_readings(messages.decode_messages(read_table(spark, sf001, "sensor_messages")))


def test_live_container_state_equals_batch(spark, sf001):
    folder = _mirror(spark, sf001)
    root = work_path(spark, "live_state")
    for _ in range(2):  # the restart on the same checkpoint must not count anything twice
        live.start_container_state(
            spark, topic_mirror_stream(spark, folder, 1), f"{root}/t", f"{root}/cp"
        ).awaitTermination()
    got = live.read_container_state(spark, f"{root}/t")
    want = state.container_state(_batch_accepted(spark, sf001))
    cols = ["container_id", "commodity_type", "first_reading_ts", "latest_reading_ts", "current_temperature_c", "total_valid_readings", "anomaly_reading_count", "max_temperature_c"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_live_commodity_summary_equals_batch(spark, sf001):
    folder = _mirror(spark, sf001)
    root = work_path(spark, "live_summary")
    for _ in range(2):  # restart on the same checkpoint
        live.start_commodity_summary(
            spark, topic_mirror_stream(spark, folder, 1), f"{root}/t", f"{root}/cp"
        ).awaitTermination()
    got = {r.commodity_type: r for r in live.read_commodity_summary(spark, f"{root}/t").collect()}
    want = {r.commodity_type: r for r in marts.commodity_summary(marts.sensor_clean(_batch_accepted(spark, sf001))).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k].total_readings == want[k].total_readings and got[k].anomalies == want[k].anomalies


def test_incremental_marts_equal_full_rebuild(spark, sf001):
    raw = read_table(spark, sf001, "raw_readings")
    hist_root, state_root = work_path(spark, "hist"), work_path(spark, "state")
    batches = incremental.weekly_batches(raw)
    for bid, b in batches:
        incremental.merge_history_batch(spark, hist_root, bid, b)
        incremental.merge_state_batch(spark, state_root, bid, b)
    bid, b = batches[0]
    assert not incremental.merge_history_batch(spark, hist_root, bid, b)
    full_hist = marts.container_history(marts.sensor_clean(raw))
    got_hist = incremental.read_history_mart(spark, hist_root)
    exact = ["container_id", "commodity_type", "max_temperature", "min_temperature", "total_readings"]
    assert got_hist.select(*exact).exceptAll(full_hist.select(*exact)).count() == 0
    assert got_hist.count() == full_hist.count()
    full_state = state.container_state(raw)
    got_state = incremental.read_state_table(spark, state_root)
    keys = ["container_id", "commodity_type", "latest_reading_ts", "current_temperature_c", "total_valid_readings"]
    assert got_state.select(*keys).exceptAll(full_state.select(*keys)).count() == 0


def test_mart_build_twice_gives_same_tables(spark, sf001):
    raw = read_table(spark, sf001, "raw_readings")
    prices = read_table(spark, sf001, "commodity_prices")
    root = work_path(spark, "marts")
    first = {r.relation: r.row_count for r in jobs.mart_build(spark, raw, prices, root).collect()}
    second = {r.relation: r.row_count for r in jobs.mart_build(spark, raw, prices, root).collect()}
    assert first == second
    assert first["stg_sensor_data"] == raw.count()
    assert first["mart_sensor_pricing"] == marts.sensor_pricing(marts.sensor_clean(raw), prices).count()
    stored = jobs.read_mart(spark, root, "mart_commodity_summary")
    want = marts.commodity_summary(marts.sensor_clean(raw))
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0


def test_merge_into_raw_is_idempotent(spark, sf001):
    raw = read_table(spark, sf001, "raw_readings")
    path = work_path(spark, "raw_copy")
    raw.write.parquet(path)
    source = _batch_accepted(spark, sf001).select(*READING_COLUMNS)
    added = jobs.merge_into_raw(spark, path, source)
    assert added > 0
    assert jobs.merge_into_raw(spark, path, source) == 0
    assert spark.read.parquet(path).count() == raw.count() + added


def test_spoilage_as_of_daily_matches_recompute(spark, sf001):
    from frostline.operators import spoilage
    from frostline.operators.replay import spoilage_as_of_daily

    raw = read_table(spark, sf001, "raw_readings")
    rules = read_table(spark, sf001, "spoilage_reference")
    replay = spoilage_as_of_daily(raw, rules)
    days = sorted(r.as_of_date for r in replay.select("as_of_date").distinct().collect())
    assert days == [days[0] + dt.timedelta(days=i) for i in range(len(days))]
    cols = ["container_id", "commodity_type", "hours_elapsed", "spoilage_pct", "risk_level"]
    for day in (days[0], days[len(days) // 2], days[-1]):
        cutoff = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        want = spoilage.time_to_spoilage(state.container_state(raw.where(F.col("timestamp") < F.lit(cutoff))), rules)
        got = replay.where(F.col("as_of_date") == F.lit(day)).select(*cols)
        rounded = [F.round("hours_elapsed", 6).alias("hours_elapsed")]
        g = got.select("container_id", "commodity_type", *rounded, "spoilage_pct", "risk_level")
        w = want.select("container_id", "commodity_type", *rounded, "spoilage_pct", "risk_level")
        assert g.exceptAll(w).count() == 0 and w.exceptAll(g).count() == 0


def test_range_validation_and_csv_ingest_write_both_tables(spark, sf001):
    raw = read_table(spark, sf001, "raw_readings")
    root = work_path(spark, "range")
    quarantine = jobs.range_validation(spark, raw, f"{root}/q", f"{root}/c")
    clean = spark.read.parquet(f"{root}/c")
    assert quarantine.count() + clean.count() == raw.count()
    lines = read_table(spark, sf001, "sensor_csv_lines")
    root = work_path(spark, "csv")
    parsed = jobs.csv_ingest(spark, lines, f"{root}/raw", f"{root}/rej")
    accepted = parsed.where("status = 'accepted'").count()
    assert spark.read.parquet(f"{root}/raw").count() == accepted
    assert spark.read.parquet(f"{root}/rej").count() == parsed.count() - accepted


def test_risk_tier_changes_brute_force(spark, sf001):
    from frostline.operators.replay import risk_tier_changes, spoilage_as_of_daily

    daily = spoilage_as_of_daily(read_table(spark, sf001, "raw_readings"), read_table(spark, sf001, "spoilage_reference"))
    rows = daily.collect()
    by = {(r.container_id, r.as_of_date): r.risk_level for r in rows}
    want = sorted(
        (r.container_id, r.as_of_date, by[(r.container_id, r.as_of_date - dt.timedelta(days=1))], r.risk_level)
        for r in rows
        if (r.container_id, r.as_of_date - dt.timedelta(days=1)) in by
        and by[(r.container_id, r.as_of_date - dt.timedelta(days=1))] != r.risk_level
    )
    got = sorted(
        (r.container_id, r.as_of_date, r.previous_risk_level, r.risk_level)
        for r in risk_tier_changes(daily).collect()
    )
    assert got == want and got


def test_nightly_refresh_second_run_lands_nothing(spark, sf001):
    folder = _mirror(spark, sf001)
    root = work_path(spark, "nightly")
    paths = jobs.NightlyPaths(
        topic_checkpoint=f"{root}/cp",
        raw=f"{root}/landed",
        rejects=f"{root}/rejects",
        marts=f"{root}/marts",
        state=f"{root}/state",
        spoilage=f"{root}/spoilage",
        arbitrage=f"{root}/arbitrage",
    )
    tables = [read_table(spark, sf001, n) for n in ("raw_readings", "commodity_prices", "spoilage_reference", "container_metadata", "market_price_data")]

    def run():
        report = jobs.nightly_refresh(spark, topic_mirror_stream(spark, folder), *tables, paths)
        return {r.stage: (r.status, r.rows_written) for r in report.collect()}

    first, second = run(), run()
    assert all(status == "ok" for status, _ in first.values())
    assert first["ingest"][1] == _batch_accepted(spark, sf001).count()
    assert second["ingest"] == ("ok", 0)
    assert {k: v for k, v in first.items() if k != "ingest"} == {k: v for k, v in second.items() if k != "ingest"}


def test_nightly_refresh_stops_at_the_first_failure(spark, sf001):
    folder = _mirror(spark, sf001)
    root = work_path(spark, "nightly_fail")
    paths = jobs.NightlyPaths(f"{root}/cp", f"{root}/landed", f"{root}/rej", f"{root}/marts", f"{root}/state", f"{root}/sp", f"{root}/arb")
    raw = read_table(spark, sf001, "raw_readings")
    broken_prices = read_table(spark, sf001, "commodity_prices").select("commodity_type")  # no price column
    report = jobs.nightly_refresh(
        spark, topic_mirror_stream(spark, folder), raw, broken_prices,
        read_table(spark, sf001, "spoilage_reference"), read_table(spark, sf001, "container_metadata"),
        read_table(spark, sf001, "market_price_data"), paths,
    )
    got = [(r.stage, r.status, r.rows_written) for r in report.orderBy("stage_order").collect()]
    assert got[0][1] == "ok" and got[1][:2] == ("mart_build", "failed")
    assert [s for _, s, _ in got[2:]] == ["skipped"] * 3 and all(n is None for *_, n in got[1:])


def test_command_line(spark, sf001, tmp_path):
    from frostline.__main__ import main

    out = str(tmp_path / "summary")
    assert main(["query", "commodity_summary", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == marts.commodity_summary(marts.sensor_clean(read_table(spark, sf001, "raw_readings"))).count()
    folder = _mirror(spark, sf001)
    assert main(["nightly", "--tables", sf001, "--root", work_path(spark, "cli"), "--topic-folder", folder]) == 0


def test_stream_state_has_no_more_partitions_than_the_machines_use(spark, sf001):
    root, usual = work_path(spark, "few_partitions"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        records = topic_mirror_stream(spark, _mirror(spark, sf001, 1))
        live.start_commodity_summary(spark, records, f"{root}/table", f"{root}/cp").awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    partitions = [name for name in os.listdir(f"{root}/cp/state/0") if name.isdigit()]
    assert len(partitions) == max(LEAST_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
