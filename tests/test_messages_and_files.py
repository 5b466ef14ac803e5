"""Decoding and encoding topic records, parsing CSV lines, and exact file round trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from frostline.schemas import READING_COLUMNS, TOPIC_RECORD
from frostline.session import work_path
from frostline.sources import files, messages
from frostline.streaming.sources import csv_export_stream
from tests.builders import at, reading, readings_df

# Payloads below are made up for the test, in the two device encodings plus broken variants.
FILE_STYLE = (
    b'{"timestamp": "2024-01-01T00:00:00+00:00", "container_id": "TEST0000001", '
    b'"commodity_type": "Dairy", "temperature_c": 3.25, "humidity_pct": 80.5, "gps_lat": 10.5, '
    b'"gps_lon": 20.25, "reading_id": "00000000-0000-4000-8000-000000000001", "anomaly": false}'
)
TRIAL_STYLE = (
    b'{"timestamp": "2024-01-01 08:00:02", "container_id": "A001", "commodity_type": "Apple", '
    b'"temperature_c": 4.5, "humidity_pct": 82, "gps_lat": 25.125, "reading_id": 123456, "anomaly": 1}'
)


def _records(spark, values):
    now = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(0, i, now, v) for i, v in enumerate(values)], TOPIC_RECORD)


def test_decode_both_encodings(spark):
    out = {r.topic_offset: r for r in messages.decode_messages(_records(spark, [FILE_STYLE, TRIAL_STYLE])).collect()}
    a, b = out[0], out[1]
    assert a.status == b.status == "accepted"
    assert a.timestamp.timestamp() == dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp()
    assert b.timestamp.timestamp() == dt.datetime(2024, 1, 1, 8, 0, 2, tzinfo=dt.timezone.utc).timestamp()
    assert (a.container_id, a.temperature_c, a.gps_lon, a.anomaly) == ("TEST0000001", 3.25, 20.25, False)
    assert (b.gps_lon, b.reading_id, b.anomaly, b.humidity_pct) == (None, "123456", True, 82.0)


def test_decode_zone_parameter(spark):
    df = messages.decode_messages(_records(spark, [TRIAL_STYLE]), zone="Asia/Shanghai")
    utc = df.select(F.unix_micros("timestamp")).first()[0]
    assert utc == int(dt.datetime(2024, 1, 1, 0, 0, 2, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_decode_reasons(spark):
    values = [
        FILE_STYLE[:60],
        FILE_STYLE.replace(b'"container_id": "TEST0000001", ', b""),
        FILE_STYLE.replace(b"3.25", b'"warm"'),
        FILE_STYLE.replace(b"3.25", b'""'),
        FILE_STYLE.replace(b"3.25", b'"3.5"'),
        FILE_STYLE.replace(b"false", b'"TRUE"'),
        FILE_STYLE.replace(b"3.25", b"null"),
        b"[]",
        b"null",
        b"",
        None,
        b"\xff\xfe{}",
        FILE_STYLE.replace(b'"gps_lon": 20.25, ', b""),
        FILE_STYLE.replace(b'"anomaly": false', b'"anomaly": false, "extra": "' + b"x" * 20000 + b'"'),
        FILE_STYLE.replace(b'"Dairy"', b"7"),
        FILE_STYLE.replace(b'"timestamp"', b'"Timestamp"'),
    ]
    got = [
        (r.status, r.field, r.temperature_c)
        for r in messages.decode_messages(_records(spark, values)).orderBy("topic_offset").collect()
    ]
    assert got == [
        ("invalid_json", None, None),
        ("missing_key", "container_id", None),
        ("bad_value", "temperature_c", None),
        ("bad_value", "temperature_c", None),
        ("accepted", None, 3.5),
        ("accepted", None, 3.25),
        ("accepted", None, None),
        ("invalid_json", None, None),
        ("invalid_json", None, None),
        ("invalid_json", None, None),
        ("invalid_json", None, None),
        ("invalid_utf8", None, None),
        ("accepted", None, 3.25),
        ("accepted", None, 3.25),
        ("bad_value", "commodity_type", None),
        ("missing_key", "timestamp", None),
    ]


def test_accepted_plus_rejected_is_input(spark, sf001):
    from frostline.sources.tables import read_table

    recs = read_table(spark, sf001, "sensor_messages")
    decoded = messages.decode_messages(recs)
    n_acc = messages.accepted_readings(decoded).count()
    n_rej = messages.rejected_records(decoded).count()
    assert n_acc + n_rej == recs.count()


def test_encode_then_decode_is_identity(spark, odd):
    from frostline.sources.tables import read_table

    raw = read_table(spark, odd, "raw_readings")
    encoded = messages.encode_readings(raw).select(F.col("value").cast("binary").alias("value"))
    recs = encoded.select(
        F.lit(0).alias("topic_partition"),
        F.monotonically_increasing_id().alias("topic_offset"),
        F.current_timestamp().alias("published_at"),
        "value",
    )
    decoded = messages.decode_messages(recs)
    assert decoded.where("status != 'accepted'").count() == 0
    back = messages.accepted_readings(decoded, with_position=False)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _odd_text_rows(spark):
    # Made-up readings whose text needs quoting or escaping, plus NULLs and a repeat.
    rows = [
        reading(at(0.000001), cid=" padded ", com='comma, "quote"', rid="r1"),
        reading(at(1), cid="line\nbreak", com="Ørn Ünïcödé", t=-273.15, rid="r2"),
        reading(at(1), cid="line\nbreak", com="Ørn Ünïcödé", t=-273.15, rid="r2"),
        reading(None, cid=None, com=None, t=None, h=None, lat=None, lon=None, rid=None, anomaly=None),
        reading(at(2), com="back\\slash", t=0.1 + 0.2, rid="r3"),
    ]
    return readings_df(spark, rows)


def test_csv_round_trip_exact(spark):
    raw = _odd_text_rows(spark)
    path = work_path(spark, "csv_test")
    files.write_readings_csv(raw, path)
    files.write_readings_csv(raw, path)
    back = files.read_readings_csv(spark, path)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_json_round_trips_exact(spark):
    raw = _odd_text_rows(spark)
    lines, arrays = work_path(spark, "jl"), work_path(spark, "ja")
    files.write_readings_json_lines(raw, lines)
    files.write_readings_json_array(raw.repartition(2), arrays)
    for back in (files.read_readings_json(spark, lines), files.read_readings_json(spark, arrays, array_files=True)):
        assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    text = "".join(open(os.path.join(arrays, f)).read() for f in os.listdir(arrays) if f.endswith(".txt"))
    assert text.lstrip().startswith("[")


def test_partitioned_write_prunes_and_overwrites_only_written_dates(spark):
    raw = _odd_text_rows(spark)
    path = work_path(spark, "by_date")
    files.write_readings_partitioned(raw, path)
    files.write_readings_partitioned(raw, path)
    back = files.read_readings_partitioned(spark, path)
    assert back.select(*READING_COLUMNS).exceptAll(raw).count() == 0
    assert raw.exceptAll(back.select(*READING_COLUMNS)).count() == 0
    plan = back.where(F.col("reading_date") == dt.date(2026, 3, 2))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(reading_date" in plan
    # Rewriting one date replaces that date only; the NULL-date partition stays.
    files.write_readings_partitioned(raw.where(F.col("reading_id") == "r3"), path)
    after = files.read_readings_partitioned(spark, path)
    assert after.count() == 2
    assert after.where(F.col("reading_date").isNull()).count() == 1


def test_many_export_folders_are_listed_in_few_tasks(spark, tmp_path):
    slots = spark.sparkContext.defaultParallelism
    for i in range(max(40, 6 * slots)):
        (tmp_path / f"day={i}").mkdir()
        (tmp_path / f"day={i}" / "readings.csv").write_text("x,y\n")
    spark.sparkContext.setJobGroup("listing", "list export folders")
    try:
        csv_export_stream(spark, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 4 * slots


def test_differing_rows_count_repeats_in_one_shuffle_of_each_row(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "n int, t string")
    right = spark.createDataFrame([(3, "c"), (1, "a"), (2, None), (4, None)], "n int, t string")
    assert files.differing_rows(left, right) == 2
    assert files.differing_rows(left, left.orderBy("n")) == 0
    assert files.differing_rows(left.limit(0), right.limit(0)) == 0
