"""Payloads that look almost like one JSON object, and ordered work on busy containers."""

import json
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from frostline.operators.sequences import temperature_rolling_mean
from frostline.sources.messages import decode_messages
from frostline.sources.tables import read_if_present
from frostline.streaming.state import start_watermarked_window_counts

# Made-up reading for these tests.
READING = {
    "timestamp": "2026-03-02T10:00:00+00:00",
    "container_id": "TEST0000001",
    "commodity_type": "Dairy",
    "temperature_c": 4.5,
    "humidity_pct": 80.0,
    "gps_lat": 1.0,
    "gps_lon": 2.0,
    "reading_id": "r1",
    "anomaly": False,
}


def test_payload_is_exactly_one_object(spark):
    text = json.dumps(READING)
    cases = {
        text: "accepted",
        text + "\n": "accepted",
        "\t" + text + "\r\n": "accepted",
        text[:-1] + ', "extra": 1, "extra": 2}': "accepted",
        text + text: "invalid_json",
        text + ", " + text: "invalid_json",
        text + " oops }": "invalid_json",
        text + "}": "invalid_json",
        text + "]": "invalid_json",
        text + ', "end of payload"': "invalid_json",
        f"[{text}]": "invalid_json",
        "{}": "missing_key",
        "null": "invalid_json",
        "": "invalid_json",
    }
    rows = [(0, i, datetime(2026, 3, 2, 11), bytearray(t.encode())) for i, t in enumerate(cases)]
    schema = "topic_partition int, topic_offset bigint, published_at timestamp, value binary"
    found = decode_messages(spark.createDataFrame(rows, schema)).select("topic_offset", "status").collect()
    status = {r["topic_offset"]: r["status"] for r in found}
    assert {t: status[i] for i, t in enumerate(cases)} == cases


def test_numbers_of_every_form_are_read_without_a_search_for_each_key(spark):
    numbers = ["1", "-0.5", "1e3", "1E-7", "9007199254740993", "0.30000000000000004", "12345678901234567890123", "5e-324", "1e400", '"1.5"']
    texts = [json.dumps(READING).replace("4.5", number) for number in numbers]
    rows = [(0, i, None, text.encode()) for i, text in enumerate(texts)]
    records = spark.createDataFrame(rows, "topic_partition int, topic_offset long, published_at timestamp, value binary")
    decoded = decode_messages(records)
    found = {r["topic_offset"]: r["temperature_c"] for r in decoded.collect()}
    assert [found[i] for i in range(len(numbers))] == [float(number.strip('"')) for number in numbers]
    assert "$[0]." not in decoded._jdf.queryExecution().optimizedPlan().toString()


def test_watermark_ignores_clocks_that_run_ahead(spark, tmp_path):
    begin = datetime(2026, 3, 2)
    schema = "topic_partition int, topic_offset bigint, published_at timestamp, value binary"
    source = str(tmp_path / "topic")
    for hour in range(8):
        published = begin + timedelta(hours=hour, minutes=30)
        stamps = [published, published + timedelta(hours=8)]
        rows = [
            (0, 2 * hour + i, published, bytearray(json.dumps({**READING, "timestamp": t.strftime("%Y-%m-%dT%H:%M:%S+00:00")}).encode()))
            for i, t in enumerate(stamps)
        ]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        time.sleep(0.01)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
    out = str(tmp_path / "out")
    start_watermarked_window_counts(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
    closed = spark.read.parquet(out).agg(F.count("*"), F.min("readings")).first()
    # The last two windows are still open when the records end.
    assert tuple(closed) == (6, 2)


def test_rolling_mean_of_a_busy_hour(spark):
    n = 40_000
    readings = spark.range(n).selectExpr(
        "'TEST0000001' AS container_id",
        "timestamp_micros(1772445600000000 + id * 90000) AS timestamp",
        "cast(id AS string) AS reading_id",
        "cast(id % 7 AS double) / 10 AS temperature_c",
    )
    began = time.time()
    last = temperature_rolling_mean(readings).orderBy(F.desc("timestamp")).first()
    assert time.time() - began < 60
    assert last["rolling_count_1h"] == n
    assert abs(last["rolling_mean_1h"] - sum(i % 7 for i in range(n)) / 10 / n) < 1e-12


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none"), "a int") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"made-up text, not a Parquet file")
    table = read_if_present(spark, str(tmp_path / "broken"), "a int")
    try:
        table.count()
    except Exception:
        return
    raise AssertionError("a broken table was read as if it were empty")
