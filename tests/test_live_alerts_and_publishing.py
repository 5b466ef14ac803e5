"""Excursion notifications and continuous publishing: any cut into batches, and restarts."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from frostline.schemas import READING, READING_COLUMNS, TOPIC_RECORD
from frostline.session import work_path
from frostline.sources import messages
from frostline.sources.tables import read_table
from frostline.streaming.excursions import start_excursion_alerts
from frostline.streaming.publish import start_publishing
from frostline.streaming.sources import topic_mirror_stream
from tests.builders import T0, rules_df


def _made_up_records(n=400):
    """Invented telemetry of three containers: late, tied and resent readings, some without a rule."""
    draw = random.Random(7)
    rows = []
    for i in range(n):
        published = T0 + dt.timedelta(seconds=30 * i)
        happened = published - dt.timedelta(seconds=draw.choice([0, 0, 0, 60, 600, -3600]))
        payload = {
            "timestamp": happened.isoformat(), "container_id": f"C{draw.choice([1, 1, 2, 3])}",
            "commodity_type": draw.choice(["Dairy"] * 9 + ["Unknown"]), "temperature_c": draw.choice([1, 3, 3.5, 6, 9.25, -4, None]),
            "humidity_pct": 80, "gps_lat": 0, "gps_lon": 0, "reading_id": str(i), "anomaly": False,
        }
        value = rows[-1][3] if rows and draw.random() < 0.1 else json.dumps(payload).encode()
        rows.append((i % 2, i // 2, published, value))
    return rows


def _expected(records, low, high):
    latest, episodes, out = {}, {}, []
    for partition, offset, published, value in sorted(records, key=lambda r: (r[2], r[0], r[1])):
        r = json.loads(value)
        t, container = r["temperature_c"], r["container_id"]
        if r["commodity_type"] != "Dairy" or t is None:
            continue
        at = min(dt.datetime.fromisoformat(r["timestamp"]), published)
        if container in latest and at <= latest[container]:
            continue
        latest[container] = at
        beyond = max(t - high, low - t)
        if beyond > 0:
            opened, peak = episodes.get(container, (None, beyond))
            episodes[container] = (opened or at, max(peak, beyond))
            event = None if opened else "opened"
        else:
            event = "closed" if container in episodes else None
        if event:
            opened, peak = episodes[container]
            out.append((partition, offset, container, event, at, opened, "Dairy", float(t), float(peak)))
        if event == "closed":
            del episodes[container]
    return out


@pytest.mark.parametrize("cuts", [[], [1, 150, 151, 290]])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, cuts):
    records = _made_up_records()
    rules = rules_df(spark, [("Dairy", 2.0, 4.0, 70.0, 90.0, 500.0, 0.1, 0.01)])
    folder, root = work_path(spark, "alert_topic"), work_path(spark, "alerts")
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(records)])):
        spark.createDataFrame(records[a:b], TOPIC_RECORD).coalesce(1).write.parquet(f"{folder}/c{i}")
        if i % 2 or b == len(records):  # a new run for every other file, two files in most runs
            start_excursion_alerts(topic_mirror_stream(spark, folder + "/*", 1), rules, f"{root}/sent", f"{root}/cp").awaitTermination()
    sent = spark.read.parquet(f"{root}/sent").withColumns({c: F.unix_micros(c) for c in ("event_ts", "opened_ts")})
    micros = [(*r[:4], *(round(t.timestamp() * 1_000_000) for t in r[4:6]), *r[6:]) for r in _expected(records, 2.0, 4.0)]
    assert sorted(map(tuple, sent.collect())) == sorted(micros)
    assert {r[3] for r in micros} == {"opened", "closed"}


def test_published_readings_decode_to_what_was_stored(spark, odd):
    readings = read_table(spark, odd, "raw_readings")
    stored, root = work_path(spark, "stored"), work_path(spark, "published")
    for i in range(4):
        # New readings arrive between runs, and one run finds none.
        if i != 2:
            readings.where(F.pmod(F.xxhash64("reading_id", "timestamp"), F.lit(4)).isin([i] if i != 3 else [2, 3])).write.mode("append").parquet(stored)
        start_publishing(spark.readStream.schema(READING).parquet(stored), f"{root}/topic", f"{root}/cp", 3, available_now=True).awaitTermination()
    topic = spark.read.parquet(f"{root}/topic")
    assert topic.where("key is not null").count() == 0
    offsets = topic.groupBy("topic_partition").agg(
        F.min("topic_offset"), F.max("topic_offset") + 1, F.count("*"), F.count_distinct("topic_offset")
    ).collect()
    assert len(offsets) == 3 and all(r[1] == 0 and r[2] == r[3] == r[4] for r in offsets)
    decoded = messages.decode_messages(topic)
    assert decoded.where("status != 'accepted'").count() == 0
    back = decoded.select(*READING_COLUMNS)
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_publish_and_alerts_commands(spark, odd):
    from frostline.__main__ import main

    readings, root = work_path(spark, "cli_readings"), work_path(spark, "cli")
    read_table(spark, odd, "raw_readings").write.parquet(readings)
    assert main(["publish", "--readings", readings, "--root", f"{root}/p", "--until-caught-up"]) == 2
    common = ["--topic-folder", f"{root}/topic", "--until-caught-up"]
    assert main(["publish", "--readings", readings, "--root", f"{root}/p", *common]) == 0
    assert spark.read.parquet(f"{root}/topic").count() == spark.read.parquet(readings).count()
    assert main(["alerts", "--tables", odd, "--root", f"{root}/a", *common]) == 0
    assert spark.read.parquet(f"{root}/a/sent").where("event = 'opened'").count() > 0
