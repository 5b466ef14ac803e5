"""Bucketed sequence jobs against brute-force Python, and sketch error bounds."""

import math
import random

import pytest

from frostline.operators import sequences, sketches
from tests.builders import at, reading, readings_df, rules_df

RULE = ("Dairy", 1.0, 4.0, 70.0, 85.0, 240.0, 0.1, 0.02)


def _rows(seed=5):
    """Made-up readings: one busy container crossing many hour buckets, ties, repeats, gaps."""
    rnd = random.Random(seed)
    rows = []
    for cid, n, spread in [("HOT", 400, 30.0), ("C2", 40, 60.0), ("C3", 3, 2.0)]:
        for i in range(n):
            h = round(rnd.uniform(0, spread), 3)
            rid = None if i % 17 == 0 else f"r{rnd.randint(0, 50):03d}"
            t = round(rnd.uniform(-1, 8), 2)
            lat, lon = round(rnd.uniform(-1, 1), 3), round(rnd.uniform(-1, 1), 3)
            rows.append(reading(at(h), cid=cid, t=t, lat=lat, lon=lon, rid=rid))
        rows.append(rows[-1])
        rows.append(reading(at(spread + 20), cid=cid, t=9.0, rid="late"))
    return rows


def _ordered(rows, key):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    return {c: sorted(v, key=key) for c, v in groups.items()}


def _nf(x):
    return (x is not None, x if x is not None else "")


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, x)))


def _hours(a, b):
    return (b - a).total_seconds() / 3600


def test_silence_gaps_brute_force(spark):
    rows = _rows()
    got = sorted(
        (r.container_id, r.gap_start.timestamp(), round(r.gap_hours, 9))
        for r in sequences.sensor_silence_gaps(readings_df(spark, rows)).collect()
    )
    want = []
    for cid, rs in _ordered(rows, lambda r: r[0]).items():
        ts = sorted({r[0] for r in rs})
        want += [(cid, a.timestamp(), round(_hours(a, b), 9)) for a, b in zip(ts, ts[1:]) if _hours(a, b) > 6]
    assert got == sorted(want) and got


def test_track_and_jumps_brute_force(spark):
    rows = _rows()
    df = readings_df(spark, rows)
    track = {r.container_id: r.track_km for r in sequences.container_track_distance(df).collect()}
    jumps = sequences.gps_jump_outliers(df).count()
    want_jumps = 0
    for cid, rs in _ordered(rows, lambda r: (r[0], _nf(r[7]), r[5], r[6])).items():
        d = [(_hav(a[5], a[6], b[5], b[6]), _hours(a[0], b[0])) for a, b in zip(rs, rs[1:])]
        assert track[cid] == pytest.approx(sum(x for x, _ in d), rel=1e-9)
        want_jumps += sum(1 for x, h in d if (h > 0 and x / h > 100) or (h == 0 and x > 1))
    assert jumps == want_jumps


def test_rolling_mean_brute_force(spark):
    rows = _rows()
    got = sorted(
        (r.container_id, r.timestamp.timestamp(), r.reading_id or "", r.temperature_c, r.rolling_count_1h, round(r.rolling_mean_1h, 9))
        for r in sequences.temperature_rolling_mean(readings_df(spark, rows)).collect()
    )
    want = []
    for r in rows:
        win = [x[3] for x in rows if x[1] == r[1] and 0 <= _hours(x[0], r[0]) < 1]
        want.append((r[1], r[0].timestamp(), r[7] or "", r[3], len(win), round(sum(win) / len(win), 9)))
    assert [g[:5] for g in got] == [w[:5] for w in sorted(want)]
    assert [g[5] for g in got] == pytest.approx([w[5] for w in sorted(want)], rel=1e-9)


def test_excursions_and_time_out_of_band_brute_force(spark):
    rows = _rows()
    df, rules = readings_df(spark, rows), rules_df(spark, [RULE])
    got = sorted(
        (r.container_id, r.start_ts.timestamp(), r.end_ts.timestamp(), r.readings, round(r.peak_deviation_c, 9))
        for r in sequences.excursion_episodes(df, rules).collect()
    )
    oob_hours = {r.container_id: r.out_of_band_hours for r in sequences.time_out_of_band(df, rules).collect()}
    want, want_hours = [], {}
    for cid, rs in _ordered(rows, lambda r: (r[0], _nf(r[7]), r[3])).items():
        run = []
        flags = [(r, r[3] > 4.0 or r[3] < 1.0) for r in rs]
        for r, oob in flags + [(None, False)]:
            if oob:
                run.append(r)
            elif run:
                peak = round(max(max(x[3] - 4, 1 - x[3]) for x in run), 9)
                want.append((cid, run[0][0].timestamp(), run[-1][0].timestamp(), len(run), peak))
                run = []
        want_hours[cid] = sum(_hours(a[0], b[0]) for (a, fa), (b, _) in zip(flags, flags[1:]) if fa)
    assert got == sorted(want)
    assert oob_hours == pytest.approx(want_hours, rel=1e-9)


def test_approximations_within_bounds(spark, sf001):
    from frostline.sources.tables import read_table

    raw = read_table(spark, sf001, "raw_readings")
    approx = {(r.commodity_type, r.day): r.containers for r in sketches.approx_distinct_containers_daily(raw).collect()}
    from pyspark.sql import functions as F

    from frostline.functions.timecols import utc_date

    exact = {
        (r.commodity_type, r.day): r.n
        for r in raw.where("timestamp is not null and container_id is not null")
        .groupBy("commodity_type", utc_date(F.col("timestamp")).alias("day"))
        .agg(F.count_distinct("container_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 20 else 0.05 * n)
    pct = sketches.approx_temperature_percentiles(raw).collect()
    values = {}
    for r in raw.where("temperature_c is not null").select("commodity_type", "temperature_c").collect():
        values.setdefault(r.commodity_type, []).append(r.temperature_c)
    for r in pct:
        vs = sorted(values.get(r.commodity_type, []))
        assert r.n == len(vs)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not vs:
                assert v is None
                continue
            target = math.ceil(p * len(vs))
            lo = vs.index(v) + 1
            hi = len(vs) - vs[::-1].index(v)
            assert lo - 0.01 * len(vs) <= target <= hi + 0.01 * len(vs)


def test_heavy_hitters_exact_counts(spark, sf001):
    from frostline.sources.tables import read_table

    raw = read_table(spark, sf001, "raw_readings")
    top = sketches.heavy_hitter_containers(raw).collect()
    counts = {r.container_id: r["count"] for r in raw.where("container_id is not null").groupBy("container_id").count().collect()}
    assert [r.rank for r in top] == list(range(1, 21))
    assert all(counts[r.container_id] == r.estimated_readings for r in top)
    kth = sorted(counts.values(), reverse=True)[19]
    assert {c for c, n in counts.items() if n > kth} <= {r.container_id for r in top}


@pytest.mark.parametrize(
    "job",
    ["sensor_silence_gaps", "container_track_distance", "gps_jump_outliers", "excursion_episodes", "time_out_of_band"],
)
def test_results_do_not_depend_on_bucket_width(spark, sf001, job):
    from pyspark.sql import functions as F

    from frostline.sources.tables import read_table

    raw = read_table(spark, sf001, "raw_readings")
    rules = read_table(spark, sf001, "spoilage_reference")
    fn = getattr(sequences, job)
    args = (raw, rules) if job in ("excursion_episodes", "time_out_of_band") else (raw,)
    results = []
    for width in (600_000_000, 3_600_000_000, 30 * 86_400_000_000):
        df = fn(*args, bucket_micros=width)
        cols = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
        results.append(df.select(*cols))
    for other in results[1:]:
        assert results[0].exceptAll(other).count() == 0 and other.exceptAll(results[0]).count() == 0


def test_rolling_mean_keeps_readings_of_broken_sensors(spark):
    """Invented readings: every row stays, and each broken one shows only while it is in the window."""
    nan, inf = float("nan"), float("inf")
    temps = [4.0, nan, 6.0, 1e30, 2.0, inf, 3.0, -inf, 1e300, 5.0]
    rows = [reading(at(i * 0.6), t=t, rid=f"{i}") for i, t in enumerate(temps)]
    found = sequences.temperature_rolling_mean(readings_df(spark, rows)).orderBy("timestamp").collect()
    want = [4.0, nan, nan, 5e29, 5e29, inf, inf, -inf, nan, inf]
    assert [repr(round(r.rolling_mean_1h, 9)) for r in found] == [repr(w) for w in want]
    assert [r.rolling_count_1h for r in found] == [1] + [2] * 9
