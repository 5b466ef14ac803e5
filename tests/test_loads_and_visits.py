"""Loads and market visits on made-up tracks: bucket edges, the date line and the poles."""

import math
import random

import pytest

from frostline.functions.timecols import MICROS_PER_HOUR
from frostline.operators import replay
from frostline.operators.loads import load_spoilage
from frostline.operators.visits import market_visits
from frostline.sources.tables import read_table
from tests.builders import at, markets_df, reading, readings_df, rules_df

PLACES = {"M1": (0.0, 179.9), "M2": (89.9, 10.0), "M3": (-90.0, 0.0), "M4": (52.0, 4.0), "M5": (52.1, 4.2), "M6": (10.0, -180.0)}


def _km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("radius", [5.0, 50.0, 3000.0, 30000.0])
def test_visits_equal_brute_force_everywhere_on_the_globe(spark, radius):
    draw = random.Random(int(radius))
    rows = []
    for c in range(6):
        hours = 0.0
        for _ in range(60):
            hours += draw.choice([0, 0.01, 0.3, 1, 30])
            lat, lon = draw.choice(list(PLACES.values()))
            lat, lon = lat + draw.gauss(0, 0.3), lon + draw.gauss(0, 0.3)
            if draw.random() < 0.2:
                lon += 360 * draw.choice([-1, 1])
            rows.append(reading(at(hours), f"C{c}", lat=lat, lon=lon, rid=f"{len(rows):05d}"))
    rows += [reading(at(1), "C0", lat=0.0, lon=0.0), reading(at(1), "C0", lat=None, lon=1.0), reading(None, "C0", lat=52.0, lon=4.0)]
    markets = [(m, m, com, 1.0, 1.0, 1.0, *p) for m, p in PLACES.items() for com in ("Dairy", "Meat")]
    markets += [("M1", "M1", "Fish", 1.0, 1.0, 1.0, -30.0, 60.0), ("M7", "M7", "Fish", 1.0, 1.0, 1.0, 1.0, None)]

    want = []
    positions = [(m, [x[6:] for x in markets if x[0] == m]) for m in PLACES]
    for c in {r[1] for r in rows}:
        track = sorted(
            (r for r in rows if r[1] == c and r[0] and r[5] is not None and (r[5] or r[6])), key=lambda r: (r[0], r[7] or "", r[5], r[6])
        )
        for market, places in positions:
            run = []
            for r in [*track, None]:
                km = min(_km(r[5:7], p) for p in places) if r else math.inf
                if km <= radius:
                    run.append((r[0], km))
                elif run:
                    want.append((c, market, run[0][0], len(run), round(min(k for _, k in run), 6)))
                    run = []
    found = market_visits(readings_df(spark, rows), markets_df(spark, markets), radius).collect()
    got = [(r.container_id, r.market_id, r.arrived_ts.astimezone(at(0).tzinfo), r.fixes, round(r.closest_km, 6)) for r in found]
    assert sorted(got) == sorted(want) and want


@pytest.mark.parametrize("job", [load_spoilage, market_visits])
def test_bucket_width_makes_no_difference(spark, odd, job):
    raw = read_table(spark, odd, "raw_readings")
    other = read_table(spark, odd, "spoilage_reference" if job is load_spoilage else "market_price_data")
    exact = ["hours_elapsed", "risk_level"] if job is load_spoilage else ["arrived_ts", "left_ts", "fixes", "market_id"]
    results = [
        sorted(map(tuple, job(raw, other, bucket_micros=width).select("container_id", *exact).collect()), key=str)
        for width in (MICROS_PER_HOUR // 60, MICROS_PER_HOUR, 10**6 * MICROS_PER_HOUR)
    ]
    assert results[0] == results[1] == results[2] and results[0]


def test_a_commodity_that_returns_is_a_new_load(spark):
    rules = rules_df(spark, [(c, 0.0, 5.0, 70.0, 90.0, 100.0, 0.1, 0.01) for c in ("Dairy", "Meat")])
    cargo = ["Dairy", "Dairy", "dairy", "Dairy", "Meat", None, "Meat", "Dairy"]
    rows = [reading(at(i * 0.7), com=com) for i, com in enumerate(cargo)]
    found = load_spoilage(readings_df(spark, rows), rules).orderBy("load_no").collect()
    assert [(r.load_no, r.commodity_type, r.readings, round(r.spoilage_pct, 2)) for r in found] == [
        (1, "Dairy", 3, 2.1), (2, "Meat", 2, 1.4), (3, "Dairy", 1, 0.0),
    ]
    assert load_spoilage(readings_df(spark, []), rules).collect() == []


def test_recommendation_history_works_out_each_distance_once(spark, sf001):
    names = ("raw_readings", "spoilage_reference", "container_metadata", "market_price_data")
    history = replay.recommendation_history(*(read_table(spark, sf001, n) for n in names))
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ASIN(") == 1
