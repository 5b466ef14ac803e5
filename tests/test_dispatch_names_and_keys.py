"""Waiting plans, name repair and payload keys against plain Python, on rows made up for the tests."""

import json
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from frostline.operators import dispatch
from frostline.operators.arbitrage import market_economics
from frostline.operators.dispatch import dispatch_delay_plan
from frostline.operators.names import repair_names
from frostline.sources.messages import message_key_profile
from tests.builders import at, reading, readings_df

OFFER = """container_id string, market_id string, distance_km double, avg_transport_speed_kmh double, spoilage_pct double,
remaining_shelf_life_hours double, price_per_unit double, transport_cost_per_unit_per_km double, quantity_units double"""


def _profit(row, wait):
    _, _, km, speed, spoilage, left, price, cost, units = row
    if speed == 0 or left == 0 or price is None:
        return None
    arrived = min(100.0, spoilage + 100.0 * (km / speed + wait) / left)
    return price * max(0.0, 1.0 - arrived / 100.0) * units - km * cost * units


@pytest.mark.parametrize("seed", range(3))
def test_waiting_plan_equals_recomputed_profits(spark, seed):
    draw = random.Random(seed)
    rows = []
    for c in range(12):
        spoilage, left = draw.choice([0.0, 40.0, 99.0, 100.0]), draw.choice([0.0, 10.0, 300.0])
        for m in range(draw.choice([1, 4, 25])):
            units = -5.0 if c == 3 and m % 2 else 10.0
            price = draw.choice([None, 0.0, 5.0, draw.uniform(1, 50)])
            rows.append((f"C{c}", f"M{m // 2:02d}", draw.choice([0.0, draw.uniform(1, 900)]), draw.choice([0.0, 40.0, 80.0, 80.0]), spoilage, left, price, 0.01, units))
    economics = market_economics(spark.createDataFrame(rows + rows[:5], OFFER))
    plans = {}
    for r in dispatch_delay_plan(economics).collect():
        plans.setdefault(r.container_id, []).append(r)
    assert set(plans) == {r[0] for r in rows if _profit(r, 0) is not None} and max(map(len, plans.values())) > 1
    for container, plan in plans.items():
        plan.sort(key=lambda r: r.span_no)
        assert [r.span_no for r in plan] == list(range(1, len(plan) + 1)) and plan[0].wait_from_hours == 0
        assert [r.wait_until_hours for r in plan] == [r.wait_from_hours for r in plan[1:]] + [None]
        assert all(a.market_id != b.market_id for a, b in zip(plan, plan[1:]))
        offers = [r for r in rows if r[0] == container and _profit(r, 0) is not None]
        for span in plan:
            assert span.profit == pytest.approx(max(_profit(r, span.wait_from_hours) for r in offers), abs=1e-6)
            until = span.wait_until_hours or span.wait_from_hours + 1000
            for wait in np.linspace(span.wait_from_hours, until, 9)[1:-1]:
                best = max(_profit(r, wait) for r in offers)
                ahead = {r[1] for r in offers if _profit(r, wait) >= best - 1e-9}
                assert span.market_id == min(ahead) or until - span.wait_from_hours < 1e-6


def test_names_are_repaired_only_when_one_known_name_fits(spark):
    known = ["ABCD1", "Twin", "TWIN", "Ünit 7", None, "ABCD1"]
    landed = {
        "abcd1": "ABCD1", " ABCD1\t": "ABCD1", "  abcd1": "ABCD1", "ABCD1": "ABCD1", "twin": "twin", "Twin": "Twin",
        "ÜNIT 7": "Ünit 7", "ünit  7": "ünit  7", "junk": "junk", "": "", None: None,
    }
    rows = [reading(at(i), name, name, rid=str(i)) for i, name in enumerate(landed)] * 2
    containers = spark.createDataFrame([(n,) for n in known], "container_id string")
    commodities = spark.createDataFrame([("Dairy",), ("JUNK",)], "commodity_type string")
    out = repair_names(readings_df(spark, rows), containers, commodities)
    found = Counter((r.landed_container_id, r.container_id, r.landed_commodity_type, r.commodity_type) for r in out.collect())
    assert found == {(name, fixed, name, "JUNK" if name == "junk" else name): 2 for name, fixed in landed.items()}
    again = repair_names(out, containers, commodities)
    assert again.where("NOT (container_id <=> landed_container_id AND commodity_type <=> landed_commodity_type)").isEmpty()


def test_payload_keys_and_types(spark):
    values = [
        '{"a": 1, "A": "1", "b c": null, "n": {"a": true}}', '{"a": 2.5e3, "l": [1, 2], "\\u0061x": false}', '{"a": "1"}', "{}",
        '[{"a": 1}]', "null", "", '{"a": 1', '{"a": 123456789012345678901234567890}',
    ]
    kinds = {int: "number", float: "number", str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    want = {}
    for i, value in enumerate(values):
        try:
            payload = json.loads(value)
        except ValueError:
            continue
        for key, item in payload.items() if isinstance(payload, dict) else ():
            want.setdefault((key, kinds[type(item)]), []).append(at(i))
    rows = [(0, i, at(i), value.encode()) for i, value in enumerate(values)] + [(1, 0, at(0), b'{"a": "\xff"}'), (1, 1, at(0), None)]
    records = spark.createDataFrame(rows, "topic_partition int, topic_offset long, published_at timestamp, value binary")
    zone = at(0).tzinfo
    found = {
        (r.key_name, r.value_type): (r.records, r.first_published_at.astimezone(zone), r.last_published_at.astimezone(zone))
        for r in message_key_profile(records).collect()
    }
    assert found == {k: (len(times), min(times), max(times)) for k, times in want.items()}


def test_delay_plans_of_many_containers_need_little_memory():
    n, markets = 2_000, 100
    offer = pa.StructArray.from_arrays(
        [
            pa.array([f"M{i:03d}" for i in range(markets)] * n),
            *(pa.array(np.tile(column, n)) for column in (np.arange(100.0), -np.arange(100.0), np.full(100, -5.0), np.full(100, 9.0))),
        ],
        ["market_id", "sloped", "slope", "level", "worth"],
    )
    offers = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * markets), offer)
    tracemalloc.start()
    try:
        plans = dispatch._plans(offers)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(plans) == n and plans[0].as_py()[0]["market_id"] == "M099"
    # The offers taken out as Python objects would be over 50 MB.
    assert peak < 20_000_000
