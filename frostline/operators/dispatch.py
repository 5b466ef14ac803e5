"""How long a container can wait before another market becomes its best one.

Waiting spoils a load at a constant rate until nothing is left to sell. So the profit at a market is
a falling line that ends in a level one (the transport cost), and the best market over time follows
the upper envelope of these lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PLAN_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("span_no", T.IntegerType()),
            T.StructField("wait_from_hours", T.DoubleType()),
            T.StructField("wait_until_hours", T.DoubleType()),
            T.StructField("market_id", T.StringType()),
            T.StructField("profit", T.DoubleType()),
        ]
    )
)


def _envelope(start: np.ndarray, slope: np.ndarray, since: float, until: float):
    """Lines that are highest between two times, as (time, line); of equal lines the first."""
    at, value = since, start + slope * since
    best = np.lexsort((-np.arange(len(start)), slope, value))[-1]
    while at < until:
        yield at, best
        steeper = np.flatnonzero(slope > slope[best])
        if not len(steeper):
            return
        meets = np.maximum((start[best] - start[steeper]) / (slope[steeper] - slope[best]), at)
        at = meets.min()
        first = steeper[meets == at]
        best = first[np.lexsort((-first, slope[first]))[-1]]


def waiting_spans(sloped: np.ndarray, slope: np.ndarray, level: np.ndarray, gains: np.ndarray) -> list[tuple[float, int]]:
    """Start of each span and the offer that is best in it, for offers in order of preference.

    An offer is worth the higher of its two lines; where `gains` is false (a load of negative value),
    the lower.
    """
    turns = (level - sloped)[~gains & (slope != 0)] / slope[~gains & (slope != 0)]
    edges = [0.0, *np.unique(turns[turns > 0]), np.inf]
    spans = []
    for since, until in zip(edges[:-1], edges[1:]):
        middle = since + 1.0 if until == np.inf else (since + until) / 2
        on_slope = gains | (sloped + slope * middle <= level)
        on_level = gains | ~on_slope
        offer = np.concatenate((np.flatnonzero(on_slope), np.flatnonzero(on_level)))
        lines = np.concatenate((sloped[on_slope], level[on_level])), np.concatenate((slope[on_slope], 0 * level[on_level]))
        order = np.argsort(offer, kind="stable")
        spans += [(at, int(offer[order][i])) for at, i in _envelope(lines[0][order], lines[1][order], since, until)]
    return spans


def _plans(offers: pa.Array) -> pa.Array:
    """Spans of each container. Offers stay in Arrow's columns; only one container's are taken out at a time."""
    bounds, columns = offers.offsets.to_pylist(), offers.values
    numbers = [columns.field(c).to_numpy(zero_copy_only=False) for c in ("sloped", "slope", "level", "worth")]
    plans = []
    for start, end in zip(bounds, bounds[1:]):
        markets = columns.field("market_id").slice(start, end - start).to_pylist()
        order = sorted(range(len(markets)), key=markets.__getitem__)
        markets = [markets[i] for i in order]
        sloped, slope, level, worth = (column[start:end][order] for column in numbers)
        spans = waiting_spans(sloped, slope, level, worth >= 0)
        # A span without length gives way to the next; one market's neighbouring spans are one.
        spans = [s for s, after in zip(spans, [*spans[1:], (np.inf, -1)]) if after[0] > s[0]]
        spans = [s for s, before in zip(spans, [None, *spans]) if not before or markets[before[1]] != markets[s[1]]]
        plan = []
        for number, (at, i) in enumerate(spans, 1):
            lines = sloped[i] + slope[i] * at, level[i]
            plan.append(
                {
                    "span_no": number, "wait_from_hours": at, "wait_until_hours": spans[number][0] if number < len(spans) else None,
                    "market_id": markets[i], "profit": max(lines) if worth[i] >= 0 else min(lines),
                }
            )
        plans.append(plan)
    return pa.array(plans, to_arrow_type(PLAN_TYPE))


@F.arrow_udf(PLAN_TYPE)
def _plan(offers: pa.Array) -> pa.Array:
    return _plans(offers)


def dispatch_delay_plan(economics: DataFrame) -> DataFrame:
    """Best market of every container by hours of waiting, one row per span of time.

    Takes the rows of `market_economics`. Equal profits go to the smallest market id. Offers without
    a finite profit are left out, and so are containers that have no other. A container's offers
    meet in one task; they number its markets times its different registered quantities.
    """
    worth = F.col("price_per_unit") * F.col("quantity_units")
    left = F.lit(1.0) - (
        F.col("spoilage_pct") + F.try_divide(F.lit(100.0) * F.col("transit_hours"), F.col("remaining_shelf_life_hours"))
    ) / F.lit(100.0)
    offer = F.struct(
        "market_id",
        (F.col("price_per_unit") * left * F.col("quantity_units") - F.col("transport_cost")).alias("sloped"),
        F.try_divide(-worth, F.col("remaining_shelf_life_hours")).alias("slope"),
        (-F.col("transport_cost")).alias("level"),
        worth.alias("worth"),
    )
    finite = F.abs("profit") < F.lit(float("inf"))
    return (
        economics.where(finite)
        .groupBy("container_id")
        .agg(F.collect_set(offer).alias("offers"))
        .select("container_id", F.explode(_plan("offers")).alias("span"))
        .select("container_id", "span.*")
    )
