"""Distribution summaries: distinct counts, percentiles and heavy hitters.

Exact percentiles are computed from a value histogram rather than by sorting every reading of a
commodity in one task: readings are first reduced to (commodity, value, count) rows with partial
aggregation, and the histogram is ordered in value bins, so a commodity with many readings or many
distinct values is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.timecols import utc_date

PERCENTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))
# Relative standard deviation requested from the HyperLogLog++ distinct counter.
DISTINCT_RSD = 0.01
# Accuracy of the approximate percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_containers_daily(raw: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct containers per (commodity, UTC day), exact row count."""
    return (
        raw.where(F.col("timestamp").isNotNull() & F.col("container_id").isNotNull())
        .withColumn("day", utc_date(F.col("timestamp")))
        .groupBy("commodity_type", "day")
        .agg(
            F.approx_count_distinct("container_id", DISTINCT_RSD).alias("containers"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def approx_temperature_percentiles(raw: DataFrame) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile temperature per commodity."""
    probs = [p for _, p in PERCENTILES]
    agg = raw.groupBy("commodity_type").agg(
        F.count("temperature_c").alias("n"),
        F.percentile_approx("temperature_c", probs, PERCENTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "commodity_type",
        "n",
        *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(PERCENTILES)],
    )


def exact_temperature_percentiles(raw: DataFrame, bin_width: float = 1.0) -> DataFrame:
    """Exact linearly interpolated percentiles per commodity (positions (n - 1) * p + 1).

    Readings are reduced to a (commodity, value, count) histogram, which is then cut into value
    bins of ``bin_width`` degrees. Running counts are taken inside each (commodity, bin), and each
    bin's offset comes from a prefix sum over the small per-bin totals, so no task ever orders a
    whole commodity. A wanted rank is first located in its bin (small table), then in the bin's
    histogram rows (equi-join on commodity and bin).
    """
    key = F.struct(F.col("commodity_type").alias("c"))
    counts = raw.groupBy("commodity_type").agg(F.count("temperature_c").alias("n")).withColumn("_k", key)
    hist = (
        raw.where(F.col("temperature_c").isNotNull())
        .groupBy("commodity_type", "temperature_c")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("_k", key)
        .withColumn("_bin", F.floor(F.col("temperature_c") / F.lit(bin_width)))
    )
    earlier = Window.partitionBy("_k").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        hist.groupBy("_k", "_bin")
        .agg(F.sum("c").alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    )
    within = (
        Window.partitionBy("_k", "_bin")
        .orderBy("temperature_c")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    hist = hist.withColumn("_cum_in", F.sum("c").over(within)).withColumn(
        "_before_in", F.col("_cum_in") - F.col("c")
    )
    wanted = []
    for name, p in PERCENTILES:
        h = (F.col("n") - 1) * F.lit(p) + 1
        lo = F.floor(h)
        wanted.append(
            F.struct(
                F.lit(name).alias("name"),
                (h - lo).alias("frac"),
                lo.alias("r_lo"),
                F.least(lo + 1, F.col("n")).alias("r_hi"),
            )
        )
    ranks = (
        counts.where(F.col("n") > 0)
        .select("_k", F.explode(F.array(*wanted)).alias("t"))
        .select(
            "_k",
            F.col("t.name").alias("name"),
            F.col("t.frac").alias("frac"),
            F.explode(
                F.array(
                    F.struct(F.lit("lo").alias("side"), F.col("t.r_lo").alias("rank")),
                    F.struct(F.lit("hi").alias("side"), F.col("t.r_hi").alias("rank")),
                )
            ).alias("r"),
        )
        .select("_k", "name", "frac", F.col("r.side").alias("side"), F.col("r.rank").alias("rank"))
    )
    in_bin = ranks.join(bins, "_k").where(
        (F.col("_offset") < F.col("rank")) & (F.col("rank") <= F.col("_offset") + F.col("_total"))
    ).select("_k", "_bin", "name", "frac", "side", (F.col("rank") - F.col("_offset")).alias("rank_in"))
    located = in_bin.join(hist, ["_k", "_bin"]).where(
        (F.col("_before_in") < F.col("rank_in")) & (F.col("rank_in") <= F.col("_cum_in"))
    )
    per = located.groupBy("_k", "name").agg(
        F.first("frac").alias("frac"),
        F.max(F.when(F.col("side") == "lo", F.col("temperature_c"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("temperature_c"))).alias("v_hi"),
    ).withColumn("value", F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
    wide = per.groupBy("_k").agg(
        *[F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name, _ in PERCENTILES]
    )
    return counts.join(wide, "_k", "left").select(
        "commodity_type", "n", *[name for name, _ in PERCENTILES]
    )


def heavy_hitter_containers(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k containers with the most readings, ranked, with their reading counts.

    Counts come from one partially aggregated ``groupBy``, so the estimate is exact; the top-k
    keeps at most k rows per partition before merging.
    """
    counts = (
        raw.where(F.col("container_id").isNotNull())
        .groupBy("container_id")
        .agg(F.count(F.lit(1)).alias("estimated_readings"))
    )
    order = [F.col("estimated_readings").desc(), F.col("container_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).alias("rank"),
        "container_id",
        "estimated_readings",
    )


# Expected-result SQL (DuckDB dialect) for the exact percentiles: the interpolation written out over
# row numbers; tests compare :func:`exact_temperature_percentiles` with it.

EXACT_TEMPERATURE_PERCENTILES_SQL = """
WITH v AS (
  SELECT commodity_type, temperature_c AS t,
         row_number() OVER (PARTITION BY commodity_type ORDER BY temperature_c) AS i,
         count(*) OVER (PARTITION BY commodity_type) AS n
  FROM raw_readings WHERE temperature_c IS NOT NULL),
p AS (SELECT * FROM (VALUES ('p50', 0.5), ('p90', 0.9), ('p99', 0.99)) AS x(name, p)),
h AS (SELECT DISTINCT v.commodity_type, v.n, p.name, (v.n - 1) * p.p::DOUBLE + 1 AS h FROM v, p),
q AS (
  SELECT h.commodity_type, h.name,
         max(CASE WHEN v.i = floor(h.h) THEN v.t END) AS lo,
         max(CASE WHEN v.i = least(floor(h.h) + 1, h.n) THEN v.t END) AS hi,
         any_value(h.h - floor(h.h)) AS frac
  FROM h JOIN v ON v.commodity_type IS NOT DISTINCT FROM h.commodity_type
  GROUP BY h.commodity_type, h.name),
r AS (SELECT commodity_type, name, lo + frac * (hi - lo) AS val FROM q),
c AS (SELECT commodity_type, count(temperature_c)::BIGINT AS n FROM raw_readings GROUP BY commodity_type)
SELECT c.commodity_type, c.n,
       max(CASE WHEN r.name = 'p50' THEN r.val END) AS p50,
       max(CASE WHEN r.name = 'p90' THEN r.val END) AS p90,
       max(CASE WHEN r.name = 'p99' THEN r.val END) AS p99
FROM c LEFT JOIN r ON r.commodity_type IS NOT DISTINCT FROM c.commodity_type
GROUP BY c.commodity_type, c.n
"""
