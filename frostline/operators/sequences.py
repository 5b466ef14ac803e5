"""Per-container sequences: gaps, tracks, jumps, excursions and rolling means.

These jobs compare each reading with the one before it. A plain window partitioned by container
would put a whole container into one task, and one container can hold a large share of all
readings. Instead each container's timeline is cut into time buckets (one hour by default):

* consecutive pairs are found inside each (container, bucket) window, and the first row of a
  bucket takes the last row of the container's previous non-empty bucket from a small
  per-bucket summary;
* running maxima (used to label excursion episodes) take the maximum of earlier buckets from
  the same kind of summary;
* the one-hour rolling mean copies each row into the next bucket as context, so every window
  frame is complete inside one (container, bucket) group.

Bucket summaries are aggregations of the input, combined partially before their shuffle, so the
readings themselves are shuffled once. Work per task is bounded by one container-hour of
readings, and the extra data moved is one summary row per container-hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.geo import haversine_km
from frostline.functions.timecols import MICROS_PER_HOUR, hours_between
from frostline.operators.joins import bounded_broadcast
from frostline.operators.state import valid_readings

DEFAULT_SILENCE_HOURS = 6.0
DEFAULT_MAX_SPEED_KMH = 100.0
# Largest jump, in km, accepted between two fixes with the same timestamp.
SAME_TIME_JUMP_KM = 1.0


def _bucket(ts: Column, bucket_micros: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_micros))


def with_previous(
    df: DataFrame,
    key: str,
    order: list[tuple[str, Column]],
    carry: list[tuple[str, Column]],
    bucket_micros: int = MICROS_PER_HOUR,
    ts_col: str = "timestamp",
) -> DataFrame:
    """Add ``_prev``: a struct of the previous row's ``order`` + ``carry`` fields within ``key``.

    ``order`` and ``carry`` are (field name, column) pairs. Rows are ordered by the ``order``
    fields (ascending, NULL first); the first row of a key has a NULL ``_prev``. The result
    also carries ``_bucket`` and ``_rec`` (the row's own struct).

    The rows are shuffled once, on (key, bucket). The last row of every bucket comes from a
    separate aggregation of the input (``max`` of the row struct, combined partially before
    its shuffle), so the bucket summary never re-reads the windowed rows.
    """
    rec = F.struct(*[c.alias(n) for n, c in order + carry])
    staged = df.withColumn("_bucket", _bucket(F.col(ts_col), bucket_micros)).withColumn("_rec", rec)
    inner = Window.partitionBy(key, "_bucket").orderBy(*[F.col(f"_rec.{n}") for n, _ in order])
    rows = staged.withColumn("_prev_in", F.lag("_rec").over(inner))
    prev_bucket = _bucket_summary(staged, key, F.max("_rec")).select(
        key, "_bucket", F.lag("_summary").over(_buckets(key)).alias("_prev_bucket_last")
    )
    return (
        rows.join(prev_bucket, [key, "_bucket"], "inner")
        .withColumn("_prev", F.coalesce(F.col("_prev_in"), F.col("_prev_bucket_last")))
        .drop("_prev_in", "_prev_bucket_last")
    )


def _bucket_summary(staged: DataFrame, key: str, agg: Column) -> DataFrame:
    return staged.groupBy(key, "_bucket").agg(agg.alias("_summary"))


def _buckets(key: str):
    return Window.partitionBy(key).orderBy("_bucket")


def sensor_silence_gaps(
    raw: DataFrame, gap_hours: float = DEFAULT_SILENCE_HOURS, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Periods longer than ``gap_hours`` between consecutive distinct reading times of a container."""
    times = (
        raw.where(F.col("container_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("container_id", "timestamp")
        .distinct()
    )
    paired = with_previous(times, "container_id", [("ts", F.col("timestamp"))], [], bucket_micros)
    gap = hours_between(F.col("_prev.ts"), F.col("timestamp"))
    return (
        paired.where(F.col("_prev").isNotNull())
        .select(
            "container_id",
            F.col("_prev.ts").alias("gap_start"),
            F.col("timestamp").alias("gap_end"),
            gap.alias("gap_hours"),
        )
        .where(F.col("gap_hours") > F.lit(gap_hours))
    )


def _fixes(raw: DataFrame) -> DataFrame:
    return raw.where(
        F.col("container_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("gps_lat").isNotNull()
        & F.col("gps_lon").isNotNull()
    )


def _fix_order():
    return [
        ("ts", F.col("timestamp")),
        ("rid", F.col("reading_id")),
        ("lat", F.col("gps_lat")),
        ("lon", F.col("gps_lon")),
    ]


def fix_pairs(raw: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Consecutive position fixes of each container with the distance and time between them."""
    paired = with_previous(_fixes(raw), "container_id", _fix_order(), [], bucket_micros)
    return paired.withColumns(
        {
            "distance_km": haversine_km(
                F.col("_prev.lat"), F.col("_prev.lon"), F.col("gps_lat"), F.col("gps_lon")
            ),
            "hours": hours_between(F.col("_prev.ts"), F.col("timestamp")),
        }
    )


def container_track_distance(raw: DataFrame, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Fixes, time span and great-circle distance travelled along each container's track."""
    pairs = fix_pairs(raw, bucket_micros)
    return pairs.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("track_km"),
    )


def gps_jump_outliers(
    raw: DataFrame, max_speed_kmh: float = DEFAULT_MAX_SPEED_KMH, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Consecutive fixes whose implied speed is impossible (or that jump at the same instant)."""
    pairs = fix_pairs(raw, bucket_micros).where(F.col("_prev").isNotNull())
    speed = F.when(F.col("hours") > 0, F.col("distance_km") / F.col("hours"))
    flagged = ((F.col("hours") > 0) & (speed > F.lit(max_speed_kmh))) | (
        (F.col("hours") == 0) & (F.col("distance_km") > F.lit(SAME_TIME_JUMP_KM))
    )
    return pairs.where(flagged).select(
        "container_id",
        F.col("_prev.ts").alias("from_ts"),
        F.col("timestamp").alias("to_ts"),
        F.col("_prev.rid").alias("from_reading_id"),
        F.col("reading_id").alias("to_reading_id"),
        "distance_km",
        speed.alias("implied_speed_kmh"),
    )


def _band_rows(raw: DataFrame, spoilage_reference: DataFrame) -> DataFrame:
    """Valid readings whose own commodity has a rule, with out-of-band flag and deviation."""
    rules = bounded_broadcast(
        spoilage_reference.select("commodity_type", "ideal_temp_min_c", "ideal_temp_max_c")
    )
    t = F.col("temperature_c")
    lo, hi = F.col("ideal_temp_min_c"), F.col("ideal_temp_max_c")
    return (
        valid_readings(raw)
        .join(rules, "commodity_type", "inner")
        .withColumns(
            {
                "_oob": F.coalesce((t > hi) | (t < lo), F.lit(False)),
                "_dev": F.greatest(t - hi, lo - t),
            }
        )
    )


def _band_order():
    return [
        ("ts", F.col("timestamp")),
        ("rid", F.col("reading_id")),
        ("temp", F.col("temperature_c")),
    ]


def excursion_episodes(
    raw: DataFrame, spoilage_reference: DataFrame, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Runs of consecutive out-of-band readings per container, with duration and peak.

    Every reading of a run has the same last in-band reading before it, so that reading's order
    key identifies the run. It is a running maximum, which splits over time buckets: within a
    bucket a window takes the latest in-band key so far, and a bucket with none takes the latest
    in-band key of all earlier buckets from a per-bucket summary (an aggregation of the input).
    """
    rows = _band_rows(raw, spoilage_reference)
    key = F.struct(
        F.col("timestamp").alias("ts"),
        F.col("reading_id").alias("rid"),
        F.col("temperature_c").alias("temp"),
    )
    staged = rows.withColumn("_bucket", _bucket(F.col("timestamp"), bucket_micros)).withColumn(
        "_calm", F.when(~F.col("_oob"), key)
    )
    so_far = (
        Window.partitionBy("container_id", "_bucket")
        .orderBy("timestamp", "reading_id", "temperature_c")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier = _buckets("container_id").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = _bucket_summary(staged, "container_id", F.max("_calm")).select(
        "container_id", "_bucket", F.max("_summary").over(earlier).alias("_carry")
    )
    episodes = (
        staged.withColumn("_calm_in", F.max("_calm").over(so_far))
        .where(F.col("_oob"))
        .join(carry_in, ["container_id", "_bucket"], "inner")
        .withColumn("_episode", F.coalesce(F.col("_calm_in"), F.col("_carry")))
    )
    return (
        episodes.groupBy("container_id", "_episode")
        .agg(
            F.min("timestamp").alias("start_ts"),
            F.max("timestamp").alias("end_ts"),
            F.count(F.lit(1)).alias("readings"),
            F.max("_dev").alias("peak_deviation_c"),
        )
        .select(
            "container_id",
            "start_ts",
            "end_ts",
            hours_between(F.col("start_ts"), F.col("end_ts")).alias("duration_hours"),
            "readings",
            "peak_deviation_c",
        )
    )


def time_out_of_band(
    raw: DataFrame, spoilage_reference: DataFrame, bucket_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Hours each container spent outside its ideal band, holding each state until the next reading."""
    rows = with_previous(
        _band_rows(raw, spoilage_reference),
        "container_id",
        _band_order(),
        [("oob", F.col("_oob"))],
        bucket_micros,
    )
    held = F.when(
        F.col("_prev").isNotNull() & F.col("_prev.oob"),
        hours_between(F.col("_prev.ts"), F.col("timestamp")),
    ).otherwise(F.lit(0.0))
    per = rows.groupBy("container_id").agg(
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
        F.sum(held).alias("out_of_band_hours"),
    )
    observed = hours_between(F.col("_first"), F.col("_last"))
    return per.select(
        "container_id",
        observed.alias("observed_hours"),
        "out_of_band_hours",
        F.when(observed != 0, F.col("out_of_band_hours") / observed).alias("out_of_band_share"),
    )


def temperature_rolling_mean(raw: DataFrame, window_hours: float = 1.0) -> DataFrame:
    """Per reading, its container's mean temperature over the preceding ``window_hours``.

    The frame holds readings with time in (t - window, t], the row itself, ties and repeats
    included. Time is cut into buckets of one window. Within a bucket the sum starts as that of the
    whole bucket before; each reading adds its value at its time, and each earlier one takes its
    value off when it leaves the window, so the work is one sort however many readings there are.
    Sums are decimal, which leaves no rounding behind. A mean with a NaN in its window is NaN; readings
    from 1e35 on, which only a broken sensor sends, count as infinite.
    """
    span = int(window_hours * MICROS_PER_HOUR)
    rows = raw.where(
        F.col("container_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("temperature_c").isNotNull()
    ).select(
        "container_id",
        "timestamp",
        "reading_id",
        "temperature_c",
        F.unix_micros("timestamp").alias("_us"),
    )
    own = F.floor(F.col("_us") / F.lit(span))
    t, size, nan = F.col("temperature_c"), F.abs("temperature_c"), F.isnan("temperature_c")
    measures = {
        "_value": F.when(size < 1e17, t.cast("decimal(28,10)")).otherwise(0),
        "_large": F.when((size >= 1e17) & (size < 1e35), t.cast("decimal(35,0)")).otherwise(0),
        "_nan": nan.cast("int"),
        "_hot": (~nan & (t >= 1e35)).cast("int"),
        "_cold": (t <= -1e35).cast("int"),
    }
    # Copy 0 is the row itself; copy 1 is its departure, which falls into the next bucket.
    copies = rows.withColumns(measures).withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "*",
        (own + F.col("_copy")).alias("_bucket"),
        (F.col("_us") + F.col("_copy") * span).alias("_at"),
        (1 - 2 * F.col("_copy")).alias("_sign"),
    )
    bucket = Window.partitionBy("container_id", "_bucket")
    so_far = bucket.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    totals = {
        name: F.sum(F.when(F.col("_copy") == 1, F.col(name)).otherwise(0)).over(bucket) + F.sum(F.col(name) * F.col("_sign")).over(so_far)
        for name in measures
    }
    count = F.sum("_copy").over(bucket) + F.sum("_sign").over(so_far)
    mean = (
        F.when((F.col("_nan") > 0) | ((F.col("_hot") > 0) & (F.col("_cold") > 0)), float("nan"))
        .when(F.col("_hot") > 0, float("inf"))
        .when(F.col("_cold") > 0, float("-inf"))
        .otherwise((F.col("_value").cast("double") + F.col("_large").cast("double")) / F.col("rolling_count_1h"))
    )
    return (
        copies.withColumns({**totals, "rolling_count_1h": count})
        .withColumn("rolling_mean_1h", mean)
        .where(F.col("_copy") == 0)
        .select(
            "container_id",
            "timestamp",
            "reading_id",
            "temperature_c",
            "rolling_mean_1h",
            "rolling_count_1h",
        )
    )


# Expected-result SQL (DuckDB dialect) stating each result over the stored tables with plain windows
# over whole containers; tests compare the bucketed jobs above with these statements.

_HOURS = "::DOUBLE / 3600000000::DOUBLE"
_HAV = (
    "CASE WHEN {lat1} IS NULL OR {lon1} IS NULL OR {lat2} IS NULL OR {lon2} IS NULL THEN NULL ELSE"
    " 2 * 6371 * asin(sqrt(least(1::DOUBLE, power(sin(radians({lat2} - {lat1}) / 2), 2)"
    " + cos(radians({lat1})) * cos(radians({lat2})) * power(sin(radians({lon2} - {lon1}) / 2), 2))))"
    " END"
)

SENSOR_SILENCE_GAPS_SQL = f"""
SELECT container_id, prev AS gap_start, timestamp AS gap_end,
       (epoch_us(timestamp) - epoch_us(prev)){_HOURS} AS gap_hours
FROM (SELECT container_id, timestamp,
             lag(timestamp) OVER (PARTITION BY container_id ORDER BY timestamp) AS prev
      FROM (SELECT DISTINCT container_id, timestamp FROM raw_readings
            WHERE container_id IS NOT NULL AND timestamp IS NOT NULL))
WHERE prev IS NOT NULL AND (epoch_us(timestamp) - epoch_us(prev)){_HOURS} > 6
"""

_FIX_PAIRS_SQL = f"""
SELECT container_id, timestamp, reading_id, gps_lat, gps_lon,
       lag(timestamp) OVER w AS p_ts, lag(reading_id) OVER w AS p_rid,
       lag(gps_lat) OVER w AS p_lat, lag(gps_lon) OVER w AS p_lon
FROM raw_readings
WHERE container_id IS NOT NULL AND timestamp IS NOT NULL AND gps_lat IS NOT NULL AND gps_lon IS NOT NULL
WINDOW w AS (PARTITION BY container_id ORDER BY timestamp, reading_id NULLS FIRST, gps_lat, gps_lon)
"""

_PAIR_DIST = _HAV.format(lat1="p_lat", lon1="p_lon", lat2="gps_lat", lon2="gps_lon")

CONTAINER_TRACK_DISTANCE_SQL = f"""
SELECT container_id, count(*)::BIGINT AS fixes, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       coalesce(sum({_PAIR_DIST}), 0::DOUBLE) AS track_km
FROM ({_FIX_PAIRS_SQL}) GROUP BY container_id
"""

GPS_JUMP_OUTLIERS_SQL = f"""
SELECT container_id, p_ts AS from_ts, timestamp AS to_ts, p_rid AS from_reading_id,
       reading_id AS to_reading_id, d AS distance_km,
       CASE WHEN h > 0 THEN d / h END AS implied_speed_kmh
FROM (SELECT *, {_PAIR_DIST} AS d, (epoch_us(timestamp) - epoch_us(p_ts)){_HOURS} AS h
      FROM ({_FIX_PAIRS_SQL}) WHERE p_ts IS NOT NULL)
WHERE (h > 0 AND d / h > 100) OR (h = 0 AND d > 1)
"""

TEMPERATURE_ROLLING_MEAN_SQL = """
SELECT container_id, timestamp, reading_id, temperature_c,
       avg(temperature_c) OVER w AS rolling_mean_1h, count(*) OVER w AS rolling_count_1h
FROM (SELECT *, epoch_us(timestamp) AS us FROM raw_readings
      WHERE container_id IS NOT NULL AND timestamp IS NOT NULL AND temperature_c IS NOT NULL)
WINDOW w AS (PARTITION BY container_id ORDER BY us RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
"""

_BAND_ROWS_SQL = """
SELECT r.container_id, r.timestamp, r.reading_id, r.temperature_c,
       coalesce(r.temperature_c > s.ideal_temp_max_c OR r.temperature_c < s.ideal_temp_min_c, false) AS oob,
       greatest(r.temperature_c - s.ideal_temp_max_c, s.ideal_temp_min_c - r.temperature_c) AS dev
FROM raw_readings r JOIN spoilage_reference s ON s.commodity_type = r.commodity_type
WHERE r.container_id IS NOT NULL AND r.timestamp IS NOT NULL
  AND r.temperature_c IS NOT NULL AND r.humidity_pct IS NOT NULL
"""

_BAND_ORDER_SQL = "PARTITION BY container_id ORDER BY timestamp, reading_id NULLS FIRST, temperature_c"

EXCURSION_EPISODES_SQL = f"""
WITH o AS (SELECT *, lag(oob) OVER ({_BAND_ORDER_SQL}) AS p_oob FROM ({_BAND_ROWS_SQL})),
n AS (SELECT *, sum(CASE WHEN oob AND (p_oob IS NULL OR NOT p_oob) THEN 1 ELSE 0 END)
                  OVER ({_BAND_ORDER_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
      FROM o)
SELECT container_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))){_HOURS} AS duration_hours,
       count(*)::BIGINT AS readings, max(dev) AS peak_deviation_c
FROM n WHERE oob GROUP BY container_id, ep
"""

TIME_OUT_OF_BAND_SQL = f"""
WITH o AS (SELECT *, lag(oob) OVER ({_BAND_ORDER_SQL}) AS p_oob,
                  lag(timestamp) OVER ({_BAND_ORDER_SQL}) AS p_ts
           FROM ({_BAND_ROWS_SQL})),
g AS (SELECT container_id, (epoch_us(max(timestamp)) - epoch_us(min(timestamp))){_HOURS} AS observed_hours,
             coalesce(sum(CASE WHEN p_oob THEN (epoch_us(timestamp) - epoch_us(p_ts)){_HOURS} ELSE 0 END), 0)
               AS out_of_band_hours
      FROM o GROUP BY container_id)
SELECT container_id, observed_hours, out_of_band_hours,
       CASE WHEN observed_hours <> 0 THEN out_of_band_hours / observed_hours END AS out_of_band_share
FROM g
"""
