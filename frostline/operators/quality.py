"""Data-quality checks on landed readings and on the lookup tables.

Checks report; they never drop or change data. Full-row equality means all nine columns equal,
NULL equal to NULL and text compared exactly; a ``groupBy`` over the nine columns gives exactly
that, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators.joins import bounded_broadcast
from frostline.schemas import READING_COLUMNS

# Physical limits; values outside them are impossible readings or device sentinels.
DEFAULT_TEMPERATURE_LIMITS_C = (-60.0, 80.0)
HUMIDITY_LIMITS_PCT = (0.0, 100.0)
LATITUDE_LIMITS = (-90.0, 90.0)
LONGITUDE_LIMITS = (-180.0, 180.0)


def _flags(*pairs) -> F.Column:
    """Array of the names whose condition is true, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def source_tests(staged: DataFrame) -> DataFrame:
    """The four assertions on staged readings, as (test, column, failures, status) rows.

    One pass counts the NULL keys; one aggregation on ``reading_id`` finds repeated ids.
    """
    nulls = staged.agg(
        F.count_if(F.col("reading_id").isNull()).alias("reading_id"),
        F.count_if(F.col("container_id").isNull()).alias("container_id"),
        F.count_if(F.col("timestamp").isNull()).alias("timestamp"),
    ).select(
        F.expr(
            "stack(3, 'not_null', 'reading_id', reading_id, 'not_null', 'container_id', "
            "container_id, 'not_null', 'timestamp', timestamp) "
            "as (test_name, column_name, failures)"
        )
    )
    repeated = (
        staged.where(F.col("reading_id").isNotNull())
        .groupBy("reading_id")
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(
            F.lit("unique").alias("test_name"),
            F.lit("reading_id").alias("column_name"),
            "failures",
        )
    )
    return repeated.unionByName(nulls).select(
        "test_name",
        "column_name",
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def duplicate_reading_ids(raw: DataFrame) -> DataFrame:
    """Reading ids carried by two or more rows, with how many different full rows carry them."""
    per_row = raw.where(F.col("reading_id").isNotNull()).groupBy(*READING_COLUMNS).count()
    return (
        per_row.groupBy("reading_id")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("occurrences") >= 2)
    )


def null_key_report(raw: DataFrame) -> DataFrame:
    """Rows lacking a reading id, container id or timestamp, with the NULL keys listed."""
    keys = _flags(
        ("reading_id", F.col("reading_id").isNull()),
        ("container_id", F.col("container_id").isNull()),
        ("timestamp", F.col("timestamp").isNull()),
    )
    return (
        raw.where(
            F.col("reading_id").isNull()
            | F.col("container_id").isNull()
            | F.col("timestamp").isNull()
        )
        .select(*READING_COLUMNS, keys.alias("null_keys"))
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Full rows stored two or more times, with their number of copies."""
    return (
        raw.groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def deduplicated_readings(raw: DataFrame) -> DataFrame:
    """One row per distinct full reading."""
    return raw.select(*READING_COLUMNS).distinct()


def failed_range_checks(temperature_limits=DEFAULT_TEMPERATURE_LIMITS_C) -> F.Column:
    """Names of the failed physical-range checks of a reading, in check order."""
    t_lo, t_hi = temperature_limits
    t, h = F.col("temperature_c"), F.col("humidity_pct")
    lat, lon = F.col("gps_lat"), F.col("gps_lon")
    return _flags(
        ("temperature_range", (t < t_lo) | (t > t_hi)),
        ("humidity_range", (h < HUMIDITY_LIMITS_PCT[0]) | (h > HUMIDITY_LIMITS_PCT[1])),
        ("latitude_range", (lat < LATITUDE_LIMITS[0]) | (lat > LATITUDE_LIMITS[1])),
        ("longitude_range", (lon < LONGITUDE_LIMITS[0]) | (lon > LONGITUDE_LIMITS[1])),
        ("null_island", (lat == 0) & (lon == 0)),
    )


def range_checked(raw: DataFrame, temperature_limits=DEFAULT_TEMPERATURE_LIMITS_C) -> DataFrame:
    """Every reading with its list of failed checks (empty when it passes)."""
    return raw.select(*READING_COLUMNS, failed_range_checks(temperature_limits).alias("failed_checks"))


def quarantined(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("failed_checks") > 0)


def range_clean(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("failed_checks") == 0).select(*READING_COLUMNS)


def _repeated_keys(df: DataFrame, relation: str, key_cols, key_value: F.Column) -> DataFrame:
    cols = df.columns
    not_null = None
    for k in key_cols:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    per_row = df.where(not_null).groupBy(*cols).count()
    return (
        per_row.groupBy(*key_cols)
        .agg(F.sum("count").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("occurrences") >= 2)
        .select(F.lit(relation).alias("relation"), key_value.alias("key_value"), "occurrences", "distinct_rows")
    )


def dimension_key_check(
    commodity_prices: DataFrame,
    spoilage_reference: DataFrame,
    container_metadata: DataFrame,
    market_price_data: DataFrame,
) -> DataFrame:
    """Key values repeated in a lookup table, which would multiply the rows of any join."""
    return (
        _repeated_keys(commodity_prices, "commodity_prices", ["commodity_type"], F.col("commodity_type"))
        .unionByName(
            _repeated_keys(
                spoilage_reference, "spoilage_reference", ["commodity_type"], F.col("commodity_type")
            )
        )
        .unionByName(
            _repeated_keys(
                container_metadata, "container_metadata", ["container_id"], F.col("container_id")
            )
        )
        .unionByName(
            _repeated_keys(
                market_price_data,
                "market_price_data",
                ["market_id", "commodity_type"],
                F.concat(F.col("market_id"), F.lit("|"), F.col("commodity_type")),
            )
        )
        .select(
            "relation",
            "key_value",
            F.col("occurrences").cast("long").alias("occurrences"),
            F.col("distinct_rows").cast("long").alias("distinct_rows"),
        )
    )


def orphan_containers(raw: DataFrame, metadata: DataFrame) -> DataFrame:
    """Reporting containers with no registration, and registered containers that never reported.

    Both sides are reduced to one row per container before a single full outer join.
    """
    seen = raw.where(F.col("container_id").isNotNull()).groupBy("container_id").agg(
        F.count(F.lit(1)).alias("readings")
    )
    registered = (
        metadata.where(F.col("container_id").isNotNull())
        .select("container_id")
        .distinct()
        .withColumn("registered", F.lit(True))
    )
    both = seen.join(registered, "container_id", "full_outer")
    return both.where(F.col("readings").isNull() | F.col("registered").isNull()).select(
        "container_id",
        F.when(F.col("registered").isNull(), "no_metadata").otherwise("no_readings").alias("side"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
    )


def unpriced_readings(raw: DataFrame, commodity_prices: DataFrame) -> DataFrame:
    """Readings and containers per commodity that the price seed cannot price."""
    priced = bounded_broadcast(commodity_prices.select("commodity_type").distinct())
    return (
        raw.join(priced, "commodity_type", "left_anti")
        .groupBy("commodity_type")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct("container_id").alias("containers"),
        )
    )


def commodity_mismatch(raw: DataFrame) -> DataFrame:
    """Containers whose readings name two or more commodities (exact text).

    Reduced to one row per (container, commodity) first, so the list built per container holds
    only its distinct commodities.
    """
    pairs = (
        raw.where(F.col("container_id").isNotNull() & F.col("commodity_type").isNotNull())
        .groupBy("container_id", "commodity_type")
        .count()
    )
    return (
        pairs.groupBy("container_id")
        .agg(
            F.array_sort(F.collect_list("commodity_type")).alias("commodities"),
            F.sum("count").cast("long").alias("readings"),
            F.count(F.lit(1)).alias("n"),
        )
        .where(F.col("n") >= 2)
        .drop("n")
    )


# Expected-result SQL (DuckDB dialect) stating each result over the stored tables; tests compare the
# DataFrame jobs above with these statements.

_ALL = "timestamp, container_id, commodity_type, temperature_c, humidity_pct, gps_lat, gps_lon, reading_id, anomaly"

SOURCE_TESTS_SQL = f"""
SELECT 'unique' AS test_name, 'reading_id' AS column_name, count(*)::BIGINT AS failures
FROM (SELECT reading_id FROM raw_readings WHERE reading_id IS NOT NULL
      GROUP BY reading_id HAVING count(*) > 1)
UNION ALL SELECT 'not_null', 'reading_id', count(*) FILTER (WHERE reading_id IS NULL)::BIGINT FROM raw_readings
UNION ALL SELECT 'not_null', 'container_id', count(*) FILTER (WHERE container_id IS NULL)::BIGINT FROM raw_readings
UNION ALL SELECT 'not_null', 'timestamp', count(*) FILTER (WHERE timestamp IS NULL)::BIGINT FROM raw_readings
"""
SOURCE_TESTS_SQL = f"""
SELECT test_name, column_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM ({SOURCE_TESTS_SQL})
"""

DUPLICATE_READING_IDS_SQL = f"""
SELECT reading_id, count(*)::BIGINT AS occurrences,
       count(DISTINCT ({_ALL}))::BIGINT AS distinct_rows
FROM raw_readings WHERE reading_id IS NOT NULL GROUP BY reading_id HAVING count(*) >= 2
"""

NULL_KEY_REPORT_SQL = f"""
SELECT {_ALL},
       list_filter([CASE WHEN reading_id IS NULL THEN 'reading_id' END,
                    CASE WHEN container_id IS NULL THEN 'container_id' END,
                    CASE WHEN timestamp IS NULL THEN 'timestamp' END], lambda x: x IS NOT NULL) AS null_keys
FROM raw_readings
WHERE reading_id IS NULL OR container_id IS NULL OR timestamp IS NULL
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_ALL}, count(*)::BIGINT AS copies FROM raw_readings GROUP BY ALL HAVING count(*) >= 2
"""

DEDUPLICATED_READINGS_SQL = f"SELECT DISTINCT {_ALL} FROM raw_readings"

RANGE_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT {_ALL},
         list_filter([
           CASE WHEN temperature_c < -60 OR temperature_c > 80 THEN 'temperature_range' END,
           CASE WHEN humidity_pct < 0 OR humidity_pct > 100 THEN 'humidity_range' END,
           CASE WHEN gps_lat < -90 OR gps_lat > 90 THEN 'latitude_range' END,
           CASE WHEN gps_lon < -180 OR gps_lon > 180 THEN 'longitude_range' END,
           CASE WHEN gps_lat = 0 AND gps_lon = 0 THEN 'null_island' END], lambda x: x IS NOT NULL)
           AS failed_checks
  FROM raw_readings)
WHERE len(failed_checks) > 0
"""

DIMENSION_KEY_CHECK_SQL = """
SELECT 'commodity_prices' AS relation, commodity_type AS key_value, count(*)::BIGINT AS occurrences,
       count(DISTINCT (commodity_type, price_per_kg))::BIGINT AS distinct_rows
FROM commodity_prices WHERE commodity_type IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'spoilage_reference', commodity_type, count(*)::BIGINT,
       count(DISTINCT (commodity_type, ideal_temp_min_c, ideal_temp_max_c, ideal_humidity_min_pct,
                       ideal_humidity_max_pct, base_shelf_life_hours, temp_spoilage_rate_per_degree,
                       humidity_spoilage_rate_per_pct))::BIGINT
FROM spoilage_reference WHERE commodity_type IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'container_metadata', container_id, count(*)::BIGINT,
       count(DISTINCT (container_id, quantity_units, origin_market_id))::BIGINT
FROM container_metadata WHERE container_id IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'market_price_data', market_id || '|' || commodity_type, count(*)::BIGINT,
       count(DISTINCT (market_id, market_name, commodity_type, price_per_unit,
                       avg_transport_speed_kmh, transport_cost_per_unit_per_km, gps_lat, gps_lon))::BIGINT
FROM market_price_data WHERE market_id IS NOT NULL AND commodity_type IS NOT NULL
GROUP BY market_id, commodity_type HAVING count(*) >= 2
"""

ORPHAN_CONTAINERS_SQL = """
SELECT container_id, 'no_metadata' AS side, count(*)::BIGINT AS readings
FROM raw_readings
WHERE container_id IS NOT NULL
  AND container_id NOT IN (SELECT container_id FROM container_metadata WHERE container_id IS NOT NULL)
GROUP BY container_id
UNION ALL
SELECT DISTINCT container_id, 'no_readings', 0::BIGINT
FROM container_metadata
WHERE container_id IS NOT NULL
  AND container_id NOT IN (SELECT container_id FROM raw_readings WHERE container_id IS NOT NULL)
"""

UNPRICED_READINGS_SQL = """
SELECT commodity_type, count(*)::BIGINT AS readings, count(DISTINCT container_id)::BIGINT AS containers
FROM raw_readings r
WHERE NOT EXISTS (SELECT 1 FROM commodity_prices p WHERE p.commodity_type = r.commodity_type)
GROUP BY commodity_type
"""

COMMODITY_MISMATCH_SQL = """
SELECT container_id, list_sort(list(DISTINCT commodity_type)) AS commodities,
       count(*)::BIGINT AS readings
FROM raw_readings WHERE container_id IS NOT NULL AND commodity_type IS NOT NULL
GROUP BY container_id HAVING count(DISTINCT commodity_type) >= 2
"""
