"""Declared schemas of every relation the pipeline reads or writes."""

from pyspark.sql import types as T

# The nine columns of a reading, in their stored order.
READING_COLUMNS = [
    "timestamp",
    "container_id",
    "commodity_type",
    "temperature_c",
    "humidity_pct",
    "gps_lat",
    "gps_lon",
    "reading_id",
    "anomaly",
]

READING = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("container_id", T.StringType()),
        T.StructField("commodity_type", T.StringType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("humidity_pct", T.DoubleType()),
        T.StructField("gps_lat", T.DoubleType()),
        T.StructField("gps_lon", T.DoubleType()),
        T.StructField("reading_id", T.StringType()),
        T.StructField("anomaly", T.BooleanType()),
    ]
)

# The same columns as text: CSV files are read with this schema and cast afterwards.
READING_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in READING_COLUMNS])

# One record of the telemetry topic, as a Kafka source or a mirror of it delivers it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

CSV_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CONTAINER_METADATA = T.StructType(
    [
        T.StructField("container_id", T.StringType()),
        T.StructField("quantity_units", T.DoubleType()),
        T.StructField("origin_market_id", T.StringType()),
    ]
)

MARKET_PRICE_DATA = T.StructType(
    [
        T.StructField("market_id", T.StringType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("commodity_type", T.StringType()),
        T.StructField("price_per_unit", T.DoubleType()),
        T.StructField("avg_transport_speed_kmh", T.DoubleType()),
        T.StructField("transport_cost_per_unit_per_km", T.DoubleType()),
        T.StructField("gps_lat", T.DoubleType()),
        T.StructField("gps_lon", T.DoubleType()),
    ]
)

COMMODITY_PRICES = T.StructType(
    [
        T.StructField("commodity_type", T.StringType()),
        T.StructField("price_per_kg", T.DoubleType()),
    ]
)

SPOILAGE_REFERENCE = T.StructType(
    [
        T.StructField("commodity_type", T.StringType()),
        T.StructField("ideal_temp_min_c", T.DoubleType()),
        T.StructField("ideal_temp_max_c", T.DoubleType()),
        T.StructField("ideal_humidity_min_pct", T.DoubleType()),
        T.StructField("ideal_humidity_max_pct", T.DoubleType()),
        T.StructField("base_shelf_life_hours", T.DoubleType()),
        T.StructField("temp_spoilage_rate_per_degree", T.DoubleType()),
        T.StructField("humidity_spoilage_rate_per_pct", T.DoubleType()),
    ]
)

CITY_PRICES = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "raw_readings": READING,
    "sensor_messages": TOPIC_RECORD,
    "sensor_csv_lines": CSV_LINE,
    "container_metadata": CONTAINER_METADATA,
    "market_price_data": MARKET_PRICE_DATA,
    "commodity_prices": COMMODITY_PRICES,
    "spoilage_reference": SPOILAGE_REFERENCE,
    "city_prices": CITY_PRICES,
}
