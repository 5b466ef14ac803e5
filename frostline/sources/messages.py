"""Telemetry topic records: decode to readings, encode readings, and the topic connectors.

A record's ``value`` should be the UTF-8 text of one JSON object with the nine reading keys, in
either device encoding. Decoding never raises: every record becomes either an accepted reading or
a reason (status and the first offending field), so one bad message cannot stop an ingest.

JSON is parsed once per record into Spark's VARIANT type; each key is then read from the variant
with its JSON type known, which separates a number from a string holding one, an integer id from
a text id, and an explicit null from a missing key. All of it runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.schemas import READING_COLUMNS
from frostline.sources.values import (
    JSON_NUMBER_TEXT,
    evaluate_once,
    parse_bool_text,
    parse_reading_time,
)

# Keys a payload must carry; gps_lon is optional because one device family never sends it.
DEFAULT_REQUIRED_KEYS = tuple(c for c in READING_COLUMNS if c != "gps_lon")

NUMERIC_FIELDS = ("temperature_c", "humidity_pct", "gps_lat", "gps_lon")
TEXT_FIELDS = ("container_id", "commodity_type")

STATUS_ACCEPTED = "accepted"

# Follows the payload when it is parsed, to show that nothing else does.
END_MARKER = "end of payload"

DECODED_COLUMNS = ["topic_partition", "topic_offset", "status", "field", *READING_COLUMNS]


def _typed_field(name: str, node: Column, kind: Column, zone: str) -> Column:
    """The typed value of one key; NULL when absent, JSON null, or of a type the key rejects."""
    is_null = kind == "VOID"
    is_string = kind == "STRING"
    is_integer = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (kind.startswith("DECIMAL") & kind.endswith(",0)"))
    is_number = is_integer | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    as_text = F.try_variant_get(node, "$", "string")
    if name == "timestamp":
        value = F.when(is_string, parse_reading_time(as_text, zone))
    elif name in TEXT_FIELDS:
        value = F.when(is_string, as_text)
    elif name in NUMERIC_FIELDS:
        # A number's JSON text converts at a fraction of the cost of a conversion inside the variant,
        # which is left for those beyond the range of doubles.
        number = F.coalesce(F.to_json(node).try_cast("double"), F.try_variant_get(node, "$", "double"))
        value = F.when(is_number, number).when(
            is_string & as_text.rlike(JSON_NUMBER_TEXT), as_text.try_cast("double")
        )
    elif name == "reading_id":
        value = F.when(is_string | is_integer, as_text)
    elif name == "anomaly":
        value = (
            F.when(kind == "BOOLEAN", F.try_variant_get(node, "$", "boolean"))
            .when(is_integer & as_text.isin("0", "1"), as_text == "1")
            .when(is_string, parse_bool_text(as_text, allow_digits=True))
        )
    else:
        raise ValueError(name)
    return value


def _first_name(flags) -> Column:
    """Name of the first flagged key, in column order; NULL if none is flagged."""
    return F.coalesce(*[F.when(flag, F.lit(name)) for name, flag in flags])


def _parsed(records: DataFrame, keep) -> DataFrame:
    """Records with their payload in an array (`_v`), and whether it is UTF-8 and one JSON object."""
    text = F.col("value").cast("string")
    stage = records.select(
        "topic_partition",
        "topic_offset",
        *[c for c in keep if c in records.columns],
        F.is_valid_utf8(text).alias("_utf8"),
        text.alias("_text"),
    )
    # The parser ignores text after a complete value. Parsed as the first element of an array that
    # ends in a marker, the payload is one value only if the marker comes right after it.
    wrapped = F.concat(F.lit("["), F.col("_text"), F.lit(f',"{END_MARKER}"]'))
    stage = stage.withColumn("_v", F.when(F.col("_utf8"), F.try_parse_json(wrapped)))
    # Only an object can be read as a struct; one without fields leaves its values alone.
    is_object = (
        F.try_variant_get(F.col("_v"), "$[0]", "struct<>").isNotNull()
        & (F.try_variant_get(F.col("_v"), "$[1]", "string") == END_MARKER)
        & F.try_variant_get(F.col("_v"), "$[2]", "variant").isNull()
    )
    return stage.withColumn("_obj", F.coalesce(is_object, F.lit(False)))


def decode_messages(
    records: DataFrame,
    zone: str = "UTC",
    required_keys=DEFAULT_REQUIRED_KEYS,
    keep=("published_at", "value"),
) -> DataFrame:
    """Decode topic records into readings or rejection reasons, one row per record.

    Works unchanged on a batch table of records and on a streaming source. ``status`` is
    'accepted' or the first failure among 'invalid_utf8', 'invalid_json', 'missing_key' and
    'bad_value'. A key given twice makes a payload invalid unless the session sets
    ``spark.sql.variant.allowDuplicateKeys``, as ``build_session`` does. ``field`` is the first offending key in reading-column order. Reading columns
    are NULL unless the record is accepted. Columns named in ``keep`` are carried along.
    """
    stage = _parsed(records, keep)
    # All keys in one pass over the object, which a path for each key would search anew.
    keys = ", ".join(f"`{c}`: variant" for c in READING_COLUMNS)
    stage = stage.withColumn("_keys", F.try_variant_get(F.col("_v"), "$[0]", f"struct<{keys}>"))
    stage = stage.withColumns({f"_n_{c}": F.col(f"_keys.{c}") for c in READING_COLUMNS})
    stage = stage.withColumns(
        {f"_k_{c}": F.schema_of_variant(F.col(f"_n_{c}")) for c in READING_COLUMNS}
    )
    stage = stage.withColumns(
        {
            f"_val_{c}": _typed_field(c, F.col(f"_n_{c}"), F.col(f"_k_{c}"), zone)
            for c in READING_COLUMNS
        }
    )
    missing = [(c, F.col(f"_n_{c}").isNull()) for c in READING_COLUMNS if c in required_keys]
    # A present, non-null value whose typed value came out NULL has a type the key rejects.
    bad = [
        (
            c,
            F.col(f"_n_{c}").isNotNull()
            & (F.col(f"_k_{c}") != "VOID")
            & F.col(f"_val_{c}").isNull(),
        )
        for c in READING_COLUMNS
    ]
    first_missing = _first_name(missing)
    first_bad = _first_name(bad)
    status = (
        F.when(F.col("value").isNull(), "invalid_json")
        .when(~F.col("_utf8"), "invalid_utf8")
        .when(~F.col("_obj") | F.col("_v").isNull(), "invalid_json")
        .when(first_missing.isNotNull(), "missing_key")
        .when(first_bad.isNotNull(), "bad_value")
        .otherwise(STATUS_ACCEPTED)
    )
    field = F.when(F.col("status") == "missing_key", first_missing).when(
        F.col("status") == "bad_value", first_bad
    )
    stage = stage.withColumn("status", status).withColumn("field", field)
    accepted = F.col("status") == STATUS_ACCEPTED
    reading = [
        F.when(accepted, F.col(f"_val_{c}")).alias(c) for c in READING_COLUMNS
    ]
    return evaluate_once(
        stage.select(
            "topic_partition",
            "topic_offset",
            *[c for c in keep if c in records.columns],
            "status",
            "field",
            *reading,
        )
    )


def accepted_readings(decoded: DataFrame, with_position: bool = True) -> DataFrame:
    """Accepted records as readings, with their topic position when asked."""
    pos = ["topic_partition", "topic_offset"] if with_position else []
    return decoded.where(F.col("status") == STATUS_ACCEPTED).select(*pos, *READING_COLUMNS)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Records that cannot become readings, with reason and original bytes, for a reject table."""
    return decoded.where(F.col("status") != STATUS_ACCEPTED).select(
        "topic_partition", "topic_offset", "published_at", "status", "field", "value"
    )


def reject_reason_summary(decoded: DataFrame) -> DataFrame:
    """Rejected records counted per (status, field)."""
    return (
        decoded.where(F.col("status") != STATUS_ACCEPTED)
        .groupBy("status", "field")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def late_arrivals(decoded: DataFrame, lag_hours: float = 1.0) -> DataFrame:
    """Accepted readings published more than ``lag_hours`` after they were measured."""
    delay = (F.unix_micros("published_at") - F.unix_micros("timestamp")) / F.lit(3.6e9)
    return (
        decoded.where((F.col("status") == STATUS_ACCEPTED) & F.col("timestamp").isNotNull())
        .withColumn("delay_hours", delay)
        .where(F.col("delay_hours") > F.lit(lag_hours))
        .select("topic_partition", "topic_offset", "container_id", "timestamp", "published_at", "delay_hours")
    )


#: Start of a JSON value's type as Spark names it, and the name in reports; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def message_key_profile(records: DataFrame) -> DataFrame:
    """Keys at the top level of all payloads that are JSON objects, with the type of their values.

    One row per key and type: how many records have it, and when they were first and last published.
    """
    payload = F.try_variant_get(F.col("_v"), "$[0]", "variant")
    objects = _parsed(records, ("published_at",)).where(F.col("_utf8") & F.col("_obj")).select("published_at", payload.alias("payload"))
    fields = objects.lateralJoin(records.sparkSession.tvf.variant_explode(F.col("payload").outer()))
    kind, value_type = F.schema_of_variant("value"), F.lit("number")
    for start, name in JSON_TYPES.items():
        value_type = F.when(kind.startswith(start), name).otherwise(value_type)
    return (
        fields.select("published_at", F.col("key").alias("key_name"), value_type.alias("value_type"))
        .groupBy("key_name", "value_type")
        .agg(
            F.count("*").alias("records"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
        )
    )


def resent_messages(records: DataFrame) -> DataFrame:
    """Payloads published more than once with identical bytes, with copies and time range."""
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
        )
        .where(F.col("copies") > 1)
    )


# Options that write every key (NULL as JSON null) and timestamps as UTC ISO 8601.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


# Whole-second timestamps are written without a fraction, as devices send them.
JSON_WRITE_WHOLE_SECONDS = {**JSON_WRITE_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"}


def encode_readings(readings: DataFrame) -> DataFrame:
    """One JSON telemetry message per reading, in the file encoding, as ``value`` text.

    All nine keys are written (NULL as null); the timestamp is UTC ISO 8601 with 'Z', with a
    fraction of a second only when the reading has one.
    """
    row = F.struct(*[F.col(c) for c in READING_COLUMNS])
    whole = (F.unix_micros("timestamp") % F.lit(1_000_000)) == 0
    payload = F.when(
        F.col("timestamp").isNull() | whole, F.to_json(row, JSON_WRITE_WHOLE_SECONDS)
    ).otherwise(F.to_json(row, JSON_WRITE_OPTIONS))
    return readings.select(payload.alias("value"))


def topic_records(readings: DataFrame) -> DataFrame:
    """Unkeyed records ready for a topic sink: NULL ``key`` and the UTF-8 payload as ``value``."""
    return encode_readings(readings).select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    stream: bool = True,
    **options,
) -> DataFrame:
    """Subscribe to the telemetry topic and expose records as ``TOPIC_RECORD`` columns.

    Needs the Spark Kafka connector on the classpath. Offsets are tracked by the streaming
    checkpoint, not by a consumer group, which is what makes restarts exactly-once.
    """
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value"),
    )


def publish_readings(readings: DataFrame, bootstrap_servers: str, topic: str, **options) -> None:
    """Publish readings to the topic as unkeyed JSON messages (batch write to Kafka)."""
    writer = (
        topic_records(readings)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def topic_mirror_records(records: DataFrame) -> DataFrame:
    """Give topic records a partition and dense offsets, as a file mirror of the topic stores them.

    The Spark partition becomes the topic partition and the offset counts rows within it from 0,
    derived from ``monotonically_increasing_id`` (partition index in the upper bits), so no
    shuffle or window is needed.
    """
    mono = F.monotonically_increasing_id()
    return records.select(
        F.spark_partition_id().alias("topic_partition"),
        mono.bitwiseAND(F.lit((1 << 33) - 1)).alias("topic_offset"),
        F.current_timestamp().alias("published_at"),
        "value",
    )


# Expected-result SQL (DuckDB dialect) for the resend report; decoding plays no part in it.

RESENT_MESSAGES_SQL = """
SELECT value, count(*)::BIGINT AS copies, min(published_at) AS first_published_at,
       max(published_at) AS last_published_at
FROM sensor_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
"""
