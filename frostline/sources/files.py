"""Reading and writing readings as CSV, JSON and partitioned Parquet, and the price lists.

Writers replace their target (a full refresh), except the partitioned writer, which replaces only
the dates present in the written data. Text is written so that it reads back exactly: no
whitespace trimming, RFC 4180 quoting, UTF-8, timestamps as UTC ISO 8601 with microseconds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostline.functions.timecols import utc_date
from frostline.schemas import CITY_PRICES, COMMODITY_PRICES, READING, READING_COLUMNS
from frostline.sources.messages import JSON_WRITE_OPTIONS

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "timeZone": "UTC",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}
JSON_READ_OPTIONS = {"timestampFormat": TIMESTAMP_TEXT, "timeZone": "UTC", "mode": "FAILFAST"}


def write_readings_csv(readings: DataFrame, path: str) -> None:
    """Write readings as CSV files with a header row, replacing anything at ``path``."""
    readings.select(*READING_COLUMNS).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read reading CSV files written by :func:`write_readings_csv` with the declared schema.

    ``multiLine`` lets quoted text hold line breaks; each file is then one task, and the writer
    produces one file per partition, so parallelism follows the writer's partitioning.
    """
    return spark.read.schema(READING).options(**CSV_READ_OPTIONS).csv(path)


def write_readings_json_lines(readings: DataFrame, path: str) -> None:
    """Write readings as JSON Lines (one object per line, NULL kept as null), replacing ``path``."""
    readings.select(*READING_COLUMNS).write.mode("overwrite").options(**JSON_WRITE_OPTIONS).json(
        path
    )


def _array_file_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Wrap one partition's JSON objects into a single JSON array, one element per line."""
    first = True
    for batch in batches:
        if batch.empty:
            continue
        objs = batch["obj"]
        prefix = pd.Series([","] * len(objs))
        if first:
            prefix.iloc[0] = "["
            first = False
        yield pd.DataFrame({"line": prefix.values + objs.values})
    if not first:
        yield pd.DataFrame({"line": ["]"]})


def write_readings_json_array(readings: DataFrame, path: str) -> None:
    """Write readings as files that each hold one JSON array of objects, replacing ``path``.

    Objects are serialised by ``to_json`` in the JVM; a per-partition Arrow batch function only
    adds the brackets and separators, so each output file (one per partition) is one array.
    """
    objs = readings.select(
        F.to_json(F.struct(*[F.col(c) for c in READING_COLUMNS]), JSON_WRITE_OPTIONS).alias("obj")
    )
    lines = objs.mapInPandas(_array_file_lines, T.StructType([T.StructField("line", T.StringType())]))
    lines.write.mode("overwrite").text(path)


def read_readings_json(spark: SparkSession, path: str, array_files: bool = False) -> DataFrame:
    """Read reading JSON (lines, or array files with ``array_files``) with the declared schema."""
    reader = spark.read.schema(READING).options(**JSON_READ_OPTIONS)
    if array_files:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def differing_rows(left: DataFrame, right: DataFrame) -> int:
    """Rows that one of two tables has more often than the other, repeats counted.

    Both tables are grouped together, so each row is shuffled once.
    """
    both = left.withColumn("_more", F.lit(1)).unionByName(right.withColumn("_more", F.lit(-1)))
    more = both.groupBy(*left.columns).agg(F.sum("_more").alias("_more"))
    return more.agg(F.sum(F.abs("_more"))).first()[0] or 0


PARTITION_COLUMN = "reading_date"


def with_reading_date(readings: DataFrame) -> DataFrame:
    return readings.select(*READING_COLUMNS, utc_date(F.col("timestamp")).alias(PARTITION_COLUMN))


def write_readings_partitioned(readings: DataFrame, path: str) -> None:
    """Store readings partitioned by UTC reading date, replacing only the dates written.

    Rows are range-partitioned on (date, timestamp) before the write: each task then writes one
    or two dates, and a busy date is split over several tasks by the sampled range bounds rather
    than sent whole to one. Dynamic partition overwrite keeps dates absent from ``readings``.
    """
    (
        with_reading_date(readings)
        .repartitionByRange(PARTITION_COLUMN, "timestamp")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_readings_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the date-partitioned table; a filter on ``reading_date`` prunes partitions."""
    schema = T.StructType(READING.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*READING_COLUMNS, PARTITION_COLUMN)


def read_price_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the commodity price seed (``commodity_type,price_per_kg``) with declared types."""
    return spark.read.schema(COMMODITY_PRICES).option("header", "true").csv(path)


def read_city_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the city price list (``city,commodity,price``) with declared types."""
    return spark.read.schema(CITY_PRICES).option("header", "true").csv(path)


def price_listing(commodity_prices: DataFrame, city_prices: DataFrame) -> DataFrame:
    """Both price lists in one long listing, values kept exactly, repeats kept."""
    seed = commodity_prices.select(
        F.lit("seed").alias("source"),
        F.lit(None).cast("string").alias("city"),
        F.col("commodity_type").alias("commodity"),
        F.col("price_per_kg").alias("price"),
    )
    city = city_prices.select(
        F.lit("city").alias("source"), "city", "commodity", F.col("price").cast("double")
    )
    return seed.unionByName(city)
