"""Streaming sources for telemetry records and exported CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.schemas import TOPIC_RECORD

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def topic_mirror_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream topic records from a folder of Parquet files in the topic record layout.

    This is the shape a topic archive (or a connector that lands the topic as files) has; for a
    live broker use :func:`frostline.sources.messages.read_topic` instead, which yields the same
    columns.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def csv_export_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream exported CSV files as (file_name, value) rows, one row per whole file.

    The file source's checkpoint records every file it has read, so each file is processed
    once, also across restarts. The session then lists folders in a few tasks for each core, not in
    one for each folder, as the stream lists its folders by the session's settings while it runs.
    """
    spark.conf.set(LISTING_TASKS, str(min(int(spark.conf.get(LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism)))
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.text(folder, wholetext=True)
    return files.select(F.input_file_name().alias("file_name"), F.col("value"))
