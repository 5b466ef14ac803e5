"""Scheduled jobs. Each takes its inputs and output locations as arguments and is rerunnable.

Tables are full refreshes (overwrite), so running a job twice leaves the same tables. The
spoilage table is stored once and read back by the arbitrage job, so the readings are scanned
once per refresh however many branches the arbitrage plan has.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import arbitrage, marts, quality, spoilage, state
from frostline.operators.merge import rows_not_in
from frostline.schemas import READING, READING_COLUMNS
from frostline.session import cut_lineage, work_path
from frostline.sources.tables import read_if_present
from frostline.streaming.ingest import IngestPaths, await_all, start_topic_ingest

logger = logging.getLogger(__name__)

RELATION_KINDS = [
    ("stg_sensor_data", "view"),
    ("sensor_clean", "view"),
    ("mart_commodity_summary", "table"),
    ("mart_container_history", "table"),
    ("mart_sensor_pricing", "table"),
]


def mart_build(
    spark: SparkSession, raw: DataFrame, commodity_prices: DataFrame, out_root: str
) -> DataFrame:
    """Publish staged and clean views and rebuild the three mart tables under ``out_root``.

    Returns (relation, kind, row_count) for the five relations after the run.
    """
    prices_path = os.path.join(out_root, "commodity_prices")
    commodity_prices.write.mode("overwrite").parquet(prices_path)
    prices = spark.read.parquet(prices_path)
    staged = marts.staged_readings(raw)
    staged.createOrReplaceTempView("stg_sensor_data")
    clean = marts.sensor_clean(spark.table("stg_sensor_data"))
    clean.createOrReplaceTempView("sensor_clean")
    tables = {
        "mart_commodity_summary": marts.commodity_summary(spark.table("sensor_clean")),
        "mart_container_history": marts.container_history(spark.table("sensor_clean")),
        "mart_sensor_pricing": marts.sensor_pricing(spark.table("sensor_clean"), prices),
    }
    counts = {}
    for name, df in tables.items():
        path = os.path.join(out_root, name)
        df.write.mode("overwrite").parquet(path)
        counts[name] = spark.read.parquet(path).count()
    view_counts = spark.table("stg_sensor_data").agg(F.count(F.lit(1))).first()[0]
    counts["stg_sensor_data"] = view_counts
    counts["sensor_clean"] = view_counts
    return spark.createDataFrame(
        [(name, kind, int(counts[name])) for name, kind in RELATION_KINDS],
        "relation string, kind string, row_count bigint",
    )


def read_mart(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_root, name))


def spoilage_refresh(
    spark: SparkSession,
    raw: DataFrame,
    spoilage_reference: DataFrame,
    state_path: str,
    spoilage_path: str,
) -> DataFrame:
    """Rebuild container state from staged readings, publish it, and store the spoilage table."""
    state.container_state(marts.staged_readings(raw)).write.mode("overwrite").parquet(state_path)
    stored_state = spark.read.parquet(state_path)
    spoilage.time_to_spoilage(stored_state, spoilage_reference).write.mode("overwrite").parquet(
        spoilage_path
    )
    return spark.read.parquet(spoilage_path).select(*spoilage.SPOILAGE_COLUMNS)


def arbitrage_refresh(
    spark: SparkSession,
    spoilage_path: str,
    metadata: DataFrame,
    markets: DataFrame,
    out_path: str,
) -> DataFrame:
    """Read the stored spoilage table and store the sorted market recommendations."""
    stored = spark.read.parquet(spoilage_path)
    recs = arbitrage.spoilage_arbitrage(stored, metadata, markets)
    recs.write.mode("overwrite").parquet(out_path)
    return arbitrage.order_recommendations(spark.read.parquet(out_path)).select(
        *arbitrage.ARBITRAGE_COLUMNS
    )


def merge_into_raw(spark: SparkSession, raw_path: str, source: DataFrame) -> int:
    """Insert into the stored raw table the distinct source readings it does not hold yet.

    The new rows are materialised (checkpointed to the shared folder) before the append, so
    the append never reads the files it is writing; rerunning with the same source adds nothing.
    Returns the number of rows inserted.
    """
    target = spark.read.parquet(raw_path)
    new_rows = cut_lineage(rows_not_in(source, target))
    n = new_rows.count()
    if n:
        new_rows.select(*READING_COLUMNS).write.mode("append").parquet(raw_path)
    return n


@dataclass
class NightlyPaths:
    """Locations used by the nightly chain."""

    topic_checkpoint: str
    raw: str
    rejects: str
    marts: str
    state: str
    spoilage: str
    arbitrage: str


STAGES = ["ingest", "mart_build", "source_tests", "spoilage_refresh", "arbitrage_refresh"]


def nightly_refresh(
    spark: SparkSession,
    records: DataFrame,
    raw_base: DataFrame,
    commodity_prices: DataFrame,
    spoilage_reference: DataFrame,
    metadata: DataFrame,
    markets: DataFrame,
    paths: NightlyPaths,
) -> DataFrame:
    """Run the whole chain in order and report (stage_order, stage, status, rows_written).

    ``records`` is a streaming source of topic records; the ingest runs in backfill mode until
    caught up and resumes from its checkpoint on the next run. The raw table is ``raw_base``
    plus every reading the ingest has landed, so later stages see the new rows. The first stage
    that raises is 'failed' and later ones are 'skipped'.
    """
    results: list[tuple[int, str, str, int | None]] = []

    def landed_count() -> int:
        landed = read_if_present(spark, paths.raw, READING)
        return 0 if landed is None else landed.count()

    def ingest() -> int:
        before = landed_count()
        await_all(
            start_topic_ingest(records, IngestPaths(paths.raw, paths.rejects, paths.topic_checkpoint))
        )
        return landed_count() - before

    def raw_readings() -> DataFrame:
        base = raw_base.select(*READING_COLUMNS)
        if landed_count() == 0:
            return base
        return base.unionByName(spark.read.parquet(paths.raw).select(*READING_COLUMNS))

    def build() -> int:
        summary = mart_build(spark, raw_readings(), commodity_prices, paths.marts)
        rows = {r.relation: r.row_count for r in summary.collect()}
        return sum(rows[n] for n, kind in RELATION_KINDS if kind == "table")

    def tests() -> int:
        quality.source_tests(marts.staged_readings(raw_readings())).collect()
        return 0

    def refresh_spoilage() -> int:
        return spoilage_refresh(
            spark, raw_readings(), spoilage_reference, paths.state, paths.spoilage
        ).count()

    def refresh_arbitrage() -> int:
        return arbitrage_refresh(spark, paths.spoilage, metadata, markets, paths.arbitrage).count()

    steps = [ingest, build, tests, refresh_spoilage, refresh_arbitrage]
    failed = False
    for i, (name, step) in enumerate(zip(STAGES, steps), start=1):
        if failed:
            results.append((i, name, "skipped", None))
            continue
        try:
            results.append((i, name, "ok", int(step())))
        except Exception:
            logger.exception("stage %s failed; later stages are skipped", name)
            failed = True
            results.append((i, name, "failed", None))
    return spark.createDataFrame(
        results, "stage_order int, stage string, status string, rows_written bigint"
    )


def range_validation(
    spark: SparkSession, raw: DataFrame, quarantine_path: str, clean_path: str, **limits
) -> DataFrame:
    """Write readings failing a physical-range check to quarantine and the rest to a clean table.

    The checks are evaluated once; both tables are written from that one pass (the checked rows
    are stored in quarantine, then the clean table is the passing rows). Returns the quarantine.
    """
    checked = quality.range_checked(raw, **limits)
    quality.quarantined(checked).write.mode("overwrite").parquet(quarantine_path)
    quality.range_clean(checked).write.mode("overwrite").parquet(clean_path)
    return spark.read.parquet(quarantine_path)


def csv_ingest(
    spark: SparkSession, lines: DataFrame, raw_path: str, reject_path: str, zone: str = "UTC"
) -> DataFrame:
    """Parse export lines; append accepted readings to the raw table and rejects to a reject table.

    Parsed lines are written once to a new folder below the work folder, and both outputs are
    cut from it, so lines are parsed a single time. Returns every parsed line with its status.
    """
    from frostline.sources import csv_lines

    parsed_path = work_path(spark, "csv_parsed")
    csv_lines.parse_csv_lines(lines, zone).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    csv_lines.accepted_csv_readings(parsed, with_position=False).write.mode("append").parquet(raw_path)
    csv_lines.rejected_csv_lines(parsed, lines).write.mode("overwrite").parquet(reject_path)
    return parsed


def publish_price_lists(
    spark: SparkSession, commodity_prices: DataFrame, city_prices: DataFrame, out_root: str
) -> DataFrame:
    """Publish the two price lists as dimension tables (and views) and return the long listing."""
    from frostline.sources import files

    for name, df in (("commodity_prices", commodity_prices), ("city_prices", city_prices)):
        path = os.path.join(out_root, name)
        df.write.mode("overwrite").parquet(path)
        spark.read.parquet(path).createOrReplaceTempView(name)
    return files.price_listing(spark.table("commodity_prices"), spark.table("city_prices"))


def publish_to_topic_folder(spark: SparkSession, readings: DataFrame, topic_path: str) -> DataFrame:
    """Append readings as unkeyed JSON records to a folder in the topic record layout.

    Each Spark partition becomes a topic partition with offsets from 0; this is the file
    counterpart of :func:`frostline.sources.messages.publish_readings`, and streaming ingest
    reads it back through :func:`frostline.streaming.sources.topic_mirror_stream`.
    """
    from frostline.sources import messages

    records = messages.topic_records(readings)
    messages.topic_mirror_records(records.select("value")).write.mode("append").parquet(topic_path)
    return spark.read.parquet(topic_path)
