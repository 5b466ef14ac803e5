"""Repair of container and commodity names that were typed in another case or with stray spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.operators.joins import bounded_broadcast
from frostline.schemas import READING_COLUMNS


def _folded(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), r"(?U)^\s+|\s+$", "")


def name_repairs(landed: DataFrame, known: DataFrame) -> DataFrame:
    """`landed_name` and `known_name` for each landed name that is a variant of exactly one known name.

    Both inputs have one column, which may repeat names.
    """
    landed, known = landed.toDF("landed_name").distinct(), known.toDF("known_name").distinct()
    unique = (
        known.where("known_name IS NOT NULL")
        .groupBy(_folded(F.col("known_name")).alias("folded"))
        .agg(F.min("known_name").alias("known_name"), F.count("*").alias("fits"))
        .where("fits = 1")
    )
    variants = landed.withColumn("folded", _folded(F.col("landed_name")))
    return variants.join(unique, "folded").where("landed_name <> known_name").select("landed_name", "known_name")


def repair_names(readings: DataFrame, containers: DataFrame, commodities: DataFrame) -> DataFrame:
    """`readings` with repaired `container_id` and `commodity_type`, and both as they had landed.

    Known names come from the columns of the same name in `containers` and `commodities`. Every
    other value stays as it is. Only the repairs are joined to the readings, not all names.
    """
    out = readings.select(*READING_COLUMNS)
    for column, known in (("container_id", containers), ("commodity_type", commodities)):
        repairs = name_repairs(readings.select(column), known.select(column)).toDF(f"_{column}", f"_known_{column}")
        out = out.join(bounded_broadcast(repairs), F.col(column) == F.col(f"_{column}"), "left")
    repaired = {c: F.coalesce(f"_known_{c}", c).alias(c) for c in ("container_id", "commodity_type")}
    return out.select(
        *(repaired.get(c, F.col(c)) for c in READING_COLUMNS),
        F.col("container_id").alias("landed_container_id"),
        F.col("commodity_type").alias("landed_commodity_type"),
    )
