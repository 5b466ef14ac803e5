"""Combining reading sets: unions with provenance and insert-only merges.

Full-row identity (all nine columns equal, NULL equal to NULL) is expressed with null-safe
equality, which Spark plans as an ordinary hash-partitioned join or aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.schemas import READING_COLUMNS


def unify_readings(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct full reading across named sources, with copies and source names."""
    tagged = [
        df.select(*READING_COLUMNS, F.lit(name).alias("_source")) for name, df in sources.items()
    ]
    union = reduce(lambda a, b: a.unionByName(b), tagged)
    return union.groupBy(*READING_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("_source")).alias("sources"),
    )


def full_row_match(left: DataFrame, right: DataFrame):
    """Null-safe equality of all reading columns between two aliased DataFrames."""
    return reduce(
        lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in READING_COLUMNS]
    )


def rows_not_in(source: DataFrame, target: DataFrame) -> DataFrame:
    """Distinct source readings that the target does not already hold (full-row identity)."""
    src = source.select(*READING_COLUMNS).distinct()
    tgt = target.select(*READING_COLUMNS)
    return src.join(tgt, full_row_match(src, tgt), "left_anti")
