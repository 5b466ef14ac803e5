"""Fuzzy removal of lines that other documents repeat.

Equal lines share a key, whatever their length. Lines also get MinHash signatures over character
shingles. Lines that agree on a band of their signature
are compared by the exact Jaccard similarity of their shingle sets, similar ones are joined by
union-find, and each component keeps the line that comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.components import connected_components
from frostline.llm.line_shingles import OUTLINE_WORDS, outlines, signatures, similar_pairs
from frostline.operators.joins import bounded_broadcast
from frostline.session import cut_lineage

#: Lines without a letter or digit (brackets, rules, list marks) are structure and always stay.
HAS_WORDS = r"[\p{L}\p{N}]"
SIMILARITY = 0.8
#: Lines of a band that all its others are compared with first.
COMMON_LINES = 16
#: Keys of lines are broadcast up to this number (16 bytes each), and joined by shuffle beyond it.
BROADCAST_KEYS = 2_000_000


def _posted(lines: DataFrame) -> DataFrame:
    """(line_key, holders, band, n) of the lines that share a band of their signature with another line."""
    signed = lines.select("line_key", "line").mapInArrow(signatures, "line_key long, holders long, band long")
    # Most lines are like no other; they go here, before anything is stored.
    band = Window.partitionBy("band")
    shared = (
        signed.repartition("band")
        .select("*", F.min("line_key").over(band).alias("low"), F.max("line_key").over(band).alias("high")).where("low < high")
        .groupBy("band", "line_key").agg(F.sum("holders").alias("holders"))
    )
    return cut_lineage(shared.select("line_key", "holders", "band", F.count("*").over(band).alias("n")))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, row_key, at, line, line_key) of every line that holds words."""
    text = F.col(text_col).cast("string")
    return (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row_key"), F.posexplode(F.split(text, "\n")))
        .select("id", "row_key", F.col("pos").alias("at"), F.trim("col").alias("line"))
        .where(F.col("line").rlike(HAS_WORDS))
        .select("*", F.xxhash64("line").alias("line_key"))
    )


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs of line keys whose shingle sets are similar."""
    side = {end: texts.select(F.col("line_key").alias(end), F.col("line").alias(f"line_{end}")) for end in "ab"}
    both = pairs.join(side["a"], "a").join(side["b"], "b").select("a", "b", "line_a", "line_b")
    return both.mapInArrow(similar_pairs(SIMILARITY), "a long, b long")


def _meet(left: DataFrame, right: DataFrame, apart: str) -> DataFrame:
    """Pairs of one band that may be similar.

    Every element that only one of two sets has changes at most one bit between their outlines. So
    pairs whose outlines differ in more bits than similar sets have such elements are left out, and
    no similar pair is.
    """
    other = right.select("band", *(F.col(c).alias(f"other_{c}") for c in right.columns if c != "band"))
    differ = " + ".join(f"bit_count(bits{w} ^ other_bits{w})" for w in range(OUTLINE_WORDS))
    near = f"least(size, other_size) >= {SIMILARITY} * greatest(size, other_size)"
    may_be = f"{differ} <= {(1 - SIMILARITY) / (1 + SIMILARITY)} * (size + other_size) + 1e-6"
    found = left.join(other, "band").where(near).where(apart).where(may_be)
    return found.select(F.least("line_key", "other_line_key").alias("a"), F.greatest("line_key", "other_line_key").alias("b")).distinct()


def _components(lines: DataFrame) -> DataFrame:
    """(line_key, component) of the lines that are similar to another one."""
    posted = _posted(lines)
    # Texts take an eighth of the room of their shingles, which few lines need more than once.
    shared = (
        lines.join(bounded_broadcast(posted.select("line_key").distinct(), BROADCAST_KEYS), "line_key", "left_semi")
        .groupBy("line_key").agg(F.first("line").alias("line"))
    )
    bits = ", ".join(f"bits{w} long" for w in range(OUTLINE_WORDS))
    texts = cut_lineage(shared.mapInArrow(outlines, f"line_key long, line string, size int, {bits}"))
    met = posted.join(texts.drop("line"), "line_key")

    # First each line meets the most common lines of its bands, whose variants the others mostly are;
    # that joins most groups in linear work, and is all there is to do in small bands.
    order = Window.partitionBy("band").orderBy(F.desc("holders"), "line_key")

    def common(lines: DataFrame) -> DataFrame:
        return lines.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON_LINES).drop("rank")

    links = cut_lineage(_similar(_meet(met, common(met), "line_key <> other_line_key"), texts))

    # Then the other lines of a band meet, where they are still apart.
    large = posted.where(F.col("n") > COMMON_LINES)
    others = large.join(common(large).select("band", "line_key"), ["band", "line_key"], "left_anti")
    joined = connected_components(links).withColumnRenamed("node", "line_key")
    labelled = cut_lineage(others.join(joined, "line_key", "left").withColumn("own", F.coalesce("component", "line_key")).drop("component"))
    mixed = labelled.groupBy("band").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high")
    apart = labelled.join(mixed.select("band"), "band").join(texts.drop("line"), "line_key")
    rest = cut_lineage(_meet(apart, apart, "line_key < other_line_key AND own <> other_own"))
    return connected_components(links.unionByName(_similar(rest, texts))).withColumnRenamed("node", "line_key")


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with repeated lines taken out of the text, and the column removed_lines.

    Of all lines that are equal or similar, directly or through others, the one with the smallest
    id and place stays. Lines are compared without outer spaces; those without a letter or
    digit stay, and those under five characters go only if equal. Every row stays, its text maybe empty; a null text stays null. Rows equal in id and text are one document: what
    stays in one stays in all. An input column named removed_lines is replaced.
    """
    lines = _lines(docs, id_col, text_col)
    equal = lines.groupBy("line_key").count().where("count > 1").select("line_key")
    repeated = equal.join(_components(lines), "line_key", "full").select("line_key", F.coalesce("component", "line_key").alias("component"))
    held = cut_lineage(lines.select("id", "at", "row_key", "line_key").join(repeated, "line_key"))
    kept = held.groupBy("component").agg(F.min(F.struct("id", "at", "row_key")).alias("kept"))
    dropped = (
        held.join(kept, "component")
        .where("row_key <> kept.row_key OR at <> kept.at")
        .groupBy("row_key")
        .agg(F.collect_set("at").alias("gone"))
    )
    text = F.col(f"`{text_col}`").cast("string")
    own = [c for c in docs.columns if c != "removed_lines"]
    left = F.expr("array_join(filter(split(_text, '\n'), (line, i) -> NOT array_contains(gone, i)), '\n')")
    return (
        docs.select(*(F.col(f"`{c}`") for c in own), text.alias("_text"), F.xxhash64(F.col(id_col), text).alias("row_key"))
        .join(dropped, "row_key", "left")
        .select(
            *((F.when(F.col("gone").isNull(), F.col("_text")).otherwise(left)).alias(c) if c == text_col else F.col(f"`{c}`") for c in own),
            F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("removed_lines"),
        )
    )
