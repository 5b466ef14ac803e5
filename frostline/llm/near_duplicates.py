"""Near-duplicate documents by a signature-coordinate inverted join.

Each distinct shingle set gets a MinHash signature. Sets are posted under every coordinate value;
the rarest coordinates of a set form its prefix, and two sets that agree on `MIN_COLLISIONS`
coordinates or more must meet under a prefix value. Values that one set alone has are skipped, so
ordinary documents drop out before anything is paired. Sets that meet form families; inside a
family, blocks of sets are compared: collisions are counted over whole signatures, pairs at or
above the threshold are confirmed on full shingle sets, and links become components.

A pair at the similarity limit of 0.8 agrees on 14 of 32 coordinates but for about one case in a
million, the only way a link can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.components import connected_components
from frostline.llm.words import Words, chunks, mix
from frostline.session import cut_lineage

COORDINATES = 32
MIN_COLLISIONS = 14
#: Sets compared in one task step; larger families are cut into blocks that are compared pairwise.
BLOCK_SETS = 256
#: Shingles whose occurrence matrix is held at a time when intersections are counted.
SLICE_SHINGLES = 8192

_MULTIPLIERS = np.random.default_rng(31).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_LABELS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def _set_key(shingles: np.ndarray) -> bytes:
    """128-bit name of a shingle set."""
    parts = [mix(shingles ^ _LABELS[k]).sum(dtype=np.uint64) for k in (0, 1)]
    return np.array(parts, np.uint64).tobytes()


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Coordinate values, one row for each of the non-empty sets."""
    values = np.concatenate(sets)
    begins = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    columns = [np.minimum.reduceat(values * m, begins) for m in _MULTIPLIERS]
    return np.stack(columns, axis=1) ^ _LABELS


def _describe(words_per_shingle: int, with_sets: bool):
    """Task function: set key, size and signature (or the set itself) of every text."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for start, run_texts in chunks(texts):
                sets = Words(run_texts, fold_case=True).shingle_sets(words_per_shingle)
                out = frame.iloc[start : start + len(sets)].drop(columns="text")
                out["set_key"] = [_set_key(s) if len(s) else None for s in sets]
                if with_sets:
                    out["shingles"] = [s.tobytes() for s in sets]
                else:
                    full = [s for s in sets if len(s)]
                    rows = iter(_signatures(full).view(np.int64).tolist() if full else [])
                    out["n_shingles"] = [len(s) for s in sets]
                    out["signature"] = [next(rows) if len(s) else None for s in sets]
                yield out

    return run


def _intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Exact sizes of the intersections of every left with every right set."""
    a, b = np.concatenate(left), np.concatenate(right)
    shared = np.intersect1d(a, b)
    total = np.zeros((len(left), len(right)), np.float32)

    def occurrences(values: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(shared, values)
        hit = (at < len(shared)) & (shared[np.minimum(at, len(shared) - 1)] == values)
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit], at[hit]

    if len(shared):
        (rows_a, at_a), (rows_b, at_b) = occurrences(a, left), occurrences(b, right)
        for begin in range(0, len(shared), SLICE_SHINGLES):
            width = min(SLICE_SHINGLES, len(shared) - begin)
            sides = []
            for rows, at, sets in ((rows_a, at_a, left), (rows_b, at_b, right)):
                use = (at >= begin) & (at < begin + width)
                side = np.zeros((len(sets), width), np.float32)
                side[rows[use], at[use] - begin] = 1
                sides.append(side)
            total += sides[0] @ sides[1].T
    return total


def _links(keys: list[bytes], shingles: list[bytes], blocks: np.ndarray, percent: int) -> list[tuple[bytes, bytes]]:
    """Links that join the similar sets of two blocks (or of one), a spanning tree of them."""
    sets = [np.frombuffer(s, np.uint64) for s in shingles]
    signatures = _signatures(sets)
    first = np.flatnonzero(blocks == blocks.min())
    second = np.flatnonzero(blocks == blocks.max())
    collisions = np.zeros((len(first), len(second)), np.int16)
    for k in range(COORDINATES):
        collisions += signatures[first, k][:, None] == signatures[second, k][None, :]
    retained = collisions >= MIN_COLLISIONS
    rows, cols = np.flatnonzero(retained.any(axis=1)), np.flatnonzero(retained.any(axis=0))
    if not len(rows):
        return []
    left, right = first[rows], second[cols]
    common = _intersections([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
    sizes = np.array([len(s) for s in sets], np.int64)
    union = sizes[left][:, None] + sizes[right][None, :] - common
    similar = retained[np.ix_(rows, cols)] & (100 * common >= percent * union)
    a, b = np.nonzero(similar)
    a, b = left[a], right[b]
    root = np.arange(len(sets))
    links = []
    while len(a):
        # Every root takes the smallest neighbour; the link that did it is kept.
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        high, low = np.maximum(ra, rb), np.minimum(ra, rb)
        order = np.lexsort((low, high))
        head = order[np.concatenate(([True], high[order][1:] != high[order][:-1]))] if len(order) else order
        parent = np.arange(len(sets))
        parent[high[head]] = low[head]
        links += [(keys[x], keys[y]) for x, y in zip(a[head], b[head])]
        while (parent != parent[parent]).any():
            parent = parent[parent]
        root = parent[root]
    return links


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to.

    Words are runs between ASCII white space, with A-Z lower-cased; a document is the set of its
    distinct `words_per_shingle`-word shingles (all its words as one shingle, if there are fewer).
    Documents are linked when the intersection of their sets is `percent` per cent of the union or
    more; `percent` below 80 lowers the recall of the candidate search.

    Returns (`id_col`, n_shingles, component_id, kept): one row per input row. `component_id` is the
    smallest id reachable over links, `kept` marks the document that carries it. Null and wordless
    texts have no shingles and form components of their own. Rows with one id are one document; a
    null id is never the smallest and such a row is kept only if its component has no id at all.
    Other input columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = dict(rows.dtypes)["id"]
    described = cut_lineage(
        rows.mapInPandas(
            _describe(words_per_shingle, with_sets=False),
            f"id {id_type}, set_key binary, n_shingles long, signature array<long>",
        )
    )
    sets = described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature")
    )
    member = _families(sets)
    edges = _confirmed_links(rows, member, words_per_shingle, percent)
    components = connected_components(edges)
    linked = (
        described.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("first_id"))
        .join(components.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = linked.join(smallest, "component").select("set_key", "component_id")
    return (
        described.drop("signature").join(found, "set_key", "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.expr("id <=> component_id").alias("kept"))
    )


def _families(sets: DataFrame) -> DataFrame:
    """(set_key, id, family) of the sets that meet another one under a prefix value."""
    postings = cut_lineage(sets.select("set_key", "id", F.explode("signature").alias("value")))
    shared = postings.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    # Values of one holder come first in the order from rare to common and fill the prefix.
    prefix = (
        postings.join(shared, "value")
        .groupBy("set_key", "id")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("values"))
        .where(F.size("values") >= MIN_COLLISIONS)
        .select("set_key", "id", F.explode(F.expr(f"slice(values, 1, size(values) - {MIN_COLLISIONS - 1})")).alias("at"))
        .select("set_key", "id", F.col("at.value").alias("value"))
    )
    prefix = cut_lineage(prefix)
    # A value is a node as well: its name is shorter than a set key, so the two never coincide.
    families = connected_components(prefix.select("set_key", F.expr("unhex(lpad(hex(value), 16, '0'))")))
    return (
        prefix.select("set_key", "id").distinct()
        .join(families.withColumnRenamed("node", "set_key"), "set_key")
        .withColumnRenamed("component", "family")
    )


def _confirmed_links(rows: DataFrame, member: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Edges between set keys whose sets are similar, enough of them to keep components whole."""
    member = cut_lineage(member)
    sizes = member.groupBy("family").agg(F.count("*").alias("members")).where("members > 1")
    total = sizes.agg(F.sum("members")).first()[0] or 0
    bins = max(1, total // BLOCK_SETS)
    large = F.col("members") > BLOCK_SETS
    salts = F.ceil(F.col("members") / BLOCK_SETS).cast("long")
    placed = member.join(sizes, "family").select(
        "set_key",
        "id",
        # Small families share a bin; a large one is cut into blocks of its own.
        F.when(large, F.xxhash64("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(bins))).alias("bin"),
        F.when(large, salts).otherwise(1).alias("blocks"),
        F.when(large, F.pmod(F.xxhash64("set_key"), salts)).otherwise(0).alias("block"),
    )
    contents = (
        rows.join(placed.select("id").distinct(), "id", "left_semi")
        .mapInPandas(
            _describe(words_per_shingle, with_sets=True),
            f"id {dict(rows.dtypes)['id']}, set_key binary, shingles binary",
        )
        .join(placed, ["id", "set_key"])
        .dropDuplicates(["set_key"])
    )
    others = F.explode(F.expr("sequence(0L, blocks - 1)"))
    paired = contents.select("*", others.alias("other")).select(
        "bin", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "set_key", "shingles"
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        blocks = group["block"].to_numpy()
        if group["low"].iat[0] != group["high"].iat[0] and len(np.unique(blocks)) < 2:
            return pd.DataFrame({"a": [], "b": []})
        found = _links(group["set_key"].tolist(), group["shingles"].tolist(), blocks, percent)
        return pd.DataFrame(found, columns=["a", "b"])

    return paired.groupBy("bin", "low", "high").applyInPandas(compare, "a binary, b binary")
