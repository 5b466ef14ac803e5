"""Shards of equal size by histogram sort, with DataFrame operations only.

Documents are ordered by a hash of their text. Splitters between shards are found by counting exact
bytes below candidate boundaries over all partitions, and looking closer only at the intervals that
hold a splitter, until each is within tolerance. Then every document is placed in one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.session import cut_lineage

#: Bits of the key that one counting step resolves: at most 2^10 candidates for each splitter.
STEP_BITS = 10
KEY_BITS = 63
#: Rows of a shard that one task numbers.
ROWS_PER_BUCKET = 100_000


def _key(*columns: Column) -> Column:
    """A non-negative 63-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def _refine(sized: DataFrame, key: str, targets: dict[int, int], slack: int) -> tuple[dict[int, int], dict[int, tuple[int, int]]]:
    """Boundary on `key` for each target number of bytes below it.

    The second result names the targets that fall inside one key value holding over `slack` bytes
    on either side: target -> (key value, bytes below that value).
    """
    found: dict[int, int] = {}
    brackets = {j: (0, 0) for j in targets}  # splitter -> interval at the current resolution, bytes below it
    shift, inside = KEY_BITS, {}
    while brackets:
        finer = max(0, shift - STEP_BITS)
        active = sorted({interval for interval, _ in brackets.values()})
        rows = sized.where(F.shiftright(key, shift).isin(active)) if shift < KEY_BITS else sized
        counts = rows.groupBy(F.shiftright(key, finer).alias("cell")).agg(F.sum("size").alias("size")).collect()
        cells = sorted((r["cell"], r["size"]) for r in counts)
        after = {}
        for j, (interval, below) in brackets.items():
            for cell, size in (c for c in cells if c[0] >> (shift - finer) == interval or shift == KEY_BITS):
                if below + size > targets[j]:
                    break
                below += size
            low, high = targets[j] - below, below + size - targets[j]
            if min(low, high) <= slack:
                found[j] = (cell if low <= high else cell + 1) << finer
            elif finer == 0:
                inside[j] = (cell, below)
            else:
                after[j] = (cell, below)
        brackets, shift = after, finer
    return found, inside


def shard_by_bytes(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.01
) -> DataFrame:
    """`docs` with columns size, shard and slot, in shards of nearly equal bytes.

    A document weighs its UTF-8 bytes plus one; a null text weighs one. Each boundary is within
    `tolerance` of a shard's mean size of its exact place. Equal texts share a shard, unless a
    boundary falls into a group of them too large for that: then the group is divided by id.
    `slot` numbers the rows of a shard from 0 without gaps. Input columns named size, shard or slot
    are replaced. Rows equal in text and id are never separated by a boundary.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "shard", "slot")]
    keyed = docs.select(
        *own,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        _key(text).alias("_key"),
        _key(F.col(id_col), text).alias("_tie"),
    )
    sized = cut_lineage(keyed.select("size", "_key", "_tie"))
    rows, total = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = {j: total * j // shards for j in range(1, shards)} if total else {}
    slack = int(total / shards * tolerance)
    found, inside = _refine(sized, "_key", targets, slack)
    bounds = {j: (at, 0) for j, at in found.items()}
    for value in {value for value, _ in inside.values()}:
        within = {j: targets[j] - below for j, (v, below) in inside.items() if v == value}
        ties, stuck = _refine(sized.where(F.col("_key") == value), "_tie", within, slack)
        bounds |= {j: (value, at) for j, at in ties.items()} | {j: (value, at) for j, (at, _) in stuck.items()}
    passed = [
        (F.when(F.col("_key") == key, F.col("_tie") >= tie).otherwise(F.col("_key") > key)).cast("int")
        for key, tie in bounds.values()
    ]
    shard = F.lit(0)
    for one in passed:
        shard = shard + one
    # Numbering goes by buckets of a shard, so that no task needs a whole shard.
    buckets = max(1, -(-rows // (shards * ROWS_PER_BUCKET)))
    placed = keyed.select("*", shard.alias("shard"), F.pmod("_tie", F.lit(buckets)).alias("_bucket"))
    before = (
        placed.groupBy("shard", "_bucket").agg(F.count("*").alias("_n"))
        .selectExpr("shard", "_bucket", "sum(_n) OVER (PARTITION BY shard ORDER BY _bucket) - _n AS _before")
    )
    numbered = placed.selectExpr("*", "row_number() OVER (PARTITION BY shard, _bucket ORDER BY _key, _tie) AS _row")
    return numbered.join(before, ["shard", "_bucket"]).select(
        *own, "size", "shard", (F.col("_before") + F.col("_row") - 1).cast("long").alias("slot")
    )
