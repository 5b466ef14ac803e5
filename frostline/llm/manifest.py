"""Merkle tree over a table: one root vouches for all rows, and a short proof for each one.

Every row is a leaf. Leaves of one group (say, a language) stand in order; each eight consecutive ones are
hashed into a node, those again, until one is left: the group's subroot. The subroots form the last
tree in the same way. A row's proof lists its siblings on the way up, so that whoever knows the root
can check a copy of the row without the rest of the table.

A leaf's rank is written in digits of base eight. Rows are dealt out once by blocks of 512 leaves,
and each grouping takes away one digit, nesting the nodes below in the new node. Unfolding the nested
nodes gives every leaf its siblings. Above the blocks, the same is done with one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.session import cut_lineage

FANOUT = 8
#: Digits of the rank within a block.
DIGITS = 3
BLOCK = FANOUT**DIGITS

#: Documents' columns that a leaf covers, in order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: Column) -> Column:
    """Hexadecimal SHA-256 of a text."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows read the same; null is `-`."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded_root(leaf: Column, proof: Column) -> Column:
    """Root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level, left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """`nodes` (tree, hash, item) with their rank in the tree and its size.

    Ranks come from places in a range partitioning and the counts of its parts, so that a tree that
    holds most rows is still spread over all tasks.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = cut_lineage(ordered.select("tree", "hash", "item", F.monotonically_increasing_id().alias("place")))
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = parts.selectExpr(
        "tree", "part", "sum(n) OVER (PARTITION BY tree ORDER BY part) - n - first AS shift", "sum(n) OVER (PARTITION BY tree) AS size"
    )
    return placed.join(before, ["tree", "part"]).select("tree", (F.col("place") + F.col("shift")).alias("rank"), "size", "hash", "item")


def _level_size(level: int) -> Column:
    """Nodes of the tree after so many groupings."""
    return F.ceil(F.col("size") / FANOUT**level)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, rank, size, hash, item) nested in one row per block: tree, block, size, hash, children."""
    digits = [f"digit{k}" for k in range(1, DIGITS)]
    rows = nodes.select(
        "tree", "size", F.expr(f"rank div {BLOCK}").alias("block"),
        *[F.expr(f"rank div {FANOUT**k} % {FANOUT}").alias(d) for k, d in enumerate(digits, 1)],
        F.struct(F.expr(f"rank % {FANOUT}").alias("digit"), "hash", "item").alias("node"),
    ).repartition("tree", "block")
    for level in range(DIGITS):
        children = rows.groupBy("tree", "block", "size", *digits[level:]).agg(F.array_sort(F.collect_list("node")).alias("children"))
        # The last node of a tree is not hashed again.
        joined = F.when(_level_size(level) > 1, digest(F.array_join("children.hash", ""))).otherwise(F.col("children")[0]["hash"])
        hashed = children.withColumn("hash", joined)
        if level < DIGITS - 1:
            node = F.struct(F.col(digits[level]).alias("digit"), "hash", "children").alias("node")
            rows = hashed.select("tree", "block", "size", *digits[level + 1 :], node)
    return hashed.select("tree", "block", "size", "hash", "children")


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """Layers of blocks, lowest first; in the last one every tree is a single block."""
    layers = []
    while True:
        layers.append(cut_lineage(_blocks(nodes)))
        if layers[-1].where(F.col("size") > BLOCK).isEmpty():
            return layers
        nodes = layers[-1].select(
            "tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "hash", F.lit(None).cast("string").alias("item")
        )


def _descended(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Leaves of the trees with their proofs.

    `above` has a row per tree: tree, block 0, the proof of the tree's last node, and columns to hand down.
    """
    handed = [c for c in above.columns if c not in ("tree", "block", "proof")]
    for layer in reversed(layers):
        rows = layer.join(above.select("tree", "block", "proof", *handed), ["tree", "block"]).select("tree", "size", F.col("block").alias("rank"), "proof", "children", *handed)
        for level in reversed(range(DIGITS)):
            hashes = F.col("children.hash")
            opened = F.transform(
                "children",
                lambda child, i: F.struct(
                    child.alias("node"),
                    F.array_join(F.slice(hashes, 1, i), "").alias("before"),
                    F.array_join(F.slice(hashes, i + 2, FANOUT), "").alias("after"),
                ),
            )
            step = F.array(F.struct("child.before", "child.after"))
            rows = rows.select("tree", "size", "rank", "proof", *handed, F.explode(opened).alias("child")).select(
                "tree", "size", (F.col("rank") * FANOUT + F.col("child.node.digit")).alias("rank"),
                F.when(_level_size(level) > 1, F.concat(step, "proof")).otherwise(F.col("proof")).alias("proof"), *handed,
                *(["child.node.children"] if level else ["child.node.hash", "child.node.item"]),
            )
        above = rows.withColumnRenamed("rank", "block")
    return above.drop("size", "block")


def merkle_proofs(leaves: DataFrame) -> DataFrame:
    """Proof of every leaf, and the roots it leads to.

    `leaves` has `group` (a text), `key` (their order in the group), `leaf` (a digest) and `item`
    (anything to keep with the leaf). Returns group, leaf, item, subroot, root and proof: for each
    level, from the leaf up, the joined digests `before` and `after` it among the nodes hashed together.

    Groups follow each other bytewise, a null group first; it is a group like any other. Null keys
    come first, rows of equal key are ordered by leaf, and repeated rows are leaves of their own.
    An only leaf is its subroot, an only subroot is the root; no leaves give no rows.
    """
    # A null group sorts before all texts, the empty one included.
    named = leaves.select(
        F.coalesce(F.concat(F.lit("+"), "group"), F.lit("")).alias("tree"), "key", F.col("leaf").alias("hash"), "item"
    )
    layers = _climbed(_numbered(named, "key", "hash"))
    subroots = layers[-1].select(F.lit("").alias("tree"), "hash", F.col("tree").alias("item"))
    top = _climbed(_numbered(subroots, "item"))
    root = top[-1].select("tree", "block", F.expr("cast(array() AS array<struct<before string, after string>>)").alias("proof"), F.col("hash").alias("root"))
    groups = _descended(top, root).select(
        F.col("item").alias("tree"), F.lit(0).cast("long").alias("block"), "proof", F.col("hash").alias("subroot"), "root"
    )
    return _descended(layers, groups).select(
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("group"), F.col("hash").alias("leaf"), "item", "subroot", "root", "proof"
    )


def received_copies_checked(docs: DataFrame) -> DataFrame:
    """Builds the manifest of documents and checks their received copies against it.

    `docs` has the columns of documents and `received_text`, the text as it arrived. Groups are
    languages, leaves are ordered by doc_id. Returns doc_id, leaf, subroot, root, proof_sha256,
    folded_root (from the received copy) and verified.
    """
    received = [F.col("received_text") if c == "text" else F.col(c) for c in LEAF_COLUMNS]
    leaves = docs.select(
        F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf_digest(*map(F.col, LEAF_COLUMNS)).alias("leaf"),
        F.struct("doc_id", leaf_digest(*received).alias("received")).alias("item"),
    )
    folded = merkle_proofs(leaves).select(
        "item.doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
        folded_root(F.col("item.received"), F.col("proof")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
