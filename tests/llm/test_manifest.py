"""The Merkle manifest against a plain tree built in Python. All rows are made up for these tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from frostline.llm.manifest import LEAF_COLUMNS, merkle_proofs, received_copies_checked

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received_text string, root string, size long"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(values):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """Root, and for each node its (before, after) siblings from the bottom up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[a : a + 8] for a in range(0, len(nodes), 8)]
        for place, own in enumerate(below):
            run, j = runs[place // 8], place % 8
            for i in own:
                paths[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
        below = [sum(below[a : a + 8], []) for a in range(0, len(nodes), 8)]
        nodes = [_digest("".join(run)) for run in runs]
    return nodes[0], paths


def _expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["lang"]].append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r["doc_id"], _leaf([r[c] for c in LEAF_COLUMNS])))
        trees[name] = _tree([_leaf([r[c] for c in LEAF_COLUMNS]) for r in groups[name]])
    root, tops = _tree([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        for row, path in zip(groups[name], trees[name][1]):
            node = _leaf([row["received_text" if c == "text" else c] for c in LEAF_COLUMNS])
            for before, after in path + top:
                node = _digest(before + node + after)
            proof = _digest("".join(before + after for before, after in path + top))
            leaf = _leaf([row[c] for c in LEAF_COLUMNS])
            out.append((row["doc_id"], leaf, trees[name][0], root, proof, node, node == root))
    return sorted(out)


def _documents(spark, sizes):
    """Made-up documents: `sizes` names the number of them per language; every fourth copy is altered."""
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = []
    for i, lang in enumerate(langs):
        text = None if i % 11 == 5 else "" if i % 11 == 6 else f"Text é {i}"
        received = text.lower() if text and i % 4 == 0 else text
        rows.append(((i * 7919) % 100_003, text, lang, None if i % 5 == 0 else "web", i, received, "r", 0))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 1},
        {None: 9, "": 8, "a": 1, "b": 2, "é": 64, "z": 65, "en": 1100},
        {f"l{i}": 1 for i in range(20)},
    ],
)
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes):
    docs = _documents(spark, sizes)
    checked = received_copies_checked(docs)
    assert sorted(tuple(r) for r in checked.collect()) == _expected(docs.collect())


def test_repeated_rows_are_leaves_of_their_own(spark):
    docs = _documents(spark, {"en": 12})
    docs = docs.unionByName(docs)
    assert sorted(tuple(r) for r in received_copies_checked(docs).collect()) == _expected(docs.collect())


def test_no_leaves(spark):
    leaves = spark.createDataFrame([], "group string, key long, leaf string, item string")
    found = merkle_proofs(leaves)
    assert found.columns == ["group", "leaf", "item", "subroot", "root", "proof"]
    assert found.agg(F.count("*")).first()[0] == 0
