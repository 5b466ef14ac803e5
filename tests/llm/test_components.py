import random

from frostline.llm.components import connected_components


def _expected(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def _found(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_matches_sequential_union_find(spark):
    draw = random.Random(5)
    path = [(i, i + 1) for i in range(1000, 1040)]
    shuffled = draw.sample(range(2000, 2060), 60)
    edges = path + list(zip(shuffled, shuffled[1:])) + [(3000, i) for i in range(3001, 3200)]
    edges += [(draw.randrange(400), draw.randrange(400)) for _ in range(220)]
    edges += edges[:20] + [(7, None), (None, None), (9999, 9999)]
    assert _found(spark, edges) == _expected(edges)


def test_no_edges_give_no_rows(spark):
    assert _found(spark, []) == {}
