"""Document operators against brute-force versions. All texts are made up from drawn words."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from frostline.llm import line_dedup, line_shingles
from frostline.llm.decontamination import benchmark_overlaps, without_leaks
from frostline.llm.near_duplicates import near_duplicates
from frostline.llm.quality_neighbours import score_quality, train_neighbour_vote
from frostline.llm.quality_rules import MEASURES, _best_steps, choose_cutoffs, quality_rules
from frostline.llm.sharding import shard_by_bytes

SCHEMA = "doc_id long, text string, signature string, quality string, size string"


def _text(draw, words):
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(words))


def _edited(draw, text, share):
    return " ".join(_text(draw, 1) if draw.random() < share else w for w in text.split())


def _docs(spark, texts):
    """Rows with further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "s", "q", "z") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    base = [_text(draw, draw.randint(20, 120)) for _ in range(12)]
    near = [_edited(draw, t, draw.choice([0.01, 0.03, 0.06])) for t in base for _ in range(6)]
    other = [_text(draw, draw.randint(1, 60)) for _ in range(40)]
    odd = [None, "", " \n\t ", "one", "One", "a b c", base[0], base[0], base[0].upper(), "é " * 30, _text(draw, 5000)]
    return base + near + other + odd


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def _components(sets, linked):
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if linked(sets[i], sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = [_shingles(t, 4) for t in texts]
    expected = _components(sets, lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b))
    found = {r["doc_id"]: r for r in near_duplicates(_docs(spark, texts), words_per_shingle=4).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())
    assert len(set(expected)) < len(texts) - 20


def test_large_family_is_compared_in_blocks(spark):
    draw = random.Random(8)
    base = _text(draw, 150)
    texts = [_edited(draw, base, 0.02) for _ in range(600)]
    sets = [_shingles(t, 5) for t in texts]
    expected = _components(sets, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(_docs(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == expected


def test_quality_counts_and_guaranteed_cutoffs(spark, texts):
    draw = random.Random(4)
    noisy = [" ".join(w + draw.choice(["###", "$$$", ""]) for w in _text(draw, 60).split()) for _ in range(60)]
    good = [_text(draw, draw.randint(10, 300)) for _ in range(500)]
    docs = _docs(spark, texts + noisy + good)
    first = len(texts)
    marks = [(first + i, 0) for i in range(60)] + [(first + 60 + i, 1) for i in range(500)] + [(None, 1), (3, None)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int")
    cutoffs = choose_cutoffs(docs, labels)
    assert {measure for _, measure in cutoffs} == {"symbol_share"}
    found = {r["doc_id"]: r["quality"] for r in quality_rules(docs, cutoffs).collect()}
    assert not any(found[first + i]["kept"] for i in range(60))
    assert all(found[first + 60 + i]["kept"] for i in range(500))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))


def test_cutoffs_keep_their_promise_together():
    """Four measures that each reject 2 % of the good documents, none of them the same ones."""
    shape = [len(cutoffs) + 1 for _, cutoffs in MEASURES.values()]
    seen = np.zeros((2, *shape), int)
    for axis, size in enumerate(shape):
        place = [0] * len(shape)
        place[axis] = size - 1
        seen[(0, *place)], seen[(1, *place)] = 300, 40
    seen[1, 0, 0, 0, 0] = 2000 - 160
    steps = _best_steps(seen, 0.05, 0.025)
    assert sum(s > 0 for s in steps) == 1  # Two reject 4 %, which 2,000 documents do not prove to be under 5 %.
    assert sum(s > 0 for s in _best_steps(seen, 0.07, 0.025)) == 2 and _best_steps(seen * 0, 0.05, 0.025) == (0, 0, 0, 0)


def test_few_labels_reject_nothing(spark):
    docs = _docs(spark, ["a### b### " * 30])
    assert choose_cutoffs(docs, spark.createDataFrame([(0, 1)], "doc_id long, quality int")) == {}


def test_neighbour_vote_on_held_out_texts(spark):
    draw = random.Random(6)
    good = [_text(draw, draw.randint(5, 80)).capitalize() + "." for _ in range(150)]
    bad = [" | ".join(_text(draw, draw.randint(5, 80)).split()) for _ in range(150)]
    docs = _docs(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, train_neighbour_vote(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i < 150) for i in range(1, 300, 2))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 302
    assert train_neighbour_vote(docs, labels.limit(0)) is None


def test_leaks_survive_substitutions(spark):
    draw = random.Random(9)
    items = [_text(draw, 40) for _ in range(30)] + [None, "short item"]
    whole = [f"{_text(draw, 30)} {t}, {_text(draw, 30)}" for t in items[:10]]
    changed = [f"{_text(draw, 10)}\n{_edited(draw, t.upper(), 0.1)}" for t in items[10:20]]
    clean = [_text(draw, 200) for _ in range(20)] + [None, "", "short item"]
    docs = _docs(spark, whole + changed + clean)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(i, i) for i in range(20)}
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == list(range(20, 43))


def test_short_items_leak_whole_by_half_or_with_a_changed_word(spark):
    draw = random.Random(10)
    items = [_text(draw, n) for n in (3, 5, 7, 9, 11, 12, 16, 21)] + ["水的化学式是什么东西呢", "กขคงจฉชซญดตถทธนบ"]
    around = [(_text(draw, 20), _text(draw, 20)) for _ in range(60)]
    whole = [(i, f"{a} {t}. {b}") for i, (t, (a, b)) in enumerate(zip(items, around))]
    whole[8] = (8, "请问水的化学式是什么东西呢谢谢")
    changed = []
    for i in range(2, 8):
        words = items[i].split()
        changed += [(i, " ".join([around[i][0], *words[:k], "changed", *words[k + 1 :], around[i][1]])) for k in range(len(words))]
    half = [(i, f"{around[i][0]} {' '.join(items[i].split()[: (len(items[i].split()) + 1) // 2])} {around[i][1]}") for i in range(4, 8)]
    clean = [(None, f"{around[i][0]} {' '.join(items[i].split()[:-1])}") for i in (0, 1)] + [(None, "水的化学课")]
    cases = whole + changed + half + clean
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_overlaps(_docs(spark, [t for _, t in cases]), benchmark).collect()}
    assert found == {(k, i) for k, (i, _) in enumerate(cases) if i is not None}


def test_items_that_share_an_id(spark):
    draw = random.Random(14)
    items = [_text(draw, n) for n in (40, 12, 25)]
    benchmark = spark.createDataFrame([(7, t) for t in items], "item_id long, text string")
    cases = [f"{_text(draw, 20)} {t} {_text(draw, 20)}" for t in items] + [_text(draw, 100)]
    found = benchmark_overlaps(_docs(spark, cases), benchmark).collect()
    assert sorted(map(tuple, found)) == [(0, 7, 40, 40), (1, 7, 12, 12), (2, 7, 25, 25)]


def test_scattered_equal_words_are_no_leak(spark):
    draw = random.Random(11)
    item, other = _text(draw, 400).split(), _text(draw, 400).split()
    scattered = [w if i < 11 or i % 30 == 0 else o for i, (w, o) in enumerate(zip(item, other))]
    passage = other[:50] + item[200:213] + other[50:]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = benchmark_overlaps(_docs(spark, [" ".join(scattered), " ".join(passage)]), benchmark).collect()
    assert [r["doc_id"] for r in found] == [1]


def test_one_of_similar_lines_stays(spark):
    draw = random.Random(12)
    common = [_text(draw, 25) for _ in range(4)]
    texts = ["\n".join([_text(draw, 12), _edited(draw, draw.choice(common), 0.03), "{", _text(draw, 30)]) for _ in range(40)]
    texts += [None, "", common[0], "\n".join([common[1]] * 3), "{\n{"]
    texts += ["All rights reserved.\nab\n* * *", "(All rights reserved.\nab\n* * *\nabc", "hahahaha", "haha" * 20, "今天天气很好。", "今天天气很好。"]
    lines = sorted({x.strip() for t in texts if t for x in t.split("\n") if re.search(r"[^\W_]", x)})
    sets = [{x[i : i + 5] for i in range(len(x) - 4)} for x in lines]
    component = dict(zip(lines, _components(sets, lambda a, b: a and len(a & b) >= 0.8 * len(a | b))))
    seen, expected = set(), []
    for text in texts:
        kept = []
        for x in text.split("\n") if text is not None else []:
            key = component.get(x.strip())
            if key is None or key not in seen:
                kept.append(x)
            seen.add(key)
        expected.append(None if text is None else "\n".join(kept))
    found = {r["doc_id"]: r for r in line_dedup.deduplicate_lines(_docs(spark, texts)).collect()}
    assert [found[i]["text"] for i in range(len(texts))] == expected
    assert found[43]["removed_lines"] in (2, 3) and found[40]["removed_lines"] == 0


@pytest.mark.parametrize("letters", ["กขคงจฉชซญดตถทธนบปผฝพ", "abcdefghijklmnopqrst"])
def test_similar_lines_without_spaces_meet(spark, letters):
    draw = random.Random(13)
    lines = ["".join(draw.choices(letters, k=90)) for _ in range(20)]
    docs = _docs(spark, lines + [letters[:2] + line[2:] for line in lines])
    removed = {r["doc_id"]: r["removed_lines"] for r in line_dedup.deduplicate_lines(docs).collect()}
    assert [removed[i] for i in range(40)] == [0] * 20 + [1] * 20


def test_line_sizes_outlines_and_pairs_match_shingle_sets():
    draw = random.Random(14)
    lines = [_text(draw, draw.randint(1, 60)).replace("a", draw.choice(["a", "é", "今", "\r"])) for _ in range(300)] + ["abcd", "x" * 5000]
    other = [_edited(draw, line, draw.choice([0.0, 0.02, 0.1])) for line in lines]
    sets = [[{x[i : i + 5] for i in range(len(x) - 4)} for x in side] for side in (lines, other)]
    keys, columns = pa.array(range(len(lines))), [pa.array(lines), pa.array(other)]
    batches = [pa.RecordBatch.from_arrays([keys, column], ["line_key", "line"]) for column in columns]
    a, b = (pa.Table.from_batches(line_shingles.outlines(iter([batch]))).to_pylist() for batch in batches)
    assert [r["size"] for r in a] == [len(s) for s in sets[0]]
    for x, y, left, right in zip(a, b, *sets):
        differ = sum(((x[f"bits{w}"] ^ y[f"bits{w}"]) & (2**64 - 1)).bit_count() for w in range(line_shingles.OUTLINE_WORDS))
        assert differ <= len(left ^ right)
    pairs = pa.RecordBatch.from_arrays([keys, keys, *columns], ["a", "b", "line_a", "line_b"])
    found = pa.Table.from_batches(line_shingles.similar_pairs(0.8)(iter([pairs])))["a"].to_pylist()
    assert found == [i for i, (left, right) in enumerate(zip(*sets)) if left and 5 * len(left & right) >= 4 * len(left | right)]


def test_a_line_is_signed_once_however_often_a_batch_holds_it():
    batch = pa.RecordBatch.from_arrays([pa.array([7, 7, 7, 8]), pa.array(["the same line of text again and again"] * 3 + ["ab"])], ["line_key", "line"])
    rows = pa.Table.from_batches(line_shingles.signatures(iter([batch]))).to_pylist()
    assert {(r["line_key"], r["holders"]) for r in rows} == {(7, 3)} and len(rows) == 2 * line_shingles.BANDS


def test_shards_have_equal_bytes_and_full_slots(spark, texts):
    copies = ["the same text again"] * 400
    texts = texts + copies + [_text(random.Random(i), 30) for i in range(600)]
    rows = shard_by_bytes(_docs(spark, texts), 4, tolerance=0.02).select("doc_id", "size", "shard", "slot").collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1 for r in rows)
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(4)]
    largest = max(len((t or "").encode()) for t in texts)
    assert max(sizes) - min(sizes) <= 0.04 * sum(sizes) / 4 + 2 * largest
    for s in range(4):
        own = sorted(r["slot"] for r in rows if r["shard"] == s)
        assert own == list(range(len(own)))


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        near_duplicates(docs), benchmark_overlaps(docs, benchmark), line_dedup.deduplicate_lines(docs), shard_by_bytes(docs, 4),
        quality_rules(docs, choose_cutoffs(docs, labels)), score_quality(docs, train_neighbour_vote(docs, labels)),
    ):
        assert result.count() == 0


def test_documents_left_as_blank_lines_go(spark):
    texts = ["one line\n\nanother line\n\nthird one", "one line\n\nanother line\n \nthird one", "one line\nand its own"]
    docs = _docs(spark, texts).selectExpr("doc_id", "text", "0L AS n_chars")
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()}
    assert left == {0: texts[0], 2: "and its own"}


@pytest.mark.parametrize("texts", [[], [""], ["one"], ["two words"], ["three short words"], ["a b c d"], [None, "x y", "z"]])
def test_batches_with_few_words(spark, texts):
    """Batches whose texts hold fewer words in all than a shingle."""
    docs = _docs(spark, texts).coalesce(1)
    found = near_duplicates(docs, words_per_shingle=5).collect()
    assert sorted(r.n_shingles for r in found) == sorted(int(bool((t or "").split())) for t in texts)
    labels = spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality_rules(docs, choose_cutoffs(docs, labels)).where("quality.base_failed").count() == len(texts)
