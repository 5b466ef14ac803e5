"""Benchmark passages in training documents, found by spaced seeds (DataFrame operations only).

A seed hashes the words of a window except those its mask ignores, so a passage is still found when
a word at an ignored place was changed. Seeds of documents and benchmark items are joined; around
each hit the two texts are laid side by side and their equal words counted, changed words included
in the stretch but not in the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.operators.joins import bounded_broadcast
from frostline.session import cut_lineage

#: Masks by the least number of words of the items they are for. Places of a window count (1) or are
#: ignored (0). Half of an item of 22 words fills a window of eleven; the masks from seven words on
#: find any run of five and any seven words of which one was changed; shorter items must be whole.
MASKS = {
    3: ("111",), 4: ("1111",), 5: ("11111",), 6: ("111111",),
    7: ("11111", "1100111", "1111001"),
    22: ("11010011011", "10111001101"),
}
#: A passage is a leak when this share of the item's words are the same, or this many words within a
#: stretch of the item of which they are this share.
LEAK_SHARE = 0.5
LEAK_WORDS = 13
#: Half of a short item is a leak only with this many equal words; still shorter items must be whole.
SHORT_LEAK_WORDS = 6
#: Shorter items are names and answers, which texts share by chance.
LEAST_WORDS = 3
#: Scripts without spaces (Thai to Burmese, Khmer, Chinese and Japanese): each letter is a word, two
#: of which weigh as much as one of other scripts.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u312F\u3190-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
_WORD = rf"[\p{{L}}\p{{N}}&&[{_UNSPACED}]]|[\p{{L}}\p{{N}}&&[^{_UNSPACED}]]+"
#: Benchmark seeds are broadcast up to this number (16 bytes each), and joined by shuffle beyond it.
BROADCAST_SEEDS = 2_000_000


def _found_words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased; single letters in scripts without spaces."""
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(_WORD), F.lit(0))


def _words(text: Column) -> Column:
    return F.transform(_found_words(text), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, words: str, kinds: dict[int, str], *keep: str) -> DataFrame:
    """(`keep`, at, seed) for each place of a text and each mask of `kinds` that fits there.

    `kinds` names the masks by their least number of words, each with the condition for texts that take
    them. All expressions are plain ones over one exploded row, which Spark compiles.
    """
    seeds = [
        f"if({condition} AND at + {len(mask)} <= size({words}), "
        + f"xxhash64({100 * least + salt}L, {', '.join(f'get({words}, at + {i})' for i, used in enumerate(mask) if used == '1')}), NULL)"
        for least, condition in kinds.items()
        for salt, mask in enumerate(MASKS[least])
    ]
    placed = texts.select("*", F.posexplode(words).alias("at", "_word"))
    return placed.select(*keep, "at", F.explode(F.array(*map(F.expr, seeds))).alias("seed")).where("seed IS NOT NULL")


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row per document and item: (`id_col`, `item_id_col`, matched_words, item_words), for
    the alignment with the most equal words, where these are half of the item and at least six words,
    or 13 of 26 words in a row, or the whole item. Words are lower-cased runs of letters and digits; in scripts
    without spaces each letter is one, and twice as many are needed. Items of one or two words are
    never reported, nor are null texts and rows with a null id. Items may share an id.
    """
    found = benchmark.select(F.col(item_id_col).alias("item"), _found_words(F.col(item_text_col)).alias("found"))
    single = F.size(F.filter("found", lambda w: w.rlike(f"^[{_UNSPACED}]")))
    kind = F.lit(None).cast("int")
    for least in MASKS:
        kind = F.when(F.size("item_words") >= least, least).otherwise(kind)
    items = cut_lineage(
        found.select("item", F.transform("found", lambda w: F.xxhash64(w)).alias("item_words"), (F.size("found") - single / 2).alias("weight"))
        .where(f"item IS NOT NULL AND weight >= {LEAST_WORDS}")
        .withColumn("kind", kind)
        .withColumn("letters", F.size("item_words") / F.col("weight"))
        .withColumn("needed", F.expr(f"least(size(item_words), greatest({LEAK_SHARE} * size(item_words), {SHORT_LEAK_WORDS} * letters))"))
        .withColumn("dense", F.expr(f"CAST(ceil({LEAK_WORDS} * letters) AS INT)"))
        # Ids may repeat, so items are known by number; storing them settles it.
        .withColumn("number", F.monotonically_increasing_id())
    )
    texts = docs.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words")).where("id IS NOT NULL")
    # Documents only need seeds of the kinds that the benchmark has.
    kinds = sorted(r["kind"] for r in items.select("kind").distinct().collect()) or [max(MASKS)]
    item_seeds = _seeds(items, "item_words", {least: f"kind = {least}" for least in kinds}, "number").selectExpr("number", "at AS item_at", "seed")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hits = (
        _seeds(texts, "words", dict.fromkeys(kinds, "true"), "id")
        .join(item_seeds, "seed")
        .selectExpr("id", "number", "at - item_at AS shift")
        .distinct()
    )
    hits = cut_lineage(hits)
    # Only texts with hits are looked at again.
    hit_texts = docs.join(bounded_broadcast(hits.select(F.col("id").alias(id_col)).distinct()), id_col, "left_semi")
    hit_texts = hit_texts.select(F.col(id_col).alias("id"), _words(F.col(text_col)).alias("words"))
    same = F.expr(
        "filter(sequence(greatest(0, -shift), least(size(item_words), size(words) - shift) - 1),"
        " i -> get(item_words, i) = get(words, i + shift))"
    )
    # Over a long item, common words coincide by chance; a passage has its equal words close together.
    close = F.expr(f"exists(transform(same, (at, k) -> get(same, k + dense - 1) - at), d -> coalesce(d < dense / {LEAK_SHARE}, false))")
    return (
        bounded_broadcast(hits).join(hit_texts, "id")
        .join(items, "number")
        .select("id", "item", same.alias("same"), F.size("item_words").alias("length"), "needed", "dense")
        .withColumn("matched", F.size("same"))
        .where((F.col("matched") >= F.col("needed") - 1e-6) | close)
        .groupBy(F.col("id").alias(id_col), F.col("item").alias(item_id_col))
        .agg(F.max(F.struct("matched", "length")).alias("most"))
        .select(id_col, item_id_col, F.col("most.matched").alias("matched_words"), F.col("most.length").alias("item_words"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` less those that `benchmark_overlaps` reports."""
    leaks = benchmark_overlaps(docs, benchmark, id_col, text_col).select(id_col).distinct()
    return docs.join(leaks, id_col, "left_anti").select(docs.columns)
