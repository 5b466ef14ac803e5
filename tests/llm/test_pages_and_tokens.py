"""Page, address, token and packing operators. All pages and texts are made up for these tests."""

import os
import random
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frostline.llm.html_nodes import parse_page
from frostline.llm.main_text import extract_main_text, train_element_model
from frostline.llm.packing import best_fit, pack_documents
from frostline.llm.token_files import BLOCK, decode_blocks, encode_blocks, token_digests, write_token_files
from frostline.llm.tokens import WordwiseEncoder
from frostline.llm.url_filter import common_words, judge_addresses, learn_address_model, seed_model

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = [
    "It's a  test,\n\n  with\tspaces \n", "", " ", "tabs\t\t end  x", "a\x1cb \x1f c", "<|endoftext|> and <|startoftext|>x",
    "Café été 你好世界 \U0001f600!", "word " * 500, "x" * 3000, "don't stop ...  ??\r\nnew", "1234 5,6",
]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_word_by_word_ids_equal_whole_texts(name):
    encoder = WordwiseEncoder(_file(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(st.sampled_from("ab'sT1.,! \n\t é́你\x1c"), max_size=30), min_size=1, max_size=5))
    def check(texts):
        whole = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert encoder.encode(texts) == whole

    check()
    whole = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(TEXTS, add_special_tokens=False)]
    assert encoder.encode(TEXTS) == whole


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([1, 2, 300, 2**16, 2**32]), st.integers(0, 5))
def test_blocks_round_trip(seed, top, n):
    draw = np.random.default_rng(seed)
    ids = draw.integers(0, top, n * BLOCK, dtype=np.uint64).astype(np.uint32)
    if n:
        ids[draw.integers(0, len(ids), 20)] = 2**32 - 1
        data, index = encode_blocks(ids, 99)
        assert (decode_blocks(data, index) == ids).all()


def test_token_files_read_back(spark, tmp_path):
    rows = [(i, t) for i, t in zip(random.Random(1).sample(range(-50, 50), len(TEXTS)), TEXTS)] + [(None, "no id"), (200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    files = write_token_files(docs, str(tmp_path / "tokens"), _file(TOKENIZERS[1]))
    found = {r["id"]: r for r in token_digests(spark, files).collect()}
    encoder, start = WordwiseEncoder(_file(TOKENIZERS[1])), 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = encoder.encode([text or ""])[0] + bytes(4)
        assert (found[doc_id]["start"], found[doc_id]["n_tokens"], found[doc_id]["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert write_token_files(docs.limit(0), str(tmp_path / "none"), _file(TOKENIZERS[1])).count() == 0


def test_best_fit_keeps_every_limit():
    lengths = np.random.default_rng(2).integers(1, 101, 3000)
    sequence, offset = best_fit(lengths, 100, 4, 6000)
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert len(own) <= 4 and lengths[own].sum() <= 100
        assert (lengths[own] ** 2).sum() <= 6000 or len(own) == 1
        assert (offset[own] == np.cumsum(lengths[own]) - lengths[own]).all()
    free, _ = best_fit(lengths, 100, 3000, 10_000)
    assert len(np.unique(free)) <= -(-lengths.sum() // 100) * 1.01 + 1


def test_packing_covers_all_documents(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (50, None), (50, None), (None, "no id")], "doc_id long, text string")
    rows = pack_documents(docs, _file(TOKENIZERS[0]), max_tokens=64).collect()
    encoder = WordwiseEncoder(_file(TOKENIZERS[0]))
    total = sum(len(encoder.encode([r["text"] or ""])[0]) // 4 + 1 for r in docs.collect())
    assert sum(r["length"] for r in rows) == total and max(r["length"] for r in rows) <= 64
    assert len({r["sequence_id"] for r in rows}) == -(-total // 64)
    assert pack_documents(docs.limit(0), _file(TOKENIZERS[0])).count() == 0


def test_many_empty_texts_fill_one_sequence(spark):
    docs = spark.range(2048).selectExpr("id AS doc_id", "'' AS text")
    assert pack_documents(docs, _file(TOKENIZERS[0])).select("sequence_id").distinct().count() == 1


def test_main_text_of_other_layouts(spark):
    article = "<h1>Cold chain</h1><p>The first   part &amp; more,\nsaid <b>Ann<br>Lee</b>.</p><p>The second part of it.<ul><li>one<li>two</ul>"
    want = "Cold chain\nThe first part & more, said Ann Lee.\nThe second part of it.\none\ntwo"
    pages = {
        f"<body><nav><ul><li><a href=/>Home</a></ul></nav><article>{article}</article><footer>&copy; us</footer>": want,
        f'<div class="menu"><a href=/>Home</a></div><div class="content">{article}</div><div id="comments"><div class="comment"><p>I liked the first part very much.</p></div></div>': want,
        f'<div class="cookie-notice"><p>We use cookies.</p></div><script>if (a<b) x="</p>";</script><main>{article}</main><aside class="sidebar"><p>Read this as well.</p></aside>': want,
        None: "", "": "",
    }
    rows = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id int, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(rows, train_element_model()).collect()}
    assert [found[i] for i in range(len(pages))] == list(pages.values())


def test_pages_that_hold_nothing_but_the_article_stay_whole(spark):
    """Made-up pages of one to twelve paragraphs, in all kinds of elements or none."""
    draw, pages = random.Random(3), []
    for n in (1, 2, 3, 5, 8, 12):
        texts = [" ".join(draw.choices("cold goods reach the port late and warm again today".split(), k=draw.randint(4, 60))) + "." for _ in range(n)]
        body = "".join(f"<p>{t}</p>" for t in texts)
        for start, end in [("", ""), ("<div>", "</div>"), ('<div class="content">', "</div>"), ("<article>", "</article>"), ("<main>", "</main>"), ("<section>", "</section>")]:
            pages.append((len(pages), f"<html><body>{start}{body}{end}</body></html>", "\n".join(texts)))
    rows = spark.createDataFrame(pages, "page_id int, html string, want string")
    found = extract_main_text(rows, train_element_model()).where("text <> want").count()
    assert found == 0


@pytest.mark.parametrize("part", ["<a ", "<a b=\"", "<p '", "<! ", "<script ", "<svg ", "</", "<!-- ", "<div><p>x", '<a b="c">'])
def test_broken_markup_is_read_in_linear_time(part):
    start = time.process_time()
    parse_page("<p>one</p>" + part * (300_000 // len(part)))
    assert time.process_time() - start < 10


def test_quotes_outside_of_values_are_no_quotes():
    assert [t for _, t, _ in parse_page("<p data=it's>One</p><p title='a>b'>Two</p><p \">Three</p>").blocks] == ["One", "Two", "Three"]


def test_graphics_and_formulas_leave_the_text_whole():
    source = (
        '<p>One <svg class="a>b"/>two</p><p>Let <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow>'
        '<annotation encoding="application/x-tex">x=2</annotation></semantics></math> hold.</p>'
        '<p><svg viewBox="0 0 1 1"><text>drawn</text></svg>Three</p><p>Four<math/></p>'
    )
    assert [text for _, text, _ in parse_page(source).blocks] == ["One two", "Let x=2 hold.", "Three", "Four"]


def test_addresses(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    cases = {
        "http://Shop.example.com/en/1?x": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1#t": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://freecasinobonus.test/win": ("freecasinobonus.test", "/win", None, "block"),
        "http://citylibrary.test/books": ("citylibrary.test", "/books", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id int, url string, host string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_addresses(rows, rules).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def _verdicts(spark, hosts, model):
    rows = spark.createDataFrame([(f"https://{h}",) for h in hosts], "url string")
    return {r["host"]: r["verdict"] for r in judge_addresses(rows, {}, model).collect()}


def test_names_split_at_common_words(spark):
    """Letters of a seed word inside other words say nothing."""
    model = seed_model(common_words(_file("word_bpe_49k.json")))
    good = ["essex.ac.uk", "family-farm.org", "downloads.org", "readsmart.test", "loadsofbooks.test"]
    bad = ["bestonlinecasino.test", "cheappills.test", "www.adult-x.test"]
    assert _verdicts(spark, good + bad, model) == dict.fromkeys(good, "allow") | dict.fromkeys(bad, "block")


def test_address_words_learned_from_pages(spark):
    """Words outside the seeds are learned from what pages say; one large host counts once."""
    story = "<p>The harbour library opens its garden</p><script>var casino, poker, slots</script>"
    offer = "<p>Zorblat &amp; poker, slots and roulette: the best zorblat</p>"
    pages = [(f"https://garden{i}.test/a", story) for i in range(200)]
    pages += [(f"https://place{i}.test/b", offer) for i in range(40)]
    pages += [("https://large.test/c", "<p>harbour zorblat</p>")] * 500 + [(None, None), ("", "<p <p <script <"), ("x", "")]
    table = spark.createDataFrame(pages, "url string, html string")
    start = seed_model(common_words(_file("word_bpe_49k.json")))
    hosts = ["myzorblat.test", "harbourgarden.test"]
    assert _verdicts(spark, hosts, start) == dict.fromkeys(hosts, "allow")
    model = learn_address_model(table, start)
    assert _verdicts(spark, hosts, model) == {"myzorblat.test": "block", "harbourgarden.test": "allow"}
    empty = learn_address_model(table.limit(0), start)
    assert empty.weights == start.weights and empty.split("essexfarm") == start.split("essexfarm")


@pytest.mark.parametrize("name", TOKENIZERS)
def test_words_of_plain_letters_go_straight_to_the_model(name, monkeypatch):
    encoder = WordwiseEncoder(_file(name))
    texts = ["Seven plain WORDS and an odd one", "café don't x2 y"]
    whole = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    others, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda words: others.extend(words) or encode(words))
    assert encoder.encode(texts) == whole
    assert {word.strip() for word in others} == {"café", "don't", "x2"}
