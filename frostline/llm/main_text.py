"""Main text of web pages: boosted trees judge the elements, a decoder settles them as a tree.

The trees are fitted on pages that are drawn from a grammar of layouts, where it is known which
elements belong to the article. Each element of a real page gets the probability that it holds
article text. The decoder then picks the most probable set of kept elements in which none lies
within a dropped one.
"""

from __future__ import annotations

import random
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.html_nodes import Page, node_features, parse_page

TRAINING_PAGES = 1200
TREES, DEPTH = 60, 5
_MARK = "data-kept"


class _Layout:
    """Draws one page; elements with article text carry the mark."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def words(self, low: int, high: int) -> str:
        letters = "etaoinshrdlucmfwyp"
        word = lambda: "".join(self.random.choices(letters, k=self.random.randint(2, 9)))
        return " ".join(word() for _ in range(self.random.randint(low, high))).capitalize() + "."

    def links(self, low: int, high: int) -> str:
        item = lambda: f'<li><a href="/x">{self.words(1, 4)}</a></li>'
        return "<ul>" + "".join(item() for _ in range(self.random.randint(low, high))) + "</ul>"

    def element(self, tag: str, names: str, content: str) -> str:
        """With a class or id from `names`, or as a bare element of a telling tag."""
        name = self.pick(*names.split())
        attribute = self.pick(f' class="{name}"', f' id="{name}"', f' class="{name} box{self.random.randint(1, 9)}"')
        return f"<{tag}{attribute if tag in ('div', 'section') or self.random.random() < 0.5 else ''}>{content}</{tag}>"

    def extra(self, kind: str) -> str:
        text, long = self.words(4, 20), self.words(15, 60)
        if kind == "menu":
            return self.element(self.pick("nav", "div"), "menu nav navbar main-menu breadcrumbs", self.links(3, 12))
        if kind == "header":
            return self.element(self.pick("header", "div"), "header masthead site-header topbar", f"<p>{text}</p>" + self.pick("", self.links(2, 6)))
        if kind == "footer":
            return self.element(self.pick("footer", "div"), "footer site-footer copyright", self.pick(f"&copy; {text}", f"<p>{text}</p>" + self.links(2, 8)))
        if kind == "sidebar":
            return self.element(self.pick("aside", "div"), "sidebar widget right-rail secondary", f"<h3>{self.words(1, 3)}</h3>" + self.pick(self.links(3, 9), f"<p>{long}</p>"))
        if kind == "advert":
            return self.element("div", "ad ads advert sponsored promo ad-slot", self.pick(text, f"<p>{text}</p>", f'<a href="/x">{text}</a>'))
        if kind == "notice":
            return self.element("div", "cookie-notice consent notice alert popup", self.pick(text, f"<p>{long}</p>"))
        if kind == "form":
            return self.element(self.pick("form", "form", "div"), "newsletter search login subscribe", f"<p>{text}</p><label>{self.words(1, 2)}</label><input>")
        if kind == "related":
            return self.element("div", "related share social tags recommended", self.links(2, 6))
        remarks = "".join(self.element(self.pick("div", "li"), "comment reply comment-body", f"<p>{self.words(3, 60)}</p>") for _ in range(self.random.randint(1, 6)))
        return self.element(self.pick("section", "div"), "comments commentlist discussion disqus", f"<h3>{self.words(1, 3)}</h3>{remarks}")

    def article(self) -> str:
        def block() -> str:
            tag = self.random.choices(["p", "h2", "ul", "blockquote", "table", "div"], [12, 2, 1, 1, 0.4, 1])[0]
            if tag == "ul":
                return f"<ul {_MARK}>" + "".join(f"<li {_MARK}>{self.words(2, 15)}</li>" for _ in range(self.random.randint(2, 6))) + "</ul>"
            if tag == "table":
                return f"<table {_MARK}><tr {_MARK}><td {_MARK}>{self.words(1, 5)}</td><td {_MARK}>{self.words(1, 5)}</td></tr></table>"
            text = self.words(1, 8) if tag == "h2" else self.words(1, self.pick(5, 40, 120))
            return f"<{tag} {_MARK}>{text}</{tag}>"

        blocks = [block() for _ in range(self.random.randint(1, self.pick(2, 6, 14)))]
        if self.random.random() < 0.7:
            blocks.insert(0, f"<h1 {_MARK}>{self.words(1, self.pick(10, 25))}</h1>")
        for kind in ("advert", "related", "form", "menu"):
            if self.random.random() < 0.12:
                blocks.insert(self.random.randint(1, len(blocks)), self.extra(kind))
        if self.random.random() < 0.15:
            blocks.append(self.extra("comments"))
        tag = self.pick("article", "main", "div", "section", "div", "")
        if not tag:
            return "".join(blocks)
        name = self.pick(' class="content"', ' id="main"', ' class="post entry"', ' class="story"', "", "")
        return f"<{tag} {_MARK}{name}>" + "".join(blocks) + f"</{tag}>"

    def page(self) -> str:
        around = ["menu", "header", "footer", "sidebar", "advert", "notice", "form", "related", "comments"]
        before = [self.extra(k) for k in ("header", "menu", "notice", "advert", "sidebar", "form") if self.random.random() < 0.4]
        after = [self.extra(k) for k in ("related", "comments", "advert", "sidebar", "form", "notice", "footer") if self.random.random() < 0.45]
        self.random.shuffle(before)
        # Many pages start or end with the article, and some hold nothing else.
        before, after = self.pick(before, before, []), self.pick(after, after, [])
        body = "".join(before) + self.article() + "".join(after)
        if self.random.random() < 0.4:
            body = f'<div {_MARK} class="{self.pick("wrapper", "container", "page")}">{body}</div>'
        return f"<html><body>{body}{self.extra(self.pick(*around)) if after and self.random.random() < 0.2 else ''}</body></html>"


class ElementModel:
    """Boosted trees of fixed depth over binned features; a tree is an array in heap order."""

    BINS, STEP, LEAST_WEIGHT = 32, 0.3, 1.0

    def __init__(self, features: np.ndarray, kept: np.ndarray, trees: int = TREES, depth: int = DEPTH):
        marks = np.linspace(0, 1, self.BINS + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(column, marks)) for column in features.T]
        binned = self._binned(features)
        self.depth, self.trees = depth, []
        odds = np.zeros(len(kept))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            tree = self._fit(binned, kept - chance, chance * (1 - chance))
            self.trees.append(tree)
            odds += self._value(tree, binned)

    def _binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, column) for cuts, column in zip(self.cuts, features.T)], axis=1)

    def _fit(self, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, ...]:
        """One tree: each node of a level takes the split with the greatest gain."""
        rows, columns = binned.shape
        feature, cut = np.zeros(2**self.depth, np.int64), np.full(2**self.depth, self.BINS)
        at = np.zeros(rows, np.int64)
        for level in range(self.depth):
            cells = ((at[:, None] * columns + np.arange(columns)) * self.BINS + binned).ravel()
            shape = (2**level, columns, self.BINS)
            g, h = (
                np.bincount(cells, np.repeat(w, columns), np.prod(shape)).reshape(shape).cumsum(axis=2) for w in (slope, curve)
            )
            score = lambda x, y: x * x / (y + self.LEAST_WEIGHT)
            gain = score(g, h) + score(g[..., -1:] - g, h[..., -1:] - h) - score(g[..., -1:], h[..., -1:])
            best = gain.reshape(2**level, -1).argmax(axis=1)
            own = slice(2**level, 2 ** (level + 1))
            feature[own], cut[own] = np.divmod(best, self.BINS)
            node = 2**level + at
            at = 2 * at + (binned[np.arange(rows), feature[node]] > cut[node])
        g, h = (np.bincount(at, w, 2**self.depth) for w in (slope, curve))
        return feature, cut, self.STEP * g / (h + self.LEAST_WEIGHT)

    def _value(self, tree: tuple[np.ndarray, ...], binned: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        rows, node = np.arange(len(binned)), np.ones(len(binned), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (binned[rows, feature[node]] > cut[node])
        return value[node - 2**self.depth]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        binned = self._binned(features)
        return sum((self._value(tree, binned) for tree in self.trees), np.zeros(len(features)))


def train_element_model(pages: int = TRAINING_PAGES) -> ElementModel:
    """Fit the trees on `pages` drawn pages, a few seconds' work."""
    drawn = [parse_page(_Layout(seed).page()) for seed in range(pages)]
    kept = np.array([_MARK in attributes for page in drawn for attributes in page.attributes[1:]], float)
    return ElementModel(np.concatenate([node_features(page)[0][1:] for page in drawn]), kept)


def decode(page: Page, log_odds: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Most probable choice of kept elements that leaves none inside a dropped one."""
    # Gain of keeping over dropping; an element without text of its own counts a little.
    gain = (log_odds * (1 + np.log1p(letters))).tolist()
    below = [0.0] * len(gain)
    keep = np.zeros(len(gain), bool)
    for v in range(len(gain) - 1, 0, -1):
        total = gain[v] + below[v]
        if total > 0:
            keep[v] = True
            below[page.parents[v]] += total
    keep[0] = True
    for v in range(1, len(gain)):
        keep[v] &= keep[page.parents[v]]
    return keep


def _texts(sources: list[str | None], model: ElementModel) -> list[str]:
    pages = [parse_page(s) if isinstance(s, str) else Page() for s in sources]
    described = [node_features(p) for p in pages]
    if not described:
        return []
    odds = model.log_odds(np.concatenate([f for f, _ in described]))
    out, at = [], 0
    for page, (features, letters) in zip(pages, described):
        keep = decode(page, odds[at : at + len(features)], letters)
        at += len(features)
        out.append("\n".join(text for node, text, _ in page.blocks if keep[node]))
    return out


def extract_main_text(pages: DataFrame, model: ElementModel, html_col: str = "html") -> DataFrame:
    """`pages` with the column text: the article's blocks, one per line.

    White space within a block becomes one space and character references are decoded. A null or
    empty page has an empty text. An input column named text is replaced.
    """

    @F.pandas_udf("string")
    def text(sources: pd.Series) -> pd.Series:
        runs = (sources.iloc[i : i + 500].tolist() for i in range(0, len(sources), 500))
        return pd.Series(list(chain.from_iterable(_texts(run, model) for run in runs)), dtype=object)

    return pages.withColumn("text", text(F.col(f"`{html_col}`").cast("string")))
