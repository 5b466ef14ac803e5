"""Text quality by nearest-neighbour voting in a latent-semantic space.

The terms of a text are pairs of neighbouring character classes (letters by case, digits, spaces,
each punctuation mark) and repeated words, so that they say how a text is written in any language,
not what it is about. Labelled texts give the latent space by singular value decomposition. Every
text is compared with all labelled vectors, in blocks, and its nearest ones vote by similarity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.words import Words, chunks

#: Labelled texts used at most; the ones whose hashed ids come first.
LABELLED_TEXTS = 2500
DIMENSIONS = 32
NEIGHBOURS = 25
REPEAT_WINDOW = 5


def _character_classes() -> np.ndarray:
    """Class of each byte: a-z, A-Z, digits, white space but newline, above 127, controls; others alone."""
    kind = np.zeros(256, np.int64)
    groups = [range(97, 123), range(65, 91), range(48, 58), [9, 11, 12, 13, 32], range(128, 256), [*range(9), *range(14, 32), 127]]
    for k, group in enumerate(groups):
        kind[list(group)] = k
    alone = [b for b in range(128) if not any(b in g for g in groups)]
    kind[alone] = np.arange(len(groups), len(groups) + len(alone))
    return kind


_KINDS = _character_classes()
_N_KINDS = int(_KINDS.max()) + 1
TERMS = _N_KINDS**2 + 2


def term_shares(texts: list[bytes]) -> np.ndarray:
    """Square roots of term frequencies, one row for each text."""
    words = Words(texts)
    kinds = _KINDS[words.data]
    owner = np.repeat(np.arange(len(texts)), np.diff(words.text_ends, prepend=0))
    pairs = owner[:-1] * TERMS + kinds[:-1] * _N_KINDS + kinds[1:]
    counts = np.bincount(pairs, minlength=len(texts) * TERMS).reshape(len(texts), TERMS).astype(np.float32)
    counts /= np.maximum(counts.sum(axis=1), 1)[:, None]
    windows = words.windows(REPEAT_WINDOW)
    for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        if b - a > 1:
            counts[i, -2] = np.mean(words.hashes[a + 1 : b] == words.hashes[a : b - 1])
        if b - a > REPEAT_WINDOW:
            own = np.sort(windows[a : b - REPEAT_WINDOW + 1])
            counts[i, -1] = np.mean(own[1:] == own[:-1])
    return np.sqrt(counts)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class NeighbourVote:
    """Latent space and labelled vectors; scores texts by the vote of their neighbours."""

    def __init__(self, shares: np.ndarray, labels: np.ndarray):
        self.idf = np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))).astype(np.float32) + 1
        # The right singular vectors are the eigenvectors of the product of terms with terms.
        products = (shares * self.idf).T @ (shares * self.idf)
        self.basis = np.ascontiguousarray(np.linalg.eigh(products)[1][:, : -DIMENSIONS - 1 : -1])
        self.labelled, self.labels = self._project(shares), labels.astype(np.float32)

    def _project(self, shares: np.ndarray) -> np.ndarray:
        return _unit((shares * self.idf) @ self.basis).astype(np.float32)

    def score(self, texts: list[bytes]) -> np.ndarray:
        similarity = self._project(term_shares(texts)) @ self.labelled.T
        k = min(NEIGHBOURS, similarity.shape[1])
        near = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
        # The nearest of them count most: a neighbour twice as far away has a fraction of the say.
        distance = 1 - np.take_along_axis(similarity, near, axis=1)
        weight = 1 / (distance + 0.1 * distance.mean(axis=1, keepdims=True) + 1e-6)
        return (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)


def train_neighbour_vote(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> NeighbourVote | None:
    """A model from labelled documents, `LABELLED_TEXTS` of them at most; None without any.

    `labels` has `id_col` and `quality` (1 good, 0 bad). Null labels are left out; a document
    labelled more than once counts with its lowest label.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("id"), "id").limit(LABELLED_TEXTS)
    )

    def run(frames):
        for frame in frames:
            for start, texts in chunks(frame["text"].tolist()):
                part = frame.iloc[start : start + len(texts)]
                yield pd.DataFrame({"id": part["id"], "quality": part["quality"], "shares": [s.tobytes() for s in term_shares(texts)]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")
    id_type = dict(rows.dtypes)["id"]
    found = rows.mapInPandas(run, f"id {id_type}, quality int, shares binary").toPandas().sort_values(["id", "shares"])
    if not len(found):
        return None
    return NeighbourVote(np.frombuffer(b"".join(found["shares"]), np.float32).reshape(-1, TERMS), found["quality"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourVote | None, text_col: str = "text") -> DataFrame:
    """`docs` with the column score: 0 to 1, higher for better texts.

    Null and empty texts are scored like any text. Without a model every score is 0.5. An input
    column named score is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score(run) for _, run in chunks(texts.tolist())]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn("score", score(F.col(f"`{text_col}`").cast("string")))
