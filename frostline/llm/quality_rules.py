"""Rule-based quality filter whose cutoffs carry a statistical guarantee.

Four measures of a text (symbols, repeated words, repeated lines, word length) each get a cutoff per
stratum of text length. A set of cutoffs is admissible while the exact binomial bound on labelled good
documents shows that together they reject at most `max_false_rejection` of them. Sharing `error_rate`
among all sets and strata keeps the chance that any admissible one breaks its promise below it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostline.llm.words import Words, chunks

#: Words on either side of which cutoffs are chosen apart.
LONG_TEXT_WORDS = 100
STRATA = ("short", "long")
REPEAT_WINDOW = 5
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_CHARACTER = (np.arange(256) & 0xC0) != 0x80

#: Counts taken from a text.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Measures in which high values are bad, and the cutoffs tested for each, from lenient to strict.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", [0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.04]),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", [0.9, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15]),
    "line_repeats": ("n_dup_lines * 100 / greatest(n_words, 1)", [50.0, 30.0, 20.0, 10.0, 5.0]),
    "word_length": ("word_chars / greatest(n_words, 1)", [40.0, 30.0, 20.0, 15.0, 12.0]),
}


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    """Counts over whole texts; a null text counts as empty."""
    out = []
    for _, run in chunks(texts.tolist()):
        words = Words(run)
        in_text = np.concatenate(([0], words.text_ends))
        kind = np.zeros((2, len(words.data) + 1), np.int64)
        is_space = (words.data == 32) | ((words.data >= 9) & (words.data <= 13))
        np.cumsum(_CHARACTER[words.data] & ~is_space, out=kind[0, 1:])
        np.cumsum(_SYMBOLS[words.data], out=kind[1, 1:])
        totals = np.diff(kind[:, in_text], axis=1)
        windows = words.windows(REPEAT_WINDOW)
        repeats = [
            _words_in_repeats(windows[a : max(a, b - REPEAT_WINDOW + 1)])
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())
        ]
        out.append(np.column_stack((words.counts, totals[0], totals[1], [_repeated_lines(t) for t in run], repeats)))
    return pd.DataFrame(np.concatenate(out) if out else np.zeros((0, len(COUNTS)), np.int64), columns=COUNTS)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _words_in_repeats(windows: np.ndarray) -> int:
    """Words covered by windows that occur twice or more."""
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(windows, twice))
    return int(np.minimum(np.diff(at, append=at[-1] + REPEAT_WINDOW), REPEAT_WINDOW).sum())


def _chance_at_most(k: int, n: int, p: float) -> float:
    """Exact binomial probability of k or fewer among n."""
    log_term = n * math.log1p(-p)
    total, ratio = 0.0, math.log(p) - math.log1p(-p)
    for i in range(k + 1):
        total += math.exp(log_term)
        log_term += math.log((n - i) / (i + 1)) + ratio if i < n else 0.0
    return min(total, 1.0)


def _stratum() -> Column:
    return F.when(F.col("n_words") < LONG_TEXT_WORDS, "short").otherwise("long")


def _base_failed() -> Column:
    """Texts that fail whatever the labels say: too few words, or mostly repeated passages."""
    return F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")


def choose_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
) -> dict[tuple[str, str], float]:
    """Cutoff by (stratum, measure), from labelled documents that pass the base rules.

    `labels` has `id_col` and `quality` (1 good, 0 bad). All cutoffs of a stratum together reject at
    most `max_false_rejection` of its good documents. Among admissible sets of cutoffs the one with the
    fewest labelled errors wins, the more lenient on a tie. Where no set is admissible (too few labels)
    or none helps, nothing is rejected in that stratum. Null labels are left out; a document labelled
    more than once counts with its lowest label.
    """
    marks = labels.where("quality IS NOT NULL").groupBy(id_col).agg(F.min("quality").alias("quality"))
    # Counts are joined to the labels, not texts, which would all be shuffled.
    measured = docs.select(id_col, text_measures(F.col(text_col).cast("string")).alias("m")).select(id_col, "m.*")
    exceeded = [sum((F.expr(value) > c).cast("int") for c in cutoffs).alias(name) for name, (value, cutoffs) in MEASURES.items()]
    counted = (
        measured.join(marks, id_col)
        .where(~_base_failed())
        .select(_stratum().alias("stratum"), (F.col("quality") == 1).alias("good"), *exceeded)
        .groupBy("stratum", "good", *MEASURES)
        .count()
        .collect()  # at most strata x 2 x the product of each measure's cutoffs + 1
    )
    shape = [len(cutoffs) + 1 for _, cutoffs in MEASURES.values()]
    chosen = {}
    for stratum in STRATA:
        seen = np.zeros((2, *shape), np.int64)
        for row in counted:
            if row["stratum"] == stratum:
                seen[(int(row["good"]), *(row[name] for name in MEASURES))] += row["count"]
        for (name, (_, cutoffs)), step in zip(MEASURES.items(), _best_steps(seen, max_false_rejection, error_rate / len(STRATA))):
            if step:
                chosen[stratum, name] = cutoffs[step - 1]
    return chosen


def _best_steps(seen: np.ndarray, max_false_rejection: float, error_rate: float) -> tuple[int, ...]:
    """How strict each measure should be: 0 for no cutoff, else the cutoff's place from 1.

    `seen` counts bad and good documents by how many cutoffs of each measure they exceed. Half of
    `error_rate` is shared by the measures used alone, each tested from lenient to strict; the other
    half by all sets of two measures or more.
    """
    axes = range(1, seen.ndim)
    kept = seen
    for axis in axes:
        kept = np.cumsum(kept, axis)
    # A cutoff at place k rejects what exceeds all but k - 1 of them or more.
    caught, wrong = seen.sum(axis=tuple(axes)).reshape(2, *[1 for _ in axes]) - np.flip(kept, tuple(axes))
    good = int(seen[1].sum())

    def most_wrong(share: float) -> int:
        """Most false rejections among the good documents that still prove the bound; -1 if none does."""
        most = -1
        while most < good and _chance_at_most(most + 1, good, max_false_rejection) <= share:
            most += 1
        return most

    steps = np.indices(wrong.shape)
    alone = (steps > 0).sum(axis=0) <= 1
    allowed = np.where(alone, most_wrong(error_rate / 2 / len(MEASURES)), most_wrong(error_rate / 2 / max((~alone).sum(), 1)))
    gain = np.where(wrong <= allowed, caught - wrong, -1)
    gain[(0,) * gain.ndim] = 0
    best = np.lexsort((steps.sum(axis=0).ravel(), (steps > 0).sum(axis=0).ravel(), -gain.ravel()))[0]
    return tuple(int(i) for i in np.unravel_index(best, gain.shape))


def quality_rules(docs: DataFrame, cutoffs: dict[tuple[str, str], float], text_col: str = "text") -> DataFrame:
    """`docs` with the struct column `quality`: the five counts, base_failed and kept.

    Every row stays. A null or empty text has zero counts and fails the base rules.
    """
    rejected = F.lit(False)
    for (stratum, name), cutoff in sorted(cutoffs.items()):
        rejected = rejected | ((_stratum() == stratum) & (F.expr(MEASURES[name][0]) > cutoff))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    measured = docs.select(row, text_measures(F.col(text_col).cast("string")).alias("quality"))
    return measured.select("row", "quality.*").select(
        *(F.col(f"row.`{c}`") for c in docs.columns if c != "quality"),
        F.struct(*COUNTS, _base_failed().alias("base_failed"), (~_base_failed() & ~rejected).alias("kept")).alias("quality"),
    )
