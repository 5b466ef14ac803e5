"""Training sequences of bounded length, filled by vector best-fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.tokens import encoded
from frostline.session import cut_lineage

#: Pieces packed together in one task step. Each group leaves about one sequence part empty.
GROUP_PIECES = 20_000
#: Weights of unused tokens, document places and attention cost when sequences are compared.
WEIGHTS = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, max_tokens: int, max_documents: int, max_attention: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece.

    Pieces go longest first. Each is put into the open sequence that has room for it in tokens,
    documents and attention cost (the sum of squared lengths), and whose weighted residual norm is
    smallest with it; where none has room, a new one is opened.
    """
    capacity = np.array([max_tokens, max_documents, max_attention], np.float64)
    weights = np.array(WEIGHTS)[:, None]
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left, name, opened, used = np.zeros((3, len(lengths))), np.zeros(len(lengths), np.int64), 0, 0
    smallest = lengths.min() if len(lengths) else 0
    for i in order:
        size = float(lengths[i])
        demand = np.array([size, 1.0, size * size])
        rest = (left[:, :used] - demand[:, None]) / capacity[:, None]
        cost = np.where((rest >= 0).all(axis=0), (weights * rest * rest).sum(axis=0), np.inf)
        at = int(cost.argmin()) if used else 0
        if not used or cost[at] == np.inf:
            at, used = used, used + 1
            left[:, at], name[at] = capacity, opened
            opened += 1
        sequence[i], offset[i] = name[at], max_tokens - left[0, at]
        left[:, at] -= demand
        if left[0, at] < smallest or left[1, at] < 1:
            # A full sequence leaves its place to the last open one.
            used -= 1
            left[:, at], name[at] = left[:, used], name[used]
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Place of every document, cut into pieces where it is longer than a sequence.

    `tokenizer` is the path of a tokenizer file that all workers can read. A document is its ids and
    `end_id`; a null text counts as empty. Only documents of over `max_tokens` ids are cut, into
    full pieces and a rest. `max_documents` limits the pieces of a sequence and `max_attention`
    the sum of their squared lengths; by default only the tokens limit both.

    Returns one row per piece: `id_col`, piece, start (ids of its document before it), length,
    ids_crc32, sequence_id and offset. Repeated rows and null ids are packed like any other; no rows
    give no rows.
    """
    pieces_at_most = max_tokens if max_documents is None else max_documents
    attention = max_tokens**2 if max_attention is None else max_attention

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = [
                (row, at // max_tokens, at, min(max_tokens, len(ids) // 4 - at), zlib.crc32(ids[4 * at : 4 * (at + max_tokens)]))
                for row, ids in enumerate(encoded(frame["text"].tolist(), tokenizer, end_id))
                for at in range(0, len(ids) // 4, max_tokens)
            ]
            cut = pd.DataFrame(out, columns=["row", "piece", "start", "length", "ids_crc32"])
            cut.insert(0, "id", frame["id"].iloc[cut.pop("row")].array)
            yield cut

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = dict(rows.dtypes)["id"]
    columns = f"id {id_type}, piece int, start long, length long, ids_crc32 long"
    cut = cut_lineage(rows.mapInPandas(pieces, columns))
    groups = max(1, -(-cut.count() // GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_fit(group["length"].to_numpy(), max_tokens, pieces_at_most, attention)
        group["sequence_id"] = (int(group.pop("pack").iat[0]) << 32) + sequence
        group["offset"] = offset
        return group

    # The row number is settled by the stored table; it spreads repeated rows over all groups.
    return (
        cut.withColumn("pack", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        .groupBy("pack")
        .applyInPandas(pack, f"{columns}, sequence_id long, offset long")
        .withColumnRenamed("id", id_col)
    )
