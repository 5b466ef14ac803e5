"""Token files: ids in patched frame-of-reference blocks.

A file holds the ids of consecutive documents as one stream, cut into blocks of 256. A block stores
its ids less their minimum, packed at the width that fits nine tenths of them; the others, its
exceptions, keep their high bits in a list behind the packed words. The footer indexes the blocks
(start, minimum, width, exceptions) and lists the documents with their numbers of ids.

    "TOK1" | blocks | index | documents (Arrow stream) | sizes of index and documents | number of ids
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.tokens import encoded
from frostline.session import cut_lineage

MAGIC = b"TOK1"
BLOCK = 256
LANES = BLOCK // 32
#: Place, among a block's ordered values, of the one that sets its width.
WIDTH_RANK = BLOCK * 9 // 10
#: Blocks encoded or decoded at a time.
RUN_BLOCKS = 4096

_INDEX = np.dtype([("start", "<u8"), ("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_TAIL = struct.Struct("<QQQ")


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits needed for each value."""
    return np.frexp(values.astype(np.float64))[1]


def encode_blocks(ids: np.ndarray, at: int) -> tuple[bytes, np.ndarray]:
    """Bytes and index of full blocks that begin at byte `at` of a file."""
    blocks = ids.reshape(-1, BLOCK)
    least = blocks.min(axis=1)
    values = blocks - least[:, None]
    width = _bits(np.partition(values, WIDTH_RANK, axis=1)[:, WIDTH_RANK])
    high = values >> np.minimum(width, 31).astype(np.uint32)[:, None]
    high[width == 32] = 0
    row, place = np.nonzero(high)
    exceptions = np.bincount(row, minlength=len(blocks))
    sizes = width * (BLOCK // 8) + exceptions * 5
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        lanes = (values[own] & np.uint32((1 << w) - 1)).reshape(-1, 32, LANES)
        words = np.zeros((len(own), w, LANES), np.uint32)
        for k in range(32):
            word, shift = divmod(k * w, 32)
            words[:, word] |= lanes[:, k] << np.uint32(shift)
            if shift + w > 32:
                words[:, word + 1] |= lanes[:, k] >> np.uint32(32 - shift)
        out[starts[own][:, None] + np.arange(w * BLOCK // 8)] = words.reshape(len(own), -1).view(np.uint8)
    rank = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
    lists = starts[row] + width[row] * (BLOCK // 8)
    out[lists + rank] = place
    out[(lists + exceptions[row] + 4 * rank)[:, None] + np.arange(4)] = high[row, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    index = np.zeros(len(blocks), _INDEX)
    index["start"], index["least"], index["width"], index["exceptions"] = starts + at, least, width, exceptions
    return out.tobytes(), index


def decode_blocks(data: bytes, index: np.ndarray) -> np.ndarray:
    """Ids of consecutive blocks, whose bytes begin with the first one."""
    raw = np.frombuffer(data, np.uint8)
    starts = (index["start"] - index["start"][0]).astype(np.int64) if len(index) else np.zeros(0, np.int64)
    width, exceptions = index["width"].astype(np.int64), index["exceptions"].astype(np.int64)
    values = np.zeros((len(index), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        words = raw[starts[own][:, None] + np.arange(w * BLOCK // 8)].view("<u4").reshape(len(own), w, LANES)
        lanes = np.zeros((len(own), 32, LANES), np.uint32)
        for k in range(32):
            word, shift = divmod(k * w, 32)
            lanes[:, k] = words[:, word] >> np.uint32(shift)
            if shift + w > 32:
                lanes[:, k] |= words[:, word + 1] << np.uint32(32 - shift)
        values[own] = lanes.reshape(len(own), BLOCK) & np.uint32((1 << w) - 1)
    row = np.repeat(np.arange(len(index)), exceptions)
    rank = np.arange(len(row)) - (np.cumsum(exceptions) - exceptions)[row]
    lists = starts[row] + width[row] * (BLOCK // 8)
    high = raw[(lists + exceptions[row] + 4 * rank)[:, None] + np.arange(4)].view("<u4").reshape(-1)
    values[row, raw[lists + rank]] |= high << width[row].astype(np.uint32)
    return (values + index["least"][:, None]).reshape(-1)


class _Writer:
    """Writes one file as ids come in; holds less than one run of blocks."""

    def __init__(self, sink):
        self.sink, self.at, self.index = sink, len(MAGIC), []
        self.waiting, self.waiting_bytes, self.count = [], 0, 0
        self.ids, self.lengths = [], []
        sink.write(MAGIC)

    def add(self, doc_id, ids: bytes) -> None:
        self.ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.count += len(ids) // 4
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= 4 * RUN_BLOCKS * BLOCK:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        whole = len(ids) // BLOCK * BLOCK
        if last and len(ids) > whole:
            ids = np.concatenate((ids, np.repeat(ids[-1:], BLOCK - (len(ids) - whole))))
            whole = len(ids)
        for begin in range(0, whole, RUN_BLOCKS * BLOCK):
            data, index = encode_blocks(ids[begin : min(whole, begin + RUN_BLOCKS * BLOCK)], self.at)
            self.sink.write(data)
            self.at += len(data)
            self.index.append(index)
        self.waiting = [ids[whole:].tobytes()]
        self.waiting_bytes = len(self.waiting[0])

    def close(self, id_type: pa.DataType) -> None:
        self._flush(last=True)
        index = np.concatenate(self.index).tobytes() if self.index else b""
        table = pa.table({"id": pa.array(self.ids, id_type), "length": pa.array(self.lengths, pa.int64())})
        documents = pa.BufferOutputStream()
        with pa.ipc.new_stream(documents, table.schema) as stream:
            stream.write_table(table)
        documents = documents.getvalue().to_pybytes()
        self.sink.write(index + documents + _TAIL.pack(len(index), len(documents), self.count))


def read_token_file(path: str) -> Iterator[tuple[object, np.ndarray]]:
    """(document id, ids) of each document of a file, in order; holds a few documents at a time."""
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_file(name) as source:
        size = source.size()
        source.seek(size - _TAIL.size)
        index_size, documents_size, _ = _TAIL.unpack(source.read(_TAIL.size))
        source.seek(size - _TAIL.size - documents_size - index_size)
        data_end = source.tell()
        index = np.frombuffer(source.read(index_size), _INDEX)
        documents = pa.ipc.open_stream(source.read(documents_size)).read_all()
        held, block = np.zeros(0, np.uint32), 0
        for doc_id, length in zip(documents["id"].to_pylist(), documents["length"].to_pylist()):
            parts, have = [held], len(held)
            while have < length:
                run = index[block : block + RUN_BLOCKS]
                block += len(run)
                begin = int(run["start"][0])
                end = int(index["start"][block]) if block < len(index) else data_end
                source.seek(begin)
                parts.append(decode_blocks(source.read(end - begin), run))
                have += len(parts[-1])
            held = np.concatenate(parts) if len(parts) > 1 else held
            yield doc_id, held[:length]
            held = held[length:]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Write the ids of all documents in ascending id order below `folder`, null ids first.

    `folder` is an absolute path or URI that every worker can write to, `tokenizer` the path of a
    tokenizer file on every worker. Each document's ids end with `end_id`; a null text has only that.
    Returns (file, start, n_tokens, n_documents) of the files in order; `start` counts the ids of
    all files before. Documents of equal id keep no order among them.

    A task that runs again writes a new file; files that the result does not name are leftovers.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = pa.string() if dict(rows.dtypes)["id"] == "string" else pa.int64()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, writer, sink = TaskContext.get().partitionId(), None, None
        name = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.tok"
        for frame in frames:
            if writer is None and len(frame):
                system, path = fs.FileSystem.from_uri(name)
                system.create_dir(path.rpartition("/")[0])
                sink = system.open_output_stream(path)
                writer = _Writer(sink)
            for doc_id, ids in zip(frame["id"].tolist(), encoded(frame["text"].tolist(), tokenizer, end_id)):
                writer.add(None if pd.isna(doc_id) else doc_id, ids)
        if writer is not None:
            writer.close(id_type)
            sink.close()
            yield pd.DataFrame({"part": [part], "file": [name], "n_tokens": [writer.count], "n_documents": [len(writer.ids)]})

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = cut_lineage(ordered.mapInPandas(write, "part int, file string, n_tokens long, n_documents long"))
    # One row per file, so a single ordered window is small.
    return files.selectExpr("file", "sum(n_tokens) OVER (ORDER BY part) - n_tokens AS start", "n_tokens", "n_documents")


def token_digests(spark: SparkSession, files: DataFrame, id_type: str = "long") -> DataFrame:
    """Read token files back: (id, start, n_tokens, ids_crc32) of every document."""
    import zlib

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file, start in zip(frame["file"], frame["start"]):
                out = []
                for doc_id, ids in read_token_file(file):
                    out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                    start += len(ids)
                yield pd.DataFrame(out, columns=["id", "start", "n_tokens", "ids_crc32"]).astype({"id": object})

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInPandas(read, f"id {id_type}, start long, n_tokens long, ids_crc32 long")
