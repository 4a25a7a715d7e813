"""Packing tokenised documents into sequences of near-equal length.

Documents become token ids, cut into pieces. Groups of pieces are divided into windows by Karmarkar-Karp
differencing: partial partitions merge so that the fullest windows of one meet the emptiest of the other.
When the fullest window exceeds the capacity, the group is divided again into one window more.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.batches import sliced
from siteflow.sources.workspace import stage

#: Pieces that are packed together, on average, and word encodings that a worker remembers.
PIECES_PER_GROUP = 1_000
REMEMBERED = 500_000


class WordEncoder(dict):
    """Token ids of a word, as little-endian 32-bit integers, for a tokenizer that no token crosses a space in."""

    _WORD = re.compile(r"([a-z\xdf-\xf6\xf8-\xff]+)([.,;:!?]*)")

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenize = self._tokenizer.model.tokenize
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {c: split(chr(c))[0][0] for c in [*range(0xDF, 0xF7), *range(0xF8, 0x100)]}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        plain = self._WORD.fullmatch(word.lower()) if word else None
        if plain and plain[2]:
            ids = self[plain[1]] + self[plain[2]]
        elif plain:  # letters that normalisation leaves alone go straight to the model
            ids = np.array([t.id for t in self._tokenize(plain[1].translate(self._spelling))], "<u4").tobytes()
        else:
            ids = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of the whole text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder for the tokenizer at `path`, one for each worker process."""
    return WordEncoder(path)


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, longest: int, with_ids: bool, doc_id: str, text: str
) -> DataFrame:
    """Each document's ids, closed by `end_id` and cut every `longest` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in sliced(batches, 1):
            rows = []
            for key, whole in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(whole or "") + end
                for at in range(0, len(ids), 4 * longest):
                    piece = ids[at : at + 4 * longest]
                    rows.append((key, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece if with_ids else None))
            columns = list(zip(*rows)) or [[]] * 6
            types = [pa.int64()] * 5 + [pa.binary()]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    pieces = rows.mapInArrow(
        cut, "doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, ids BINARY"
    )
    return pieces if with_ids else pieces.drop("ids")


def difference(lengths: list[int], n_windows: int) -> np.ndarray:
    """The window of each item when Karmarkar-Karp differencing divides `lengths` into `n_windows`."""
    first = lambda length: np.r_[length, np.zeros(n_windows - 1, np.int64)]
    heap = [(-length, number) for number, length in enumerate(lengths)]
    heapq.heapify(heap)
    loads: dict[int, np.ndarray] = {}
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        # Loads fall from left to right; the other side is turned round to balance them.
        both = (loads.pop(a) if a in loads else first(lengths[a])) + (loads.pop(b) if b in loads else first(lengths[b]))[::-1]
        order = np.argsort(-both, kind="stable")
        merged = len(lengths) + len(merges)
        merges.append((a, b, order))
        loads[merged] = both[order] - both[order[-1]]
        heapq.heappush(heap, (-int(loads[merged][0]), merged))
    windows = {heap[0][1]: np.arange(n_windows)} if heap else {}
    for merged in range(len(lengths) + len(merges) - 1, len(lengths) - 1, -1):
        a, b, order = merges[merged - len(lengths)]
        at = np.empty(n_windows, np.int64)
        at[order] = windows.pop(merged)
        windows[a], windows[b] = at, at[::-1]
    return np.array([windows[number][0] for number in range(len(lengths))], np.int64)


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each piece, none above `capacity`, in as few near-equal windows as differencing finds."""
    n_windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        windows = difference(lengths.tolist(), n_windows)
        if np.bincount(windows, lengths, n_windows).max() <= capacity:
            return windows
        n_windows += 1


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 4096,
    longest: int = 1024,
    with_ids: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pieces of all documents with the sequence and offset where each one lies.

    Returns `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id`, `offset` and, if asked
    for, `ids` (little-endian 32-bit integers). No sequence is longer than `capacity`; pieces have at most
    `longest` ids, which must not exceed it. A null or empty text is its end token alone. Rows that repeat
    an id are packed one by one. `tokenizer` is the path of a `tokenizers` file that every machine has, one
    whose tokens never cross a space.
    """
    pieces = stage(spark, tokenized_pieces(docs, tokenizer, end_id, longest, with_ids, doc_id, text), "pieces")
    n_groups = 1 + pieces.count() // PIECES_PER_GROUP
    grouped = pieces.withColumn("sequence_id", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(n_groups)))

    def packed(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        lengths = group["length"].to_numpy()
        windows = pack(lengths, capacity)
        order = np.argsort(windows, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        new = np.r_[True, np.diff(windows[order]) > 0] if len(order) else np.zeros(0, bool)
        offsets = starts - np.maximum.accumulate(np.where(new, starts, 0))
        ids = (group["sequence_id"].to_numpy()[order] << 32) + windows[order]
        out = group.take(pa.array(order)).drop_columns("sequence_id")
        return out.append_column("sequence_id", pa.array(ids, pa.int64())).append_column("offset", pa.array(offsets, pa.int64()))

    # Few bytes, but much to compute: a set number of partitions keeps Spark from merging them.
    grouped = grouped.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "sequence_id")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return grouped.groupBy("sequence_id").applyInArrow(packed, f"{kinds}, sequence_id BIGINT, offset BIGINT")
