"""Winnowing fingerprints of documents.

Every run of `GRAM` characters has a rolling hash; of each window of `WINDOW` successive hashes the smallest
is kept, the rightmost of equal ones, with its position. Two texts that share a passage of GRAM + WINDOW - 1
characters always share a fingerprint from it, and the positions say where the passage lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.batches import sliced

#: Characters in a hashed run, and hashes in a window: short enough for passages of 35 characters.
GRAM = 16
WINDOW = 20
#: Documents that are sorted and read by one task at least, and tasks at most.
DOCS_PER_BIN, MOST_BINS = 2_500, 16_384

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    ones = np.ones(size, np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:], down[1:] = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def winnow(text: str) -> np.ndarray:
    """Selected fingerprints of `text` in order: hash in the upper 32 bits, position in the lower ones.

    A text shorter than a run is hashed whole; one with fewer runs than a window has one window. An empty
    text has no fingerprints.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    gram = min(GRAM, len(chars))
    if not gram:
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(16, len(chars).bit_length()))
    sums = np.cumsum((chars + np.uint64(1)) * up[: len(chars)], dtype=np.uint64)
    runs = sums[gram - 1 :].copy()
    runs[1:] -= sums[: len(runs) - 1]
    runs *= down[: len(runs)]  # the hash no longer depends on the position
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    # Positions count down behind the hash, so that the smallest value is the rightmost of equal hashes.
    places = np.arange(len(runs), dtype=np.uint64)
    least = (runs & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - places)
    window, width = min(WINDOW, len(runs)), 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = least[np.r_[True, least[1:] != least[:-1]]]
    return kept ^ np.uint64(0xFFFFFFFF)


def fingerprint_text(marks: np.ndarray) -> str:
    """Fingerprints as text: 16 hexadecimal digits each, 8 of the hash and 8 of the position."""
    return marks.astype(">u8").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of both fingerprints that they have in common (1 if both are empty)."""
    a, b = set((a >> np.uint64(32)).tolist()), set((b >> np.uint64(32)).tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def with_successors(spark: SparkSession, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents by falling id in sorted bins, each closed by an `extra` row: the first one of the next bin.

    Ids drawn by their hash are the bins' largest ids. So a task sees the successor of every document
    without texts being shuffled twice; the last document is followed by the first.
    """
    key = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-(1 << 63)))
    keys = docs.select(key.alias("key"))
    n_rows, largest = keys.agg(F.count("*"), F.max("key")).first()
    every = max(DOCS_PER_BIN, n_rows // MOST_BINS)
    drawn = keys.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).distinct().toPandas()["key"].tolist()
    tops = sorted({*drawn, *([largest] if n_rows else [])})
    array = F.from_json(F.lit(str(tops)), "array<bigint>")
    # Binary search for the number of tops below the key.
    jumps = F.array(*[F.lit(1 << n) for n in reversed(range(len(tops).bit_length()))] or [F.lit(0)])
    jump = lambda at, by: F.when(F.get(array, at + by - 1) < F.col("key"), at + by).otherwise(at)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), key.alias("key"))
    binned = rows.withColumn("own", F.aggregate(jumps, F.lit(0), jump))
    also = F.when(F.get(array, F.col("own")) == F.col("key"), (F.col("own") + 1) % max(1, len(tops)))
    spread = binned.select("doc_id", "text", "key", F.posexplode(F.array_compact(F.array("own", also))).alias("extra", "bin"))
    order = ["bin", "extra", F.col("key").desc(), F.xxhash64("text")]
    return spread.repartition("bin").sortWithinPartitions(*order).select("doc_id", "text", "extra", "bin")


def edited(text: str, donor: str) -> str:
    """`text` with the last half of its characters replaced by the first ones of `donor`."""
    half = len(text) // 2
    return text[: len(text) - half] + donor[:half]


def compare_with_edits(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited copy of it, and how alike they are.

    The copy takes its second half from the start of the next document by falling id. Returns `doc_id`,
    `n_chars`, `edited_sha256`, `fingerprint`, `edited_fingerprint`, `near_edited` and `near_next`, the
    likeness to the copy and to the next document. Null counts as empty. Rows that repeat an id follow each
    other; a null id comes last. A single document is followed by itself.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in sliced(batches, 1):
            rows = []
            for key, whole, extra, group in zip(*[column.to_pylist() for column in batch.columns]):
                marks = winnow(whole)
                if last and last[3] == group:
                    copy = edited(last[1], whole)
                    copied = winnow(copy)
                    rows.append(
                        (
                            last[0],
                            len(last[1]),
                            hashlib.sha256(copy.encode()).hexdigest(),
                            fingerprint_text(last[2]),
                            fingerprint_text(copied),
                            likeness(last[2], copied),
                            likeness(last[2], marks),
                        )
                    )
                last = None if extra else (key, whole, marks, group)
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns, kinds)], names=names)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_successors(spark, docs, doc_id, text).mapInArrow(
        compared,
        "doc_id BIGINT, n_chars BIGINT, edited_sha256 STRING, fingerprint STRING, edited_fingerprint STRING, "
        "near_edited DOUBLE, near_next DOUBLE",
    )
