"""Vectors compressed to one byte per part, with codebooks from ball k-means.

Each vector is cut into equal parts, and a part is replaced by the number of its nearest entry in the codebook
of that position. An entry's ball holds the parts assigned to it before. Only entries no further away than
twice the ball's radius can take parts from it; parts in its stable core, nearer to it than half the way to
the next entry, stay without a comparison; and the rings around the core tell how many of the neighbours each
other part is compared with. So results are those of comparing every part with every entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.vectors import as_matrix, is_complete, scaled
from siteflow.sources.workspace import stage


def _square(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def nearest_entries(parts: np.ndarray, codebooks: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, exactly; ties go to the lower number.

    `parts` are integers by row, position and component, `codebooks` by position, entry and component, and
    `codes` the entries that the parts had before, which decide how much is compared, but not the result.
    """
    n_rows, n_parts, width = parts.shape
    n_entries = codebooks.shape[1]
    parts, entries = parts.reshape(-1, width), codebooks.reshape(-1, width)
    first = np.tile(np.arange(n_parts) * n_entries, n_rows)
    ball = first + codes.reshape(-1)
    apart = _square(codebooks[:, :, None] - codebooks[:, None])
    apart[:, np.arange(n_entries), np.arange(n_entries)] = -1  # an entry comes before those equal to it
    apart = apart.reshape(-1, n_entries)
    by_distance = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, by_distance, 1)

    best = _square(parts - entries[ball])
    chosen, reach = codes.reshape(-1).astype(np.int64), 4 * best
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, ball, best)
    neighbours = (apart <= 4 * radius[:, None]).sum(axis=1).max(initial=0)
    open_ = np.arange(len(parts))
    for place in range(1, neighbours):
        open_ = open_[apart[ball[open_], place] <= reach[open_]]
        other = by_distance[ball[open_], place]
        distance = _square(parts[open_] - entries[first[open_] + other])
        nearer = (distance < best[open_]) | ((distance == best[open_]) & (other < chosen[open_]))
        moved = open_[nearer]
        best[moved], chosen[moved] = distance[nearer], other[nearer]
    return chosen.reshape(n_rows, n_parts), best.reshape(n_rows, n_parts)


def _rows(batches: Iterator[pa.RecordBatch], shape: tuple[int, int]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch of (terms, code, ...) with its parts and codes as integers."""
    for batch in batches:
        if batch.num_rows:
            parts = as_matrix(batch.column("terms"), shape[0] * shape[1]).astype(np.int64).reshape(-1, *shape)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, shape[0])
            yield batch, parts, codes


def _assigned(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """`rows` with the code of each vector by `codebooks`, and the squared distance that it leaves."""
    shape = codebooks.shape[0], codebooks.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts, codes in _rows(batches, shape):
            chosen, distances = nearest_entries(parts, codebooks, codes)
            code = pa.array([row.tobytes() for row in chosen.astype(np.uint8)], pa.binary())
            columns = {**{name: batch.column(name) for name in batch.schema.names}, "code": code, "error": pa.array(distances.sum(axis=1))}
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(assign, rows.schema)


def _updated(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; entries without parts stay."""
    n_parts, n_entries, width = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts * n_entries, width + 1), np.int64)
        for _, parts, codes in _rows(batches, (n_parts, width)):
            entry = (codes + np.arange(n_parts) * n_entries).reshape(-1)
            np.add.at(sums, entry, np.concatenate([parts, np.ones_like(parts[:, :, :1])], axis=2).reshape(-1, width + 1))
        used = np.flatnonzero(sums[:, -1])
        values = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * (width + 1), sums[used].reshape(-1))
        yield pa.RecordBatch.from_arrays([pa.array(used), values], names=["entry", "sums"])

    each = rows.mapInArrow(total, "entry BIGINT, sums ARRAY<BIGINT>").select("entry", F.posexplode("sums").alias("place", "part_sum"))
    found = each.groupBy("entry", "place").agg(F.sum("part_sum").alias("whole")).toArrow()
    sums = np.zeros((n_parts * n_entries, width + 1), np.int64)
    sums[found.column("entry").to_numpy(), found.column("place").to_numpy()] = found.column("whole").to_numpy()
    means = sums[:, :-1] // np.maximum(sums[:, -1:], 1)
    return np.where(sums[:, -1:] > 0, means, codebooks.reshape(-1, width)).reshape(codebooks.shape)


def compress_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: integers by position, entry (256 at most) and component.

    Returns `vec_id`, `label`, `code` (a byte per part) and `error`, the squared distance between the vector and
    what its code stands for. Components are multiplied by `scale` and rounded down first. The codebooks start
    from the vectors with the smallest ids, and are updated `rounds` times. Rows are left out when their vector
    is null or a component is null or not finite. Vectors are filled up with zeros to one length that
    `n_parts` divides. Rows that repeat an id have codes of their own; a null id comes last.
    """
    rows = stage(
        spark,
        vectors.where(is_complete(F.col(vector))).select(
            F.col(vec_id).cast("bigint").alias("vec_id"),
            F.col(label).alias("label"),
            scaled(F.col(vector), scale).alias("terms"),
            F.lit(bytes(n_parts)).alias("code"),
            F.lit(0).cast("bigint").alias("error"),
        ),
        "vectors",
    )
    width = -(-rows.agg(F.coalesce(F.max(F.size("terms")), F.lit(0))).first()[0] // n_parts)
    seeds = rows.orderBy(F.asc_nulls_last("vec_id"), "terms").limit(n_entries).select("terms").toArrow().combine_chunks()
    if not seeds.num_rows:
        return rows.select("vec_id", "label", "code", "error"), np.zeros((n_parts, 0, width), np.int64)
    seed_parts = as_matrix(seeds.column("terms").chunk(0), n_parts * width).astype(np.int64).reshape(-1, n_parts, width)
    codebooks = np.ascontiguousarray(seed_parts.transpose(1, 0, 2))
    for _ in range(rounds):
        rows = stage(spark, _assigned(rows, codebooks), "vector-codes")
        codebooks = _updated(rows, codebooks)
    return _assigned(rows, codebooks).select("vec_id", "label", "code", "error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
