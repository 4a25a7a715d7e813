"""Exact top-k search by inner product, with MaxScore.

A dimension is a term: its posting list has the values of all vectors there, and a query's component is its
weight. The largest product that a list can give bounds the term's score. Terms with small bounds, which
together cannot lift a vector to the query's k-th best score so far, are non-essential: the lists of the
others are traversed for all vectors, and the non-essential ones are probed only for vectors that can still
get there. Shards of vectors are searched on their own, and their best rows are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.llm.vectors import as_matrix, is_complete, scaled
from siteflow.sources.workspace import stage

#: Vectors in a shard, at least: each shard can return its own k best for every query.
SHARD_ROWS = 250_000
#: Queries that are sent to all tasks at a time.
QUERIES_PER_ROUND = 50_000
#: Vectors whose posting lists are traversed at a time, and terms probed before vectors are dropped again.
BLOCK_ROWS, PROBED = 8192, 8


def _exact_kind(queries: np.ndarray, largest: np.ndarray) -> type:
    """The fastest number type in which all products and their sums are exact."""
    most = int((np.abs(queries).astype(np.int64) @ largest.astype(np.int64)).max(initial=0))
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


class _Best:
    """The k best (score, vector id) pairs that one query has met, and the score a further one has to reach."""

    def __init__(self, k: int):
        self.k, self.least = k, None
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores.astype(np.int64)]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = self.scores[-1]


def _search_block(query: np.ndarray, lists: np.ndarray, bounds: np.ndarray, best: _Best) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that can be among the best of a query, with their whole scores."""
    order = np.argsort(-bounds)
    # What all later terms can add, after each number of terms in order.
    rest = np.zeros(len(order) + 1, bounds.dtype)
    rest[:-1] = np.cumsum(bounds[order][::-1])[::-1]
    if best.least is None:
        return np.arange(lists.shape[1]), query @ lists
    done = max(1, int(np.searchsorted(-rest, -best.least, side="right")))
    essential = np.sort(order[:done])
    scores = query[essential] @ lists[essential]
    rows = np.flatnonzero(scores >= best.least - rest[done])
    scores = scores[rows]
    while done < len(order) and len(rows):
        probed = order[done : done + PROBED]
        done += len(probed)
        scores = scores + query[probed] @ lists[probed[:, None], rows]
        open_ = scores >= best.least - rest[done]
        rows, scores = rows[open_], scores[open_]
    return rows, scores


def _search_shard(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The best vectors of one shard for each query."""
    found = [_Best(k) for _ in query_ids]
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            ids, lists = part.column(0).to_numpy(), as_matrix(part.column(1), queries.shape[1]).T
            kind = _exact_kind(queries, np.abs(lists).max(axis=1))
            lists, weights = np.ascontiguousarray(lists, kind), queries.astype(kind)
            bounds = np.maximum(weights * lists.max(axis=1), weights * lists.min(axis=1))
            for number, best in enumerate(found):
                rows, scores = _search_block(weights[number], lists, bounds[number], best)
                other = ids[rows] != query_ids[number]
                if other.any():
                    best.add(scores[other], ids[rows[other]])
    if not found:
        return
    sizes = [len(best.ids) for best in found]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.repeat(np.arange(len(found)), sizes)),
            pa.array(np.repeat(query_ids, sizes)),
            pa.array(np.concatenate([best.ids for best in found])),
            pa.array(np.concatenate([best.scores for best in found])),
        ],
        names=["query", "query_id", "vec_id", "score"],
    )


def top_k(
    spark: SparkSession, vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The `k` vectors with the highest inner product with each query: `query_id`, `rank`, `vec_id`, `score`.

    Queries are the rows where `is_query`, an SQL condition on `vec_id`, holds; rows with the query's own id are
    no candidates. Components are multiplied by `scale` and rounded down first. Ties go to the smaller id. Rows
    take no part when their id or vector is null, or a component is null or not finite. Shorter vectors count as
    filled up with zeros. A row that repeats an id is a candidate, and a query, of its own.
    """
    rows = vectors.where(F.col(vec_id).isNotNull() & is_complete(F.col(vector)))
    index = stage(spark, rows.select(F.col(vec_id).cast("bigint").alias("vec_id"), scaled(F.col(vector), scale).alias("terms")), "vectors")
    n_rows, n_queries, n_dims = index.agg(F.count("*"), F.count_if(F.expr(is_query)), F.coalesce(F.max(F.size("terms")), F.lit(0))).first()
    rounds = max(1, math.ceil(n_queries / QUERIES_PER_ROUND))
    turn = F.pmod(F.xxhash64("vec_id"), F.lit(rounds))
    # Spark runs a union of frames with one partition each as a single task, so there are two at least.
    shards = max(2, n_rows // SHARD_ROWS)
    # With few shards, the queries of a round are split as well, so that all cores have work.
    slices = math.ceil(2 * spark.sparkContext.defaultParallelism / shards)
    results = []
    for number in range(rounds):
        asked = index.where(F.expr(is_query) & (turn == number)).toArrow().combine_chunks()
        ids = asked.column("vec_id").to_numpy()
        terms = as_matrix(asked.column("terms").chunk(0), n_dims) if len(ids) else np.zeros((0, n_dims), np.int32)
        sent = spark.sparkContext.broadcast((ids, terms))

        def searched(part: int, sent=sent):
            def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                ids, terms = sent.value
                return _search_shard(batches, ids[part::slices], terms[part::slices], k)

            return search

        schema = "query BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"
        found = [index.coalesce(shards).mapInArrow(searched(part), schema).withColumn("part", F.lit(part)) for part in range(slices)]
        whole = found[0]
        for more in found[1:]:
            whole = whole.union(more)
        best_first = Window.partitionBy("part", "query", "query_id").orderBy(F.desc("score"), "vec_id")
        merged = whole.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        results.append(stage(spark, merged.select("query_id", "rank", "vec_id", "score"), "best-vectors"))
        sent.destroy()
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
