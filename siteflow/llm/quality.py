"""A text quality classifier on supervised subword embeddings.

Each word and its character n-grams are hashed to learned vectors; a document is the average of the vectors
of all its features, and a softmax layer turns that into the probability of each label. Vectors and layer
are trained together by stochastic gradient descent in numpy, on a bounded sample of labelled documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.batches import sliced

#: Character n-gram lengths, hash buckets of the features and length of their vectors.
GRAMS = (1, 2, 3)
BUCKETS = 1 << 17
DIMENSIONS = 8
#: Words whose features a worker remembers.
REMEMBERED = 300_000

#: Stands for a word that repeats the one before it. Its space keeps it apart from all real words.
_REPEAT = b"a repeat"


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the words: the bucket of each one, and the number of the word that has it."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    chars = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    ends = np.cumsum(lengths)
    left = ends[owner] - np.arange(len(chars))  # characters up to the word's end
    buckets, owners = [], []
    rolled = np.zeros(len(chars), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        rolled[: len(chars) - n + 1] = rolled[: len(chars) - n + 1] * np.uint64(0x100000001B3) + chars[n - 1 :] + np.uint64(1)
        if n in GRAMS:
            inside = left >= n
            buckets.append(rolled[inside] + np.uint64(n))
            owners.append(owner[inside])
    sums = np.cumsum((chars + np.uint64(7)) * (np.uint64(0x9E3779B97F4A7C15) * (2 * (lengths[owner] - left).astype(np.uint64) + np.uint64(1))))
    whole = sums[ends - 1].copy()
    whole[1:] -= sums[ends[:-1] - 1]
    buckets.append(whole)
    owners.append(np.arange(len(words)))
    hashed, owners = np.concatenate(buckets), np.concatenate(owners)
    hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
    return (hashed % np.uint64(BUCKETS)).astype(np.int64), owners


def _words(text: str | None) -> list[bytes]:
    """Words of a text, with a marker after each word that repeats the one before it."""
    words = (text or "").encode().split()
    repeats = sum(map(eq, words, islice(words, 1, None)))
    return words + [_REPEAT] * repeats


@dataclass
class QualityModel:
    """`gain` is each feature's share in the log-odds of label 1; `bias` is that of a text without words."""

    gain: np.ndarray
    bias: float


def train(texts: list[str], labels: list[int], steps: int = 600, rate: float = 2.0, batch: int = 32, seed: int = 7) -> QualityModel:
    """Learns feature vectors and a softmax layer over two labels from whole texts, in `steps` batches or more."""
    rng = np.random.default_rng(seed)
    documents = []
    for text in texts:
        words, times = np.unique(np.array(_words(text), object), return_counts=True)
        if len(words):
            buckets, owners = _features(words.tolist())
            weights = np.bincount(buckets, times[owners], BUCKETS)
            found = np.flatnonzero(weights)
            documents.append((found, (weights[found] / weights.sum()).astype(np.float32)))
        else:
            documents.append((np.zeros(0, np.int64), np.zeros(0, np.float32)))
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    wanted = np.eye(2, dtype=np.float32)[np.asarray(labels, np.int64)] if labels else np.zeros((0, 2), np.float32)
    epochs = -(-steps // max(1, -(-len(texts) // batch))) if texts else 0
    steps, step = max(1, epochs * -(-len(texts) // batch)), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            now = rate * (1 - step / steps)
            step += 1
            means = np.stack([documents[d][1] @ vectors[documents[d][0]] for d in chosen])
            logits = means @ layer + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = (odds / odds.sum(1, keepdims=True) - wanted[chosen]) / len(chosen)
            back = error @ layer.T
            layer -= now * means.T @ error
            bias -= now * error.sum(0)
            for d, gradient in zip(chosen, back):
                found, weights = documents[d]
                vectors[found] -= now * len(chosen) * weights[:, None] * gradient
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


class _Scorer(dict):
    """Sum of gains and number of features of each word, remembered by word."""

    def __init__(self, model: QualityModel):
        super().__init__()
        self.model = model

    def learn(self, words: set[bytes]) -> None:
        """Remembers the words that are new."""
        if len(self) > REMEMBERED:
            self.clear()
        new = [w for w in words if w not in self]
        for at in range(0, len(new), 50_000):
            some = new[at : at + 50_000]
            buckets, owners = _features(some)
            sums = np.bincount(owners, self.model.gain[buckets], len(some))
            self.update(zip(some, (sums + 1j * np.bincount(owners, minlength=len(some))).tolist()))

    def score(self, words: list[bytes]) -> float:
        """Probability of label 1."""
        total = sum(map(self.__getitem__, words)) if words else 0j
        return float(1 / (1 + np.exp(-(total.real / max(total.imag, 1) + self.model.bias))))


_scorers: dict[str, _Scorer] = {}


def _scorer(key: str, model) -> _Scorer:
    """The scorer of a broadcast model, kept by the worker process while it serves that model."""
    if key not in _scorers:
        _scorers.clear()
        _scorers[key] = _Scorer(model.value)
    return _scorers[key]


def fit_quality(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 3_000,
    most_chars: int = 200_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Trains on about `most_rows` labelled documents of at most `most_chars` characters, picked by a hash of their id.

    These two bounds are what the driver holds. `labels` has `doc_id` and a column of 0 and 1; rows with
    another label or none are left out. Without any labelled document the model gives every text 0.5.
    """
    usable = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label"))
    share = min(1.0, most_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.select(F.col(doc_id).alias("labelled"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = rows.where(F.length("text") <= most_chars).join(chosen, "labelled").toPandas()
    sample = sample.sort_values(["labelled", "text", "label"])
    return train(sample["text"].tolist(), sample["label"].tolist())


def _scoring(spark: SparkSession, model: QualityModel):
    """A function that scores a column of texts on the executors."""
    sent = spark.sparkContext.broadcast(model)
    key = f"{spark.sparkContext.applicationId}-{uuid.uuid4()}"

    def scores(texts: pa.Array) -> np.ndarray:
        scorer = _scorer(key, sent)
        words = [_words(t) for t in texts.to_pylist()]
        scorer.learn(set().union(*words))
        return np.array([scorer.score(w) for w in words], np.float64)

    return scores


def score_quality(
    spark: SparkSession, docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`doc_id` and `score`, the probability of label 1, for the whole text of every row.

    Only the text counts. Null and empty texts get the model's score for no words; equal texts score alike.
    """
    scores = _scoring(spark, model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            columns = [batch.column(0), pa.array(scores(batch.column(1)), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(scored, "doc_id BIGINT, score DOUBLE")


def keep_quality(spark: SparkSession, docs: DataFrame, model: QualityModel, least: float = 0.3, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores `least` or more, with all their columns."""
    scores, at = _scoring(spark, model), docs.columns.index(text)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, at):
            yield batch.filter(pa.array(scores(batch.column(at)) >= least))

    return docs.mapInArrow(kept, docs.schema)
