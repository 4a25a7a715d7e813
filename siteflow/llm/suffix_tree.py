"""Language-model scores of documents from a probabilistic suffix tree.

The tree predicts the next character (a UTF-8 byte) of a text from the longest of its contexts, which have
up to `DEPTH` characters. A context that occurs `LEAST_COUNT` times has a next-character distribution of its
own if that diverges from the one of its longest proper suffix, and uses the suffix's otherwise; so the tree
grows with the corpus. Distributions are smoothed with those of their suffixes. For scoring, the tree is a
table of all characters in context: frequent ones are sent to all tasks, others are looked up by a join.

Words are separated by ASCII white space and compared with A-Z in lower case. A text is its words with one
space between them, closed by an end sign, so its probability does not depend on its spacing. The tree knows
how words are made, but rare contexts leave it unsure of whole words; so each word's probability is the mean
of the tree's and of the word's smoothed frequency.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.batches import sliced
from siteflow.sources.workspace import stage

#: Characters in the longest contexts; with the next one, they fit into a 64-bit integer.
DEPTH = 5
#: Occurrences of a context that can have a distribution of its own.
LEAST_COUNT = 4
#: Characters in context that are sent to all tasks, at most.
COMMON_GRAMS = 4_000_000
#: Words with this share of all tokens are sent to all tasks (at most its inverse); others are looked up by a join.
COMMON_SHARE = 2.0**-20
#: Divergence from the suffix's distribution, in bits, that gives a context its own; weight of the suffix's.
LEAST_DIVERGENCE, PRIOR = 0.002, 4.0
#: Bytes of text whose grams, of eight bytes each, are worked on at a time.
SLICE = 1 << 21
#: Counts that a task gathers before it passes them on.
GATHERED = 1_500_000

#: The end sign cannot occur in a word.
_END = b"\n"
_CODES = 256
#: The bits of a gram that hold the two nearest characters of the context and the next one.
_NEAR = -(1 << 48) | 255


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _grams(texts: list[list[bytes]]) -> np.ndarray:
    """Each character of all texts in a row, with its context, as an integer.

    From the top, it has the `DEPTH` characters before, the nearest first, and then the character. So grams
    whose contexts end alike are neighbours when sorted. End signs stand before a text.
    """
    chars = np.frombuffer(b"".join([_END * DEPTH + b" ".join(words) + _END for words in texts]), np.uint8)
    codes = np.zeros(max(0, len(chars) - DEPTH), np.int64)
    for back in (*range(1, DEPTH + 1), 0):
        codes <<= 8
        codes |= chars[DEPTH - back : len(chars) - back]
    # The signs before a text are no characters of it.
    sizes = np.fromiter((sum(map(len, words)) + max(len(words), 1) for words in texts), np.int64, len(texts))
    own = np.repeat(np.tile([False, True], len(texts)), np.stack([np.full(len(texts), DEPTH), sizes], 1).reshape(-1))
    return codes[own[DEPTH:]]


def corpus_counts(rows: DataFrame) -> DataFrame:
    """`word`, `gram`, `n`: how often each word (the end sign too) and each character in context occur.

    `rows` has `text` and `held_out`. Of texts held out, only the grams are listed, and count nothing. Each
    row of the result has either a word or a gram.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = Counter(), []

        def gathered() -> Iterator[pa.RecordBatch]:
            codes = np.concatenate([g[0] for g in grams] or [np.zeros(0, np.int64)])
            times = np.concatenate([g[1] for g in grams] or [np.zeros(0, np.int64)])
            codes, at = np.unique(codes, return_inverse=True)
            times = np.bincount(at, times, len(codes)).astype(np.int64)
            for column, values, n in (("word", list(words), list(words.values())), ("gram", codes, times)):
                for start in range(0, len(values), 100_000):
                    part = values[start : start + 100_000]
                    filled = {"word": pa.nulls(len(part), pa.binary()), "gram": pa.nulls(len(part), pa.int64())}
                    filled[column] = pa.array(part, filled[column].type)
                    filled["n"] = pa.array(n[start : start + 100_000], pa.int64())
                    yield pa.RecordBatch.from_pydict(filled)
            words.clear()
            grams.clear()

        for batch in sliced(batches, 0, SLICE):
            texts, held_out = [_words(t) for t in batch.column(0).to_pylist()], batch.column(1).to_pylist()
            learnt = [text for text, held in zip(texts, held_out) if not held]
            if learnt:
                words[_END] += len(learnt)
            for text in learnt:
                words.update(text)
            grams.append(np.unique(_grams(learnt), return_counts=True))
            others = np.unique(_grams([text for text, held in zip(texts, held_out) if held]))
            grams.append((others, np.zeros(len(others), np.int64)))
            if len(words) + sum(len(g[0]) for g in grams) > GATHERED:
                yield from gathered()
        yield from gathered()

    partial = rows.select("text", "held_out").mapInArrow(counted, "word BINARY, gram BIGINT, n BIGINT")
    return partial.groupBy("word", "gram").agg(F.sum("n").alias("n"))


def _refined(codes: np.ndarray, n: np.ndarray, chances: np.ndarray, levels: range) -> np.ndarray:
    """Probabilities of sorted grams by contexts of the lengths in `levels`, given those by shorter ones."""
    for k in levels:
        ends = codes >> 8 * (DEPTH + 1 - k)
        context = np.cumsum(np.r_[False, ends[1:] != ends[:-1]][: len(ends)])
        pairs, first, at = np.unique(context << 8 | codes & 255, return_index=True, return_inverse=True)
        context, given, times = pairs >> 8, chances[first], np.bincount(at, n, len(pairs))
        total = np.bincount(context, times)[context]
        share = times / np.maximum(total, 1)
        bits = np.bincount(context, share * np.log2(np.where(share > 0, share, given) / given))[context]
        own = (total >= LEAST_COUNT) & (bits >= LEAST_DIVERGENCE)
        chances = np.where(own, (times + PRIOR * given) / (total + PRIOR), given)[at]
    return chances


def _by_gram(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Both columns of a table, sorted by the first one."""
    grams, values = (column.to_numpy() for column in found.columns)
    order = np.argsort(grams)
    return grams[order], values[order]


def grow_tree(grams: DataFrame) -> DataFrame:
    """`gram`, `n` and `log`, the log10 probability of the character in its context, for all of `grams`.

    The driver works out contexts of up to two characters, whose number is bounded. Longer ones are spread
    by their last three characters.
    """
    near = F.col("gram").bitwiseAND(F.lit(_NEAR)).alias("gram")
    short = grams.groupBy(near).agg(F.sum("n").alias("n")).toArrow()
    codes, n = _by_gram(short)
    single = np.bincount(codes & 255, n, _CODES) + 0.1
    sent = grams.sparkSession.sparkContext.broadcast((codes, _refined(codes, n, (single / single.sum())[codes & 255], range(1, 3))))

    def rated(codes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        known, chances = sent.value
        logs = np.log10(_refined(codes, n, chances[np.searchsorted(known, codes & _NEAR)], range(3, DEPTH + 1)))
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n), pa.array(logs.astype(np.float32))], names=["gram", "n", "log"])

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            part = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            held.append(part)
            size += part.shape[1]
            if size > GATHERED:
                whole = np.concatenate(held, 1)
                edges = np.flatnonzero(np.diff(whole[0] >> 8 * (DEPTH - 2)))
                cut = edges[-1] + 1 if len(edges) else 0
                if cut:
                    yield rated(*whole[:, :cut])
                held, size = [whole[:, cut:]], whole.shape[1] - cut
        if size:
            yield rated(*np.concatenate(held, 1))

    spread = grams.select("gram", "n").repartition(F.shiftright("gram", 8 * (DEPTH - 2))).sortWithinPartitions("gram")
    return spread.mapInArrow(grown, "gram BIGINT, n BIGINT, log FLOAT")


def common_grams(tree: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams of the tree in order, `COMMON_GRAMS` at most, and their logs."""
    size = F.length(F.bin("n"))
    least, above = 1 << 62, 0
    for digits, n in sorted(tree.groupBy(F.when(F.col("n") > 0, size).otherwise(0)).count().collect(), reverse=True):
        above += n
        if above > COMMON_GRAMS:
            break
        least = 1 << digits - 1 if digits else 0
    # The gram of a text without words is always there.
    empty = int.from_bytes(_END * (DEPTH + 1))
    found = tree.where((F.col("n") >= least) | (F.col("gram") == empty)).select("gram", "log").toArrow()
    return _by_gram(found)


def _blend(tree, word, exp, log):
    """Log10 of the mean of two probabilities given by their log10."""
    return log((exp(tree) + exp(word)) / 2)


def _scored(part: pa.RecordBatch, logs: dict[bytes, float], known: np.ndarray, known_logs: np.ndarray) -> pa.RecordBatch:
    """Scores of some rows as far as common words and grams go.

    `rare` lists the other words with what the tree says, and their grams that are still to be looked up.
    """
    texts = [_words(t) for t in part.column(3).to_pylist()]
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    slots = np.maximum(counts, 1)  # a text without words has one slot, for its end
    last = np.cumsum(slots) - 1
    words = [w for text in texts for w in (text or [b""])]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    lengths[last[counts == 0]] = 1
    grams, at = np.unique(_grams(texts), return_inverse=True)
    place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    found = known[place] == grams
    # Each word has the characters up to the next one.
    by_tree = np.add.reduceat(np.where(found, known_logs[place], 0.0).astype(np.float64)[at], np.cumsum(lengths) - lengths)
    left = np.flatnonzero(~found[at])
    n_left = np.bincount(np.repeat(np.arange(len(words)), lengths)[left], minlength=len(words))
    alone = np.fromiter(map(logs.get, words, repeat(np.nan)), np.float64, len(words))
    alone[n_left > 0] = np.nan
    alone[last[counts == 0]] = 0.0
    after = np.zeros(len(words))
    after[last] = logs[_END]
    rare = np.flatnonzero(np.isnan(alone))
    blended = _blend(by_tree, alone + after, lambda x: np.power(10.0, x), np.log10)
    blended[rare] = 0.0
    others = np.bincount(np.repeat(np.arange(len(texts)), slots)[rare], minlength=len(texts))
    sought = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_left[rare])], pa.int32()), pa.array(grams[at[left]]))
    listed = pa.StructArray.from_arrays(
        [pa.array([words[i] for i in rare], pa.binary()), pa.array(by_tree[rare]), pa.array(after[rare]), sought],
        ["word", "tree", "after", "grams"],
    )
    return pa.RecordBatch.from_arrays(
        [
            *part.columns[:3],
            pa.array(counts + 1),
            pa.array(np.add.reduceat(blended, last - slots + 1)),
            pa.array(np.add.reduceat(np.nan_to_num(alone) + after, last - slots + 1)),
            pa.array(counts + 1 - others),
            pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(others)], pa.int32()), listed),
        ],
        names=["row_id", "doc_id", "held_out", "n_tokens", "score", "base", "hits", "rare"],
    )


def score_documents(
    spark: SparkSession, docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Scores every whole text with a tree learnt from the rows where `held_out` is false.

    Returns `doc_id`, `held_out`, `n_tokens` (words and the end), `n_known` (tokens that occur in training),
    `train_tokens`, `base_score` (log10 probability of the tokens by their smoothed frequencies alone) and
    `score` (log10 probability of the text by the model). A null or empty text is its end sign alone. Rows
    that repeat an id or a text are scored, and learnt from, one by one.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col(doc_id).cast("bigint").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text).cast("string").alias("text"),
    )
    counts = stage(spark, corpus_counts(rows), "corpus-counts")
    words = counts.where("word IS NOT NULL").select("word", "n")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where((F.col("n") >= COMMON_SHARE * n_tokens) | (F.col("word") == F.lit(_END))).toPandas()
    whole = n_tokens + 0.1 * (n_words + 1)
    known = {_END: math.log10(0.1 / whole)} | {bytes(w): math.log10((n + 0.1) / whole) for w, n in zip(common["word"], common["n"])}
    tree = stage(spark, grow_tree(counts.where("gram IS NOT NULL").select("gram", "n")), "suffix-tree")
    sent = spark.sparkContext.broadcast((known, *common_grams(tree)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 3, SLICE):
            yield _scored(batch, *sent.value)

    kinds = (
        "row_id BIGINT, doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, score DOUBLE, base DOUBLE, hits BIGINT, "
        "rare ARRAY<STRUCT<word: BINARY, tree: DOUBLE, after: DOUBLE, grams: ARRAY<BIGINT>>>"
    )
    scores = stage(spark, rows.mapInArrow(scored, kinds), "scores")
    listed = scores.select("row_id", F.posexplode("rare").alias("at", "rare")).select("row_id", "at", "rare.*")
    sought = listed.select("row_id", "at", F.explode("grams").alias("gram")).join(tree.select("gram", "log"), "gram")
    more = sought.groupBy("row_id", "at").agg(F.sum("log").alias("more"))
    whole_words = listed.drop("grams").join(more, ["row_id", "at"], "left")
    rare = whole_words.withColumn("tree", F.col("tree") + F.coalesce("more", F.lit(0.0))).drop("more").join(words, "word", "left")
    count = F.coalesce(F.col("n"), F.lit(0))
    alone = F.log10((count + 0.1) / whole)
    blended = _blend(F.col("tree"), alone + F.col("after"), lambda x: F.pow(F.lit(10.0), x), F.log10)
    rest = rare.groupBy("row_id").agg(
        F.sum(alone).alias("base_rest"), F.sum(blended).alias("score_rest"), F.sum((count > 0).cast("bigint")).alias("more")
    )
    return scores.join(rest, "row_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("hits") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_rest", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("score_rest", F.lit(0.0))).alias("score"),
    )
