"""Near-duplicate documents: an exact Jaccard join on word n-grams by vertical partitioning.

N-grams have a global order, by their hash. It is cut into fragments, and a document's set into one segment
for each; overlaps are counted fragment by fragment and summed up.

1. A document that resembles another shares many of its first n-grams with it. Counting, by fragment, which
   of them occur elsewhere leaves the few documents that can have a partner at all.
2. Among these, n-grams are ranked by how many documents have them. Documents that share one of their rarest
   are compared with the least changed of them. That links most of a large group of copies without comparing
   them all with each other.
3. Documents that share one of their rarest n-grams, are not connected yet and could still reach the limit by
   its rank in both of them are compared, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteflow.llm.batches import sliced
from siteflow.llm.rows import carried, restored
from siteflow.operators.components import connected_components
from siteflow.sources.workspace import stage

#: Words in an n-gram.
WORDS = 5
#: Fragments of the first step: at least so many, and more when they would hold more n-grams than this.
LEAST_FRAGMENTS, NGRAMS_PER_FRAGMENT = 64, 2_000_000
#: Fragments in which pairs are compared.
FRAGMENTS = 8
#: Rows of (id, text key) that are small enough to send to every task.
FEW_ROWS = 2_000_000


def ngrams(text: str | None) -> np.ndarray:
    """The distinct hashed n-grams of a text in the global order.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text of fewer than
    `WORDS` words is one n-gram; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if len(words) < WORDS:
        short = [xxhash.xxh3_64_intdigest(b" ".join(words), len(words))] if words else []
        return np.array(short, np.uint64).view(np.int64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    rolled = hashed[: len(words) - WORDS + 1].copy()
    for at in range(1, WORDS):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += hashed[at : at + len(rolled)]
    rolled ^= rolled >> np.uint64(32)
    rolled *= np.uint64(0xD6E8FEB86659FD93)
    rolled ^= rolled >> np.uint64(32)
    found = np.sort(rolled.view(np.int64))
    return found[np.r_[True, found[1:] != found[:-1]]]


def _described(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text_key`, `size`, `class` (equal for equal sets) and the `early` n-grams of each document.

    Of two sets with a Jaccard similarity of 0.8 or more, each lacks at most a fifth of the other. So the
    first 3/10 (and one more) of each have at least 2/25 of its size (and one more) in common.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 2):
            sets = [ngrams(text) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                    pa.array([s[: len(s) // 5 + len(s) // 10 + 1].tobytes() for s in sets], pa.binary()),
                ],
                names=["doc_id", "text_key", "size", "class", "early"],
            )

    return docs.mapInArrow(described, "doc_id BIGINT, text_key BIGINT, size BIGINT, class BIGINT, early BINARY")


def shared_counts(sets: DataFrame, n_ngrams: int) -> DataFrame:
    """How many `early` n-grams of each `class` occur in another row, too: `class`, `shared` (none: no row).

    Counts of a class with several rows are summed up, so they can only be too high. A batch of rows is
    combined before the shuffle: it sends each n-gram once, and counts those that it has met twice itself.
    """
    shift = 64 - (max(LEAST_FRAGMENTS, n_ngrams // NGRAMS_PER_FRAGMENT) - 1).bit_length()

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(s, np.int64) for s in batch.column(1).to_pylist()]
            found = np.concatenate([np.zeros(0, np.int64), *sets])
            if not len(found):
                continue
            owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            order = np.argsort(found, kind="stable")
            found, owners = found[order], owners[order]
            first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
            times = np.diff(np.r_[first, len(found)])
            classes = batch.column(0).to_numpy()
            repeated = np.bincount(owners[np.repeat(times, times) > 1], minlength=len(sets))
            # An n-gram met twice has no owner left to tell, but others must learn that it exists.
            found, owners, single = found[first], owners[first], times == 1
            order = np.lexsort((owners, found >> shift))
            found, owners, single = found[order], owners[order], single[order]
            fragments = found >> shift
            edges = np.flatnonzero(np.r_[True, fragments[1:] != fragments[:-1], True]).tolist()
            rows = []
            for a, b in zip(edges, edges[1:]):
                held, runs = np.unique(owners[a:b], return_counts=True)
                rows.append((int(fragments[a]), found[a:b].tobytes(), single[a:b].tobytes(), classes[held].tobytes(), runs.tobytes(), b"", b""))
            rows[0] = (*rows[0][:5], classes[repeated > 0].tobytes(), repeated[repeated > 0].tobytes())
            kinds = [pa.int64()] + [pa.binary()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def counted(fragment: pa.Table) -> pa.Table:
        found, single, owners, runs, classes, counts = (
            np.frombuffer(b"".join(fragment[name].to_pylist()), bool if name == "single" else np.int64) for name in names[1:]
        )
        owners = np.repeat(owners, runs)
        order = np.argsort(found, kind="stable")
        same = found[order][1:] == found[order][:-1]
        elsewhere = np.zeros(len(found), bool)
        elsewhere[order] = np.r_[False, same] | np.r_[same, False]
        more = owners[elsewhere & single]
        held, at = np.unique(np.concatenate([more, classes]), return_inverse=True)
        shared = np.bincount(at, np.concatenate([np.ones(len(more), np.int64), counts]), len(held))
        return pa.table({"class": held, "shared": shared.astype(np.int64)})

    names = ["fragment", "found", "single", "owners", "runs", "classes", "counts"]
    rows = sets.select("class", "early").mapInArrow(
        sent, "fragment BIGINT, found BINARY, single BINARY, owners BINARY, runs BINARY, classes BINARY, counts BINARY"
    )
    parts = rows.groupBy("fragment").applyInArrow(counted, "class BIGINT, shared BIGINT")
    return parts.groupBy("class").agg(F.sum("shared").alias("shared"))


def _segments(docs: DataFrame) -> DataFrame:
    """`class`, the `size` of its set and the set's `segments`, one for each of `FRAGMENTS`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (np.arange(1, FRAGMENTS) - FRAGMENTS // 2) * ((1 << 64) // FRAGMENTS)
        for batch in sliced(batches, 1):
            sets = [ngrams(text) for text in batch.column(1).to_pylist()]
            segments = [[part.tolist() for part in np.split(s, np.searchsorted(s, edges))] for s in sets]
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(segments, pa.list_(pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(columns, names=["class", "size", "segments"])

    return docs.mapInArrow(cut, "class BIGINT, size BIGINT, segments ARRAY<ARRAY<BIGINT>>")


def _rarest(spark: SparkSession, segments: DataFrame) -> DataFrame:
    """The rarest n-grams of each class that can have a partner: `class`, `size`, `own`, `rank`, `ngram`.

    N-grams are ranked from 0 by the number of classes that have them. The first `own` ones occur nowhere
    else and are left out. Similar sets have one of the first fifth (and one more) in common.
    """
    all_ngrams = segments.select("class", "size", F.explode(F.flatten("segments")).alias("ngram"))
    # Written out, so that an n-gram of very many documents can be split between tasks in the join.
    common = stage(spark, all_ngrams.groupBy("ngram").agg(F.count("*").alias("n")).where("n > 1"), "shared-ngrams")
    ordered = F.sort_array(F.collect_list(F.struct("n", "ngram"))).alias("shared")
    sets = all_ngrams.join(common, "ngram").groupBy("class", "size").agg(ordered).where(5 * F.size("shared") >= 4 * F.col("size"))
    sets = sets.withColumn("own", F.col("size") - F.size("shared"))
    rarest = F.slice("shared", F.lit(1), (F.floor(F.col("size") / 5) + 1 - F.col("own")).cast("int"))
    listed = sets.select("class", "size", "own", F.posexplode(rarest).alias("at", "found"))
    return listed.select("class", "size", "own", (F.col("own") + F.col("at")).alias("rank"), F.col("found.ngram").alias("ngram"))


def _within_reach(size_a: Column, left_a: Column, size_b: Column, left_b: Column) -> Column:
    """Whether sets are similar if all they have `left` from their first common n-gram on is in both."""
    common = F.least(left_a, left_b)
    return 100 * common >= 80 * (size_a + size_b - common)


def _links(pairs: DataFrame, segments: DataFrame, sizes: DataFrame) -> DataFrame:
    """Those of the `pairs` (`a`, `b`) whose sets are similar: overlaps by fragment, summed for each pair."""
    parts = segments.select("class", F.posexplode("segments").alias("fragment", "segment"))
    one = parts.select(F.col("class").alias("a"), "fragment", F.col("segment").alias("of_a"))
    other = parts.select(F.col("class").alias("b"), "fragment", F.col("segment").alias("of_b"))
    partial = pairs.join(one, "a").join(other, ["b", "fragment"])
    overlaps = partial.groupBy("a", "b").agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("common"))
    size_of = lambda name: sizes.select(F.col("class").alias(name), F.col("size").alias(f"size_{name}"))
    sized = overlaps.join(size_of("a"), "a").join(size_of("b"), "b")
    return sized.where(100 * F.col("common") >= 80 * (F.col("size_a") + F.col("size_b") - F.col("common"))).select("a", "b")


def _class_components(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """`class` and `component` for the classes linked with others, of `docs` with `class` and `text`."""
    segments = stage(spark, _segments(docs), "segments")
    sizes = segments.select("class", "size")
    entries = stage(spark, _rarest(spark, segments), "rarest-ngrams")
    left = F.col("size") - F.col("rank")

    hub = F.min(F.struct("own", "class", "size", "rank")).alias("hub")
    hubs = stage(spark, entries.groupBy("ngram").agg(hub, F.count("*").alias("n")).where("n > 1"), "hubs")
    reach = _within_reach(F.col("size"), left, F.col("hub.size"), F.col("hub.size") - F.col("hub.rank"))
    met = entries.join(hubs, "ngram").where((F.col("class") != F.col("hub.class")) & reach)
    tried = met.select(F.col("class").alias("a"), F.col("hub.class").alias("b")).distinct()
    links = stage(spark, _links(tried, segments, sizes), "links")

    # Where an n-gram belongs to several components, those beside the largest are compared with all others.
    known = connected_components(spark, links)
    placed = entries.join(known, entries["class"] == known["node"], "left").select(
        "ngram", "class", "size", left.alias("left"), F.coalesce("component", "class").alias("component")
    )
    groups = placed.groupBy("ngram", "component").agg(F.count("*").alias("n"), F.min("size").alias("least"))
    largest = F.max_by("component", F.struct("n", "component")).alias("largest")
    mixed = groups.groupBy("ngram").agg(largest, F.min("least").alias("least"), F.count("*").alias("groups")).where("groups > 1")
    possible = placed.join(stage(spark, mixed, "mixed"), "ngram").where(_within_reach(F.col("size"), F.col("left"), F.col("least"), F.col("left")))
    possible = stage(spark, possible, "unconnected")
    x, y = possible.where("component <> largest").alias("x"), possible.alias("y")
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.class") < F.col("y.class"))
    reach = _within_reach(F.col("x.size"), F.col("x.left"), F.col("y.size"), F.col("y.left"))
    apart = F.col("x.component") != F.col("y.component")
    pairs = x.join(y, (F.col("x.ngram") == F.col("y.ngram")) & apart & once & reach)
    pairs = pairs.select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct()
    more = stage(spark, _links(pairs, segments, sizes), "links")
    found = known if more.isEmpty() else connected_components(spark, links.union(more))
    return found.withColumnRenamed("node", "class")


def _grouped(spark: SparkSession, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """`doc_id`, `text_key` and `size` (n-grams) of every row, and `first`, the row that comes first in its group.

    `first` holds `no_id`, `doc_id` and `text_key`: rows come in order of their ids, those without one last.
    It is null for texts without words, which are in no group.
    """
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), key.alias("text_key"), F.col(text).cast("string").alias("text"))
    described = stage(spark, _described(rows), "ngram-sets")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    classes = described.where("size > 0").groupBy("class").agg(first, F.first("size").alias("size"))
    classes = stage(spark, classes, "classes")
    n_ngrams = described.agg(F.coalesce(F.sum(F.octet_length("early") / 8), F.lit(0)).cast("bigint")).first()[0]
    suspects = classes.join(shared_counts(described, n_ngrams), "class").where("shared > floor(2 * size / 25)")
    chosen = stage(spark, suspects.select("class", F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key")), "suspects")
    if chosen.count() <= FEW_ROWS:
        chosen = F.broadcast(chosen)
    same = rows["doc_id"].eqNullSafe(F.col("id")) & (rows["text_key"] == F.col("key"))
    linked = _class_components(spark, rows.join(chosen, same).select("class", "text").dropDuplicates(["class"]))
    linked = linked.join(classes.select("class", "first"), "class")
    named = linked.groupBy("component").agg(F.min("first").alias("first_of_all"))
    firsts = classes.select("class", "first").join(linked.select("class", "component"), "class", "left").join(named, "component", "left")
    # Written out, so that a text with very many copies can be split between tasks in the join.
    firsts = stage(spark, firsts.select("class", F.coalesce("first_of_all", "first").alias("first")), "class-firsts")
    return described.join(firsts, "class", "left").select("doc_id", "text_key", "size", "first")


def near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` for every row of `docs`.

    Documents are linked when the Jaccard similarity of their sets of five-word n-grams is 0.8 or more;
    `component_id` is the smallest id that links lead to, a document's own if there is none. Texts without
    words (null, too) have empty sets and are linked with nothing. Rows that repeat an id are rows of their
    own with their own text; a null id is never the smallest. The result is groups, not links: documents
    known to be in one group are not compared with each other, so links per document are not counted.
    """
    return _grouped(spark, docs, doc_id, text).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by id and text together: one that repeats an id with a text of its own stays, and rows
    that repeat both stay or go together. A document without an id stays only if no other of its group has one.
    """
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    gone = _grouped(spark, docs, doc_id, text).where((F.col("size") > 0) & ~is_first)
    gone = gone.select(F.col("doc_id").alias("gone_id"), "text_key").distinct()
    keyed = carried(docs, id=F.col(doc_id).cast("bigint"), key=F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    return restored(keyed.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("key") == F.col("text_key")), "left_anti"), docs)
