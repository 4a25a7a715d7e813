"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equally many words. Slot k goes to the source under the k-th van der
Corput point when the sources' shares are laid end to end, so that every stretch of the mix, and the whole
of it, comes within a few slots of the target shares. A source's documents, in shuffled order, are cut into
blocks of a slot's length; its n-th slot takes its n-th block, starting over when all its words are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteflow.llm.rows import carried, restored
from siteflow.llm.running import ROWS_PER_BIN, hash_bin, running_total
from siteflow.llm.text import word_count
from siteflow.sources.workspace import stage

#: Cells that the unit interval is cut into to look up the source under a point.
CELLS = 1024
#: A mix has at least so many slots (if it has so many words), which keeps a few slots too many or too few
#: small beside any source's target.
LEAST_SLOTS = 1 << 18
#: Bits of a van der Corput point; the schedule can have as many slots as these can count.
POINT_BITS = 44


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Adds `nth` (place of the source by name, null last) and `target` (words) to `source`, `source_size`.

    Sources take the weights in turn and share `share` times all words by weight. No target exceeds `most`
    times its source; what that leaves over goes to the others by weight. There is one row per source, so
    the windows over all of them stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("nth", F.row_number().over(by_name) - 1).withColumn(
        "weight", F.element_at(cycle, (F.col("nth") % len(weights) + 1).cast("int"))
    )
    # At level x a source gets weight * x words, or its limit. It is limited if all needs at the level
    # where it reaches its limit are still within the words to share.
    every = Window.partitionBy()
    levelled = ranked.withColumn("limit", F.col("source_size") * most).withColumn("full_at", F.col("limit") / F.col("weight"))
    up_to = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    heavier = F.sum("weight").over(every) - F.sum("weight").over(up_to)
    levelled = levelled.withColumn("words", F.sum("source_size").over(every) * share).withColumn(
        "limited", F.sum("limit").over(up_to) + F.col("full_at") * heavier <= F.col("words")
    )
    rest = F.col("words") - F.sum(F.when(F.col("limited"), F.col("limit")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("limited"), 0.0).otherwise(F.col("weight"))).over(every)
    return levelled.withColumn(
        "target", F.when(F.col("limited"), F.col("limit")).otherwise(rest * F.col("weight") / open_weight)
    ).select("source", "source_size", "nth", "target")


def _point(slot: Column) -> Column:
    """Van der Corput point of `slot` in base 2, times 2^POINT_BITS: its binary digits reversed."""
    return F.conv(F.reverse(F.lpad(F.bin(slot), POINT_BITS, "0")), 2, 10).cast("bigint")


def slot_sources(spark: SparkSession, targets: DataFrame, n_slots: int) -> DataFrame:
    """`slot`, `nth`, `turn`: the source that each slot takes from, and how many slots it had before."""
    scale = float(1 << POINT_BITS)
    upper = F.sum("target").over(Window.orderBy("nth")) / F.sum("target").over(Window.partitionBy()) * scale
    shares = targets.where("target > 0").withColumn("upto", F.round(upper).cast("bigint")).withColumn(
        "from", F.coalesce(F.lag("upto").over(Window.orderBy("nth")), F.lit(0))
    )
    width = (1 << POINT_BITS) // CELLS
    cells = F.sequence((F.col("from") / width).cast("int"), (F.col("upto") / width).cast("int"))
    shares = shares.select("nth", "from", "upto", F.explode(cells).alias("cell"))
    points = spark.range(n_slots).select(F.col("id").alias("slot"), _point(F.col("id")).alias("point"))
    points = points.withColumn("cell", (F.col("point") / width).cast("int"))
    drawn = points.join(shares, "cell").where("point >= `from` AND point < upto")
    drawn = drawn.select("slot", "nth", (F.col("slot") / ROWS_PER_BIN).cast("int").alias("bin"))
    return running_total(drawn, "nth", "bin", ["slot"], F.lit(1), "turn").select("slot", "nth", "turn")


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the pieces of them that the mix takes, by slot.

    The first table has each row's `row_id`, `doc_id`, `size` (words), `source`, `source_size` and `target`;
    the second has `slot`, `row_id`, `lap` (0 the first time a source is read), `first_word` and `n_words`.
    Documents are shuffled by a hash of their id, so every run gives the same mix. A slot has `block` words,
    or fewer in a small mix (see `LEAST_SLOTS`). Each source's pieces add up to its slots, which come within a
    few of its target, and never to more than `most` times its words. Documents without words (or a null text) are never taken; rows that
    repeat an id are documents of their own; a null source is a source.
    """
    rows = stage(
        spark,
        docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col(doc_id).alias("doc_id"),
            word_count(F.col(text)).alias("size"),
            F.col(source).cast("string").alias("source"),
        ),
        "mix-sizes",
    )
    n_rows = rows.count()
    by_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(spark, source_targets(by_source, weights, share, most), "mix-targets")
    same_source = rows["source"].eqNullSafe(targets["source"])
    sized = rows.join(targets, same_source).drop(targets["source"])
    n_words = int(targets.agg(F.coalesce(F.round(F.sum("target")), F.lit(0.0))).first()[0])
    block = max(1, min(block, n_words // LEAST_SLOTS))
    schedule = stage(spark, slot_sources(spark, targets, -(-n_words // block)), "mix-slots")
    due = F.least(F.count("*") * block, F.floor(F.first("source_size") * most)).alias("due")
    dues = stage(spark, schedule.join(targets, "nth").groupBy("nth").agg(due), "mix-dues")
    shuffled = sized.where("size > 0").withColumn("shuffle", F.xxhash64("doc_id"))
    shuffled = shuffled.withColumn("bin", hash_bin(F.col("shuffle"), n_rows))
    placed = running_total(shuffled, "nth", "bin", ["shuffle", "doc_id", "size", "row_id"], F.col("size"), "start")

    last = F.col("due")
    laps = F.sequence(F.lit(0), F.greatest(F.ceil(last / F.col("source_size")).cast("int") - 1, F.lit(0)))
    laid = placed.join(dues, "nth").withColumn("lap", F.explode(laps)).withColumn("at", F.col("start") + F.col("lap") * F.col("source_size"))
    laid = laid.withColumn("end", F.least(F.col("at") + F.col("size"), last)).where("at < end")
    turns = F.sequence(F.floor(F.col("at") / block), F.floor((F.col("end") - 1) / block))
    cut = laid.withColumn("turn", F.explode(turns))
    begin = F.greatest(F.col("at"), F.col("turn") * block)
    pieces = cut.select(
        "nth",
        "turn",
        "row_id",
        "lap",
        (begin - F.col("at")).alias("first_word"),
        (F.least(F.col("end"), (F.col("turn") + 1) * block) - begin).alias("n_words"),
    )
    mixed = pieces.join(schedule, ["nth", "turn"])
    return (
        sized.select("row_id", "doc_id", "size", "source", "source_size", "target"),
        mixed.select("slot", "row_id", "lap", "first_word", "n_words"),
    )


def mixed_documents(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The rows of `docs` as often as the mix reads them: some not at all, some more than once.

    Documents stay whole, so a source can exceed its target by less than one of them. Rows that repeat an
    id each come as often as the mix reads that id in one lap or more.
    """
    sized, pieces = mix_sources(spark, docs, weights, share, most, doc_id=doc_id, text=text, source=source)
    laps = pieces.select("row_id", "lap").distinct().join(sized.select("row_id", "doc_id"), "row_id")
    laps = laps.select(F.col("doc_id").alias("read_id"), "lap").distinct()
    return restored(carried(docs, id=F.col(doc_id)).join(laps, F.col("id").eqNullSafe(F.col("read_id"))), docs)
