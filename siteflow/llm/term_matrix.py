"""A sparse document-term matrix over globally numbered words.

Each block of documents is first reduced to compressed rows over a word list of its own. A word's number in
the whole corpus is its place in the first block that lists it; so only words that several blocks share have
to be renumbered there. Only distinct words of blocks are shuffled, never their occurrences, and no task or
driver holds the whole dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from siteflow.llm.batches import sliced
from siteflow.sources.workspace import stage


#: Bytes of text in a block. Larger blocks repeat fewer words.
BLOCK_BYTES = 3 << 23
#: Bits of a word's number that hold its place in a block, and of a block's that hold its place in a task.
PLACE_BITS, BLOCK_BITS = 28, 14


def _lists(values: pa.Array, starts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of `values` as one list per matrix row."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)


def _local_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of (row, text) as blocks with word numbers that hold within the block; its first row lists the words."""
    first = TaskContext.get().partitionId() << BLOCK_BITS
    for number, part in enumerate(sliced(batches, 1, BLOCK_BYTES)):
        n_rows, split = len(part), pc.ascii_split_whitespace(part.column(1))
        words, cells = split.flatten(), np.repeat(np.arange(n_rows) << 32, split.value_lengths())
        # White space at either end of a text leaves an empty piece.
        real = pc.greater(pc.binary_length(words), 0)
        encoded, cells = words.filter(real).dictionary_encode(), cells[real.to_numpy(zero_copy_only=False)]
        del split, words, real
        cells |= encoded.indices.to_numpy()
        cells, times = np.unique(cells, return_counts=True)
        starts = np.searchsorted(cells, np.arange(n_rows + 1) << 32)
        listed = np.r_[0, np.full(n_rows, len(encoded.dictionary))]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(n_rows, first + number)),
                part.column(0),
                _lists(pa.array((cells & 0xFFFFFFFF).astype(np.int32)), starts),
                _lists(pa.array(times.astype(np.int32)), starts),
                _lists(encoded.dictionary.cast(pa.binary()), listed),
            ],
            names=["block", "row", "terms", "times", "words"],
        )


def _renumbered(block: pa.Table, shared: pa.Table) -> pa.Table:
    """A block's rows with the numbers that its words have in the whole corpus; `shared` lists those from other blocks."""
    block = block.combine_chunks()
    local = block.column("terms").chunk(0)
    places = local.flatten().to_numpy()
    numbers = np.arange(places.max(initial=-1) + 1, dtype=np.int64) + (block.column("block")[0].as_py() << PLACE_BITS)
    numbers[shared.column("number").to_numpy() & (1 << PLACE_BITS) - 1] = shared.column("term").to_numpy()
    terms = _lists(pa.array(numbers[places]), np.r_[0, np.cumsum(local.value_lengths())])
    return pa.table({"row": block.column("row"), "terms": terms, "times": block.column("times")})


def term_matrix(spark: SparkSession, docs: DataFrame, row: str = "row", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The matrix of whole texts, and its dictionary.

    Words are maximal runs without ASCII white space, compared as they are. The matrix has one row per row of
    `docs`: its column `row` of any type, `terms` (the numbers of its distinct words) and `times` (how often
    each occurs). Null and empty texts have empty rows. The dictionary has `word` (UTF-8 bytes) and `term`.
    """
    rows = docs.select(F.col(row).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")))
    carried = StructField("row", rows.schema["row"].dataType)
    terms, times = StructField("terms", ArrayType(IntegerType())), StructField("times", ArrayType(IntegerType()))
    words = StructField("words", ArrayType(BinaryType()))
    local = StructType([StructField("block", LongType()), carried, terms, times, words])
    blocks = stage(spark, rows.mapInArrow(_local_blocks, local), "term-blocks")
    places = blocks.where(F.size("words") > 0).select("block", F.posexplode("words").alias("place", "word"))
    listed = places.select((F.shiftleft("block", PLACE_BITS) + F.col("place")).alias("number"), "word")
    dictionary = listed.groupBy("word").agg(F.min("number").alias("term"))
    shared = listed.withColumn("term", F.min("number").over(Window.partitionBy("word"))).where("term <> number")
    matrix = (
        blocks.select("block", "row", "terms", "times")
        .groupBy("block")
        .cogroup(shared.select("number", "term").groupBy(F.shiftright("number", PLACE_BITS)))
        .applyInArrow(_renumbered, StructType([blocks.schema["row"], StructField("terms", ArrayType(LongType())), times]))
    )
    return matrix, dictionary
