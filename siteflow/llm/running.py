"""Running totals over groups of any size, without putting a group into one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window of a running total sorts, on average.
ROWS_PER_BIN = 5_000


def hash_bin(hashed: Column, n_rows: int) -> Column:
    """A bin of a 64-bit hash that grows with it; about `ROWS_PER_BIN` of `n_rows` rows share one."""
    bits = max(1, math.ceil(math.log2(max(n_rows, 1) / ROWS_PER_BIN + 1)))
    return F.shiftright(hashed, 64 - bits).cast("int")


def running_total(
    rows: DataFrame, group: str, bin_by: str, order: list[str], weight: Column, name: str
) -> DataFrame:
    """Adds `name`: the sum of `weight` over the earlier rows of the same `group` (0 for its first row).

    Rows are ordered by (`bin_by`, *`order`), which must not tie between rows that differ. Each bin is
    summed by itself; the short table of bin totals gives what came before it. So a group that holds
    most rows is spread over as many tasks as it has bins. `group` and `bin_by` must not be null.
    """
    weighted = rows.withColumn("_weight", weight.cast("bigint"))
    bins = weighted.groupBy(group, bin_by).agg(F.sum("_weight").alias("_bin_total"))
    across = Window.partitionBy(group).orderBy(bin_by).rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select(group, bin_by, F.coalesce(F.sum("_bin_total").over(across), F.lit(0)).alias("_start"))
    within = (
        Window.partitionBy(group, bin_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = weighted.withColumn("_inside", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
    return (
        inside.join(starts, [group, bin_by])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_start", "_inside", "_weight")
    )
