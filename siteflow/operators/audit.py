"""Checking a stored table against freshly computed rows, key by key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Doubles that differ by no more than this share of the larger one are equal.
TOLERANCE = 1e-9


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def _same(stored: Column, fresh: Column, is_double: bool) -> Column:
    if is_double:
        same = F.abs(stored - fresh) <= TOLERANCE * F.greatest(F.abs(stored), F.abs(fresh))
    else:
        same = stored == fresh
    return F.coalesce(same, F.lit(False))


def compare_tables(stored: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """The `keys` of all stored rows and of fresh rows that are not stored, with a `status`.

    A stored row is 'matching' when every other column that both sides have equals that of its key's fresh row,
    'stale' when one differs or is null, and 'orphaned' when its key has no fresh row. 'missing' are fresh rows
    whose key is not stored. Null keys are equal. Stored rows may repeat a key and count each; fresh keys are unique.
    """
    measures = [c for c in fresh.columns if c in stored.columns and c not in keys]
    s, f = stored.alias("s"), fresh.withColumn("_known", F.lit(True)).alias("f")
    same_key = _all([F.col(f"s.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys])
    equal = _all(
        [_same(F.col(f"s.{c}"), F.col(f"f.{c}"), isinstance(fresh.schema[c].dataType, DoubleType)) for c in measures]
    )
    status = F.when(F.col("f._known").isNull(), "orphaned").when(equal, "matching").otherwise("stale")
    kept = s.join(f, same_key, "left").select(*[F.col(f"s.{k}") for k in keys], status.alias("status"))
    missing = f.join(s, same_key, "left_anti").select(*keys, F.lit("missing").alias("status"))
    return kept.unionByName(missing)


def count_by_status(compared: DataFrame, group: list[str]) -> DataFrame:
    """How many rows of `compare_tables` have each status, per `group`."""
    names = ["matching", "stale", "orphaned", "missing"]
    return compared.groupBy(*group).agg(*[F.count_if(F.col("status") == name).alias(name) for name in names])
