"""Carrying whole input rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def carried(docs: DataFrame, **keys: Column) -> DataFrame:
    """Each row of `docs` as one struct column `row`, beside the computed `keys`.

    Inside an operator only `row` and the keys exist, so no input column can clash with them.
    """
    return docs.select(F.struct("*").alias("row"), *[value.alias(name) for name, value in keys.items()])


def restored(carrying: DataFrame, docs: DataFrame, **results: Column) -> DataFrame:
    """The columns of `docs` out of `row`, with `results` in place of columns of the same name or after them."""
    left = dict(results)
    columns = []
    for name in docs.columns:
        match = next((r for r in left if r.lower() == name.lower()), None)
        columns.append(left.pop(match).alias(name) if match else F.col("row").getField(name).alias(name))
    return carrying.select(*columns, *[value.alias(name) for name, value in left.items()])
