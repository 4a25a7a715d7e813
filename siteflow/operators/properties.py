"""Which properties events carry in `props`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteflow.functions.events import share_percent
from siteflow.functions.json import kind_of, with_object
from siteflow.sources.log import with_event_time
from siteflow.sources.workspace import stage


def props_catalog(log: DataFrame) -> DataFrame:
    """Per event type, property path and value type: events, their share of the type's rows, first and last time.

    A path lists the keys from the outermost inward, each after a '/', with '~' in a key written '~0' and '/'
    written '~1'. Nested objects are entered, arrays are not. `props` that hold no JSON object have no
    properties. Equal texts are counted first and parsed once; then each pass opens one more level of objects.
    """
    spark = log.sparkSession
    counted = with_event_time(log).groupBy("event_type", "props").agg(
        F.count(F.lit(1)).alias("n"), F.min("_ts").alias("first"), F.max("_ts").alias("last")
    )
    counted = stage(spark, counted, "distinct-props")
    totals = counted.groupBy(F.col("event_type").alias("of_type")).agg(F.sum("n").alias("rows"))
    kept = ["event_type", "n", "first", "last"]
    opened = with_object(counted, "props", "value").where("value IS NOT NULL").withColumn("path", F.lit(""))
    levels = []
    while True:
        entries = opened.select(*kept, "path", F.explode(F.try_variant_get("value", "$", "map<string,variant>")).alias("key", "value"))
        key = F.replace(F.replace("key", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        entries = entries.select(*kept, F.concat("path", F.lit("/"), key).alias("path"), "value", kind_of(F.col("value")).alias("kind"))
        level = stage(spark, entries, "properties")
        levels.append(level.select(*kept, "path", "kind"))
        opened = level.where("kind = 'object'")
        if opened.isEmpty():
            break
    plain = F.when(F.col("kind").isin("string", "boolean", "object", "array"), F.col("kind"))
    value_type = plain.when(F.col("kind").isin("null", "absent"), "null").otherwise("number")
    found = reduce(DataFrame.union, levels).groupBy("event_type", "path", value_type.alias("value_type")).agg(
        F.sum("n").alias("events"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")
    )
    return found.join(totals, F.col("event_type").eqNullSafe(F.col("of_type"))).select(
        "event_type", "path", "value_type", "events", share_percent("events", "rows").alias("pct"), "first_seen", "last_seen"
    )
