"""siteflow: clickstream analytics on Spark.

Website events are validated at intake, published to a topic, logged as JSON Lines split by route,
and turned into daily page engagement, session metrics and click-through rates, plus session and
user tables, measured time on page, and dashboard reports. Every operator is a plain function from
DataFrames to DataFrames, so it composes with ``df.transform`` and runs unchanged on a cluster.
"""

__all__ = ["schema", "functions", "sources", "operators", "plans", "streaming"]
