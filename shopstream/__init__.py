"""shopstream: Spark jobs for a shop app's logs and database change feed.

The package turns raw feeds (collector posts, app-log topics, the shop
database's change log) into the tables and reports a shop dashboard needs:
daily active devices, revenue by day and hour, coupon-abuse alerts, and a
keyword search over enriched sales.  Everything is expressed as DataFrame
operations so Catalyst plans it and the same operators serve batch and
Structured Streaming jobs.

Layout:
    functions/  column expressions (dates from epoch millis, tokens, masks)
    sources/    explicit schemas and readers for the feeds, batch and stream
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs taking (spark, data_dir) and returning a DataFrame
    streaming/  keyed stores and streaming loads with checkpoints
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
