"""Explicit schemas and readers for the shop feeds, as tables or streams."""

from shopstream.sources.tables import SCHEMAS, read_table, stream_table, table_path
from shopstream.sources.topics import kafka_feed, publish

__all__ = ["SCHEMAS", "kafka_feed", "publish", "read_table", "stream_table", "table_path"]
