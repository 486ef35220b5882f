"""Readers of feed tables, exports and lookups, batch and streaming."""

from tradeflow.sources.feeds import read_feed, read_feeds, read_table, stream_feed, table_path

__all__ = ["read_feed", "read_feeds", "read_table", "stream_feed", "table_path"]
