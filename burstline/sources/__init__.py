"""Readers for the stored feeds, raw messages, registry and labels, batch or streaming."""

from burstline.sources.feeds import (
    read_feed,
    read_feeds,
    read_sensor,
    read_table,
    stream_feed,
    stream_feeds,
    stream_table,
    table_path,
)

__all__ = ["read_feed", "read_feeds", "read_sensor", "read_table", "stream_feed", "stream_feeds", "stream_table",
           "table_path"]
