"""Readers for the raw feeds, each with an explicit schema."""

from tessera.sources.feeds import FEED_SCHEMAS, read_feed, read_feed_stream

__all__ = ["FEED_SCHEMAS", "read_feed", "read_feed_stream"]
