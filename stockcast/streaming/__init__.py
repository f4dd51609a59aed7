"""Incremental landing-to-bronze and bronze-to-silver with Structured Streaming."""

from stockcast.streaming.ingest import stream_bronze, stream_silver

__all__ = ["stream_bronze", "stream_silver"]
