"""Incremental cleaning of deliveries as they land (Structured Streaming)."""

from vaglio.streaming.deliveries import clean_deliveries, delivery_stream

__all__ = ["clean_deliveries", "delivery_stream"]
