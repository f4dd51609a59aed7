"""Readers and writers for the landing zone, the lake layers and the serving sinks."""
from stockcast.sources.layers import read_landing, read_layer, sample_layer, write_layer

__all__ = [
    "read_landing",
    "read_layer",
    "sample_layer",
    "write_layer",
]
