"""Metric decoding and event-time rollups that run on batch DataFrames and on Structured Streaming."""
