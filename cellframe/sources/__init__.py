"""Readers and writers at the edges of a job."""

from cellframe.sources.tables import read_table

__all__ = ["read_table"]
