"""Readers and writers for the stored tables, and the exchange connector."""

from marketbars.sources.store import TableStore, read_table

__all__ = ["TableStore", "read_table"]
