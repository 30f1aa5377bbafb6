"""Readers and writers at the edges: tables, JSON-lines folders and Kafka topics."""

from tallystream.sources.tables import (
    read_order_lines,
    read_order_messages,
    read_total_messages,
    table_path,
)

__all__ = ["read_order_lines", "read_order_messages", "read_total_messages", "table_path"]
