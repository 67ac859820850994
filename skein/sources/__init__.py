"""Readers for stored posts, side objects, topic records, landing files and rules."""

from skein.sources.tables import read_table, table_path
from skein.sources.topic import read_topic, read_topic_files

__all__ = ["read_table", "read_topic", "read_topic_files", "table_path"]
