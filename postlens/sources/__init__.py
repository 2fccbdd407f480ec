"""Reading and writing: landed tables, topic folders, stored tables, messages, JDBC."""

from postlens.sources.landed import read_landed, read_stream_records
from postlens.sources.stored import load_table, merge_new_keys, store_table
from postlens.sources.topics import land_topic, read_topic

__all__ = [
    "land_topic",
    "load_table",
    "merge_new_keys",
    "read_landed",
    "read_stream_records",
    "read_topic",
    "store_table",
]
