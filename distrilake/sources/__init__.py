"""Readers, writers and declared schemas of the feeds."""

from distrilake.sources.feeds import FEED_SCHEMAS, read_feed, read_feeds
from distrilake.sources.files import (
    read_csv_inferred,
    read_csv_strings,
    read_json,
    read_parquet,
    write_csv,
    write_csv_single,
    write_parquet,
    write_partitioned,
)
from distrilake.sources.lake import Lake

__all__ = [
    "FEED_SCHEMAS",
    "Lake",
    "read_csv_inferred",
    "read_csv_strings",
    "read_feed",
    "read_feeds",
    "read_json",
    "read_parquet",
    "write_csv",
    "write_csv_single",
    "write_parquet",
    "write_partitioned",
]
