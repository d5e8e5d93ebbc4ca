"""Readers for the raw inputs and the lookup tables, always with fixed schemas."""

from searchlens.sources.tables import (
    read_legacy_lines,
    read_ranker_releases,
    read_shopper_profiles,
    read_topic_records,
    table_path,
)
from searchlens.sources.topic import read_topic_stream

__all__ = [
    "read_legacy_lines",
    "read_ranker_releases",
    "read_shopper_profiles",
    "read_topic_records",
    "read_topic_stream",
    "table_path",
]
