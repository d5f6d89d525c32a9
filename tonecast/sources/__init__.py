"""Readers and writers: training lines, feed responses, landed headline text
and the scored-results table."""

from tonecast.sources.feeds import (
    drop_empty_headlines,
    extract_headlines,
    failed_feed_polls,
    landable_titles,
)
from tonecast.sources.landing import read_landed_lines, write_headline_lines
from tonecast.sources.tables import (
    RESULT_SCHEMA,
    read_labeled_lines,
    read_results,
    read_table,
    table_path,
)

__all__ = [
    "RESULT_SCHEMA",
    "drop_empty_headlines",
    "extract_headlines",
    "failed_feed_polls",
    "landable_titles",
    "read_labeled_lines",
    "read_landed_lines",
    "read_results",
    "read_table",
    "table_path",
    "write_headline_lines",
]
