"""Structured Streaming jobs: landing feed titles, scoring landed lines and
keeping running reports, each with its own checkpoint so a restart resumes
where it stopped."""

from tonecast.streaming.aggregates import (
    read_stream_kpis,
    read_stream_net_sentiment,
    start_stream_kpis,
    start_stream_net_sentiment,
)
from tonecast.streaming.jobs import (
    parquet_table_stream,
    read_headline_stream,
    score_stream,
    stamp_arrival,
    start_feed_landing,
    write_scored_stream,
)

__all__ = [
    "parquet_table_stream",
    "read_headline_stream",
    "read_stream_kpis",
    "read_stream_net_sentiment",
    "score_stream",
    "stamp_arrival",
    "start_feed_landing",
    "start_stream_kpis",
    "start_stream_net_sentiment",
    "write_scored_stream",
]
