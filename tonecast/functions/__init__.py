"""Column expressions shared by training, scoring and reporting."""

from tonecast.functions.columns import (
    clean_text,
    decode_prediction,
    format_percent,
    to_event_time,
)

__all__ = ["clean_text", "decode_prediction", "format_percent", "to_event_time"]
