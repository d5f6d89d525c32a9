"""Native Column expressions: they stay inside whole-stage code generation
and behave the same on tables and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Class names of the classifier, in class-index order.
DEFAULT_LABELS = ("negative", "positive")
UNKNOWN_LABEL = "unknown"

# Java's \w and \s are ASCII-only: everything but ASCII letters, digits,
# underscore and the six ASCII whitespace characters is deleted.
_NOT_WORD_OR_SPACE = r"[^\w\s]"


# A time zone at the end of a written time.
_OFFSET = r"\d(Z|[+-]\d\d(:?\d\d)?)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Delete punctuation and non-ASCII characters, then lower-case.

    Characters are deleted, not replaced: ``5.2%`` becomes ``52``. Training
    and scoring share this one rule. Null stays null.
    """
    return F.lower(F.regexp_replace(_col(c), _NOT_WORD_OR_SPACE, ""))


def format_percent(part: str | Column, total: str | Column) -> Column:
    """``(part / total) * 100`` with one decimal and ``%``; ``0.0%`` for a zero total.

    ``format_number`` rounds the exact binary value half to even, as
    Python's ``'%.1f'`` does. Shares never exceed 100, so no grouping comma
    appears.
    """
    q = F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)
    return F.concat(F.format_number(F.coalesce(q, F.lit(0.0)), 1), F.lit("%"))


def decode_prediction(c: str | Column, labels: Sequence[str] = DEFAULT_LABELS) -> Column:
    """Class index to class name; null, NaN and any other value give ``unknown``."""
    pred = _col(c)
    out = None
    for i, name in enumerate(labels):
        cond = pred == F.lit(float(i))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    if out is None:
        return F.lit(UNKNOWN_LABEL)
    return out.otherwise(F.lit(UNKNOWN_LABEL))


def _utc_instant(wall: Column) -> Column:
    """The instant of a zone-less timestamp read in UTC, whatever the session's zone."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, wall))


def to_event_time(df: DataFrame, time_col: str, out: str = "event_time") -> DataFrame:
    """Add ``out``, the instant of ``time_col`` as a timestamp read in UTC.

    Timestamps pass through; timestamps without a zone and strings without
    an offset are read as UTC wall time; integers are epoch microseconds.
    No row is dropped, shifted or rounded.
    """
    dtype = df.schema[time_col].dataType
    c = F.col(time_col)
    if isinstance(dtype, T.TimestampType):
        expr = c
    elif isinstance(dtype, T.TimestampNTZType):
        expr = _utc_instant(c)
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        expr = F.timestamp_micros(c.cast("long"))
    else:
        text = c.cast("string")
        expr = F.when(text.rlike(_OFFSET), text.cast("timestamp")).otherwise(_utc_instant(F.to_timestamp_ntz(text)))
    return df.withColumn(out, expr)
