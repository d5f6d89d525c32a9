"""Headlines out of polled news-feed responses.

Each body is parsed once into a VARIANT. Bodies that are not valid JSON,
including ones cut off mid-way, parse to null; an ``articles`` field that is
absent, null or not a list yields no rows; an element that is not an object
yields a null title. All of it is row-local, so a bad poll never stops the
others and the work splits with the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Objects that repeat a key are valid JSON, but Spark takes them only with this
# setting; the functions below switch it on in the session they are used in.
_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_MARK = uuid.uuid4().hex


def _parsed(df: DataFrame, json_col: str) -> Column:
    """The body as a VARIANT; null when it is not exactly one valid JSON value.

    The parser ignores what follows the first value, so the body is parsed as
    the first of two elements of a list. The second is a mark that no body can
    know; only if it is in its place did the parser read the body to its end.
    """
    df.sparkSession.conf.set(_REPEATED_KEYS, "true")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(json_col), F.lit(f',"{_MARK}"]')))
    whole = lambda parts: (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, 1), "$", "string") == _MARK)
    # As the only element of an array, the list is parsed once for both uses.
    both = F.array(F.try_variant_get(listed, "$", "array<variant>"))
    return F.get(F.transform(both, lambda parts: F.when(whole(parts), F.get(parts, 0))), 0)


def _ok_status(status: Column) -> Column:
    return status.between(200, 299)


def extract_headlines(df: DataFrame, json_col: str = "body", keep: tuple[str, ...] = ("poll_id",)) -> DataFrame:
    """One row per article: ``keep`` columns, ``pos`` (zero-based) and ``value``, its title.

    JSON escapes are decoded; empty, blank and line-broken titles stay as
    they are; a missing or null title gives null.
    """
    return _articles(df, json_col, keep).select(
        *keep, F.col("pos").cast("int").alias("pos"), F.try_variant_get("article", "$.title", "string").alias("value")
    )


def _articles(df: DataFrame, json_col: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, ``pos`` and ``article`` (VARIANT): one row per element of ``articles``."""
    articles = F.try_variant_get(_parsed(df, json_col), "$.articles", "array<variant>")
    return df.select(*keep, F.posexplode(articles).alias("pos", "article"))


def drop_empty_headlines(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop null and empty titles; blank ones and ``[Removed]`` stay."""
    return df.where(F.col(col) != F.lit(""))


def landable_titles(
    polls: DataFrame, json_col: str = "body", status_col: str = "http_status", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Titles to land: articles of 2xx polls whose title is a non-empty string,
    as ``value`` after the columns ``keep``."""
    articles = _articles(polls.where(_ok_status(F.col(status_col))), json_col, keep)
    title = F.try_variant_get("article", "$.title", "variant")
    texts = articles.where(F.schema_of_variant(title) == "STRING")
    return drop_empty_headlines(texts.select(*keep, F.try_variant_get("article", "$.title", "string").alias("value")))


def failed_feed_polls(
    polls: DataFrame,
    json_col: str = "body",
    status_col: str = "http_status",
    keep: tuple[str, ...] = ("poll_id", "fetched_at"),
) -> DataFrame:
    """Polls that yield nothing because they failed, with ``reason``.

    ``no_response`` without a status, ``http_error`` outside 2xx, ``bad_body``
    for a null or invalid body. Polls with valid JSON give no row, even with
    no articles.
    """
    status = F.col(status_col)
    reason = (
        F.when(status.isNull(), F.lit("no_response"))
        .when(~_ok_status(status), F.lit("http_error"))
        .when(_parsed(polls, json_col).isNull(), F.lit("bad_body"))
    )
    return polls.select(*keep, reason.alias("reason")).where(F.col("reason").isNotNull())
