"""Landing headline text as UTF-8 files that a line stream picks up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"


def landing_text(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and ``value``: the non-null texts of ``col`` as the text writer
    should receive them. Works on tables and streams.

    Every line break becomes LF, so that none can join the writer's own, and
    one at the very end goes, as the writer ends every record with a break.
    """
    lines = F.regexp_replace(F.regexp_replace(F.col(col), r"\r\n?", "\n"), r"\n\z", "")
    return df.where(F.col(col).isNotNull()).select(*keep, lines.alias("value"))


def write_headline_lines(df: DataFrame, path: str, col: str = "value") -> None:
    """Append ``col`` as UTF-8 text files to ``path``.

    Spark's commit protocol moves files into place only when the job
    commits, so a reader never sees a half-written file. Many titles share
    a file; a title with line breaks reads back as one line per segment.
    Nothing already there is deleted.

    Readers take a byte-order mark at the start of a file as a note on its
    encoding and drop it, so a file whose first title starts with one gets a
    second.
    """
    lines = landing_text(df, col)
    # Rows are numbered from 0 within each partition, and each partition is one file.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    marked = F.when(first & F.col("value").startswith(_BYTE_ORDER_MARK), F.concat(F.lit(_BYTE_ORDER_MARK), "value"))
    lines.select(F.coalesce(marked, "value").alias("value")).write.mode("append").option("maxRecordsPerFile", 0).text(path)


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed text as lines, split at LF, CR LF or CR."""
    return spark.read.text(path)
