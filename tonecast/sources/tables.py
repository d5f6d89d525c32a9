"""Scans of stored tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The three columns every report reads from the result table.
RESULT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_labeled_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The labelled training file as plain lines.

    ``fmt="text"`` reads a raw ``label,text`` file with one row per line in
    ``value``; ``"parquet"`` reads a table of landed lines with ``line_id``
    and ``value``. Nothing is parsed, trimmed or de-duplicated. A missing
    path raises Spark's own error.
    """
    if fmt == "text":
        return spark.read.text(path)
    return spark.read.parquet(path)


def _missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None)
    name = cond() if callable(cond) else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_results(spark: SparkSession, target: str) -> DataFrame:
    """All scored rows written so far: ``timestamp, value, sentiment``.

    A target that does not exist yet, or that a stream has not committed rows
    to, gives an empty typed result; any other read error is raised.
    """
    try:
        df = spark.read.schema(RESULT_SCHEMA).parquet(target)
    except AnalysisException as err:
        if _missing_path(err):
            return spark.createDataFrame([], RESULT_SCHEMA)
        raise
    return df.select(*(df[f.name].cast(f.dataType).alias(f.name) for f in RESULT_SCHEMA.fields))
