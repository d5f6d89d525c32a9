"""Where jobs keep the folders they write: landed text, result tables,
stream checkpoints and fitted models.

All of them live under the shared folder the session names in
``spark.checkpoint.dir``, so that every executor and a restarted driver see
the same files. A session that names none uses its warehouse folder, which
executors share as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints, else one in its warehouse."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tonecast/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a folder of its own and read it back.

    Later steps then use the same rows however often they read them, and a
    lost executor costs a reread instead of a recomputation.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def at_once(*actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions side by side; their results in order.

    Small jobs leave most of a cluster idle while each waits for the last one.
    """
    as_here = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        return [job.result() for job in [pool.submit(as_here(action)) for action in actions]]
