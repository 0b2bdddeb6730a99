"""Parallelism utilities for repartitioning inputs and running independent steps concurrently."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

# Spark's minimum file split size is a few megabytes, regardless of the compression ratio.
SMALL_BYTES_PER_CORE = 2 * 1024 * 1024

# This many readings use about 100 MB in a sort or aggregation task.
ROWS_PER_TASK = 200_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on the underlying file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` across all cores if its input, ``source``, is too small to use them all.

    Call this before expensive parsing. Large inputs have enough splits and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(source) >= cores * SMALL_BYTES_PER_CORE:
        return df
    return df.repartition(cores, *map(expr, keys))


def repartition_by_row_count(
    df: DataFrame, n_rows: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys``, using the approximate count ``n_rows`` to bound the rows per task.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions,
    so task memory would grow with the table. Falls back to Spark's sizing if ``n_rows`` is None.
    """
    if n_rows is None:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(1, math.ceil(n_rows / (ROWS_PER_TASK * cores)))
    return df.repartition(tasks_per_core * cores, *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    Exceptions are raised only after all steps have finished, so no writes are left in progress.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
