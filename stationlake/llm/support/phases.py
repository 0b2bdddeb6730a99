"""Materialize intermediate results to shared storage between the phases of an operator."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Observation

from stationlake.functions.sql import named_columns
from stationlake.scaling.checkpoints import freeze
from stationlake.scaling.parallelism import estimate_size_bytes
from stationlake.session import new_scratch_path, session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark estimates a join's size as the product of its input sizes, and checkpoints inherit that
# estimate, so it could grow to billions of digits over many phases. Writing and reloading the
# data resets the estimate to the actual size.
_MAX_ESTIMATE_BITS = 256


def _write_and_reload(rows: DataFrame) -> DataFrame:
    path = new_scratch_path(rows.sparkSession, "phase")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame to shared storage and return it with ``n_rows`` and the aggregates.

    Upstream shuffle files are cleaned up immediately, so an operator only needs enough executor
    disk space for its largest phase rather than for all phases combined.
    """
    materialize_fn = (
        _write_and_reload
        if estimate_size_bytes(rows).bit_length() > _MAX_ESTIMATE_BITS
        else freeze
    )
    observation = Observation()
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        materialized_df = materialize_fn(
            rows.observe(observation, *named_columns(n_rows="count(*)", **aggregates))
        )
    return materialized_df, observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with ``materialize_with_metrics`` and discard the metrics."""
    return materialize_with_metrics(rows)[0]
