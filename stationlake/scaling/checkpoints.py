"""Reliable checkpoints that materialize intermediate DataFrames and survive executor loss."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Observation

from stationlake.functions.sql import named_columns
from stationlake.session import get_shared_folder


def freeze(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def freeze_and_measure(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    checkpointed = freeze(rows.observe(observation, *named_columns(**aggregates)))
    return checkpointed, observation.get
