"""Tests for streaming queries with out-of-order input, restarts and micro-batch replay."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from stationlake.jobs.importing import tables_with_archive
from stationlake.plans import streams
from stationlake.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    collect_sorted_rows,
    table,
)


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    (commits_dir,) = output_dir.glob("streams/*/progress/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def test_batch_rewrites_only_affected_date_partitions(spark, tmp_path):
    (tmp_path / "solar_base.parquet").mkdir()
    for batch_id, days in enumerate([(1, 2, 3), (2,)]):
        rows = [
            {"acronym": "AB", "ts": datetime(2024, 1, day), "glo_avg": batch_id}
            for day in days
        ]
        pq.write_table(
            make_arrow_table("solar_base", rows),
            tmp_path / f"solar_base.parquet/{batch_id}",
        )
        hourly_df = streams.stream_hourly_irradiance(
            spark, str(tmp_path), str(tmp_path)
        )
    assert collect_sorted_rows(hourly_df.selectExpr("day(hour_start)", "glo_mean")) == [
        (1, 0),
        (2, 0.5),
        (3, 0),
    ]
    rewritten_partitions = [
        path.name for path in tmp_path.glob("streams/*/*/v00000002/part=*")
    ]
    assert rewritten_partitions == ["part=2024-01-02"] * 2
