"""Tests for the output files and restart behaviour of formatting, quarantine and repair jobs."""

from __future__ import annotations

from datetime import datetime

import pytest

from stationlake.jobs import cataloguing
from stationlake.operators.month_files import parse_valid_rows
from tests.made_up_network import aliases
from tests.support import (
    NOW,
    read_text_files,
    make_logger_file_rows,
    collect_sorted_rows,
    stop,
    table,
    make_weather_day_lines,
)

FIRST = datetime(2024, 1, 1)
SECOND = datetime(2024, 1, 2)
HEADER = "acronym,timestamp,year,day,min,tp_sfc,humid_sfc,press,rain,ws10_avg,ws10_std,wd10_avg,wd10_std"
MONTH_PATH = "formatted/AB/Meteorologicos/2024/AB_2024_01_MD_formatado.csv"
BLOCK_PATH = "quarantine/AB/Meteorologicos/AB_MD_2024-01-02_problemas.csv"
COMPLETE_AND_PARTIAL_DAY_ROWS = make_logger_file_rows(
    1, "ab", make_weather_day_lines(FIRST) + make_weather_day_lines(SECOND, lost=[5])
)


def read_csv_files(folder) -> dict[str, list[str]]:
    return {
        f"{area}/{path}": text.splitlines()
        for area in ("formatted", "quarantine", "treated")
        for path, text in read_text_files(folder / area).items()
    }


def entry(qid, station="AB", path=BLOCK_PATH):
    return (
        qid,
        station,
        "MD",
        "Meteorologicos",
        None,
        "quarantined",
        "too_few",
        NOW,
        path,
    )


def test_catalog_is_written_only_when_logger_files_exist(spark, tmp_path):
    source_dir = tmp_path / "tree"
    archive_dir = str(tmp_path / "archive")
    (source_dir / "coleta/ab/historico/2019").mkdir(parents=True)
    (source_dir / "coleta/ab/photo.jpg").write_text("x")
    assert (
        cataloguing.build_catalog(spark, str(source_dir), archive_dir, 2024).count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        cataloguing.load_catalog(spark, archive_dir)
    path = "coleta/ab/historico/2019/AB_amb.Dat"
    (source_dir / path).write_text("x")
    cataloguing.build_catalog(spark, str(source_dir), archive_dir, 2024)
    assert collect_sorted_rows(cataloguing.load_catalog(spark, archive_dir)) == [
        (path, 1, "ab", True, "MD", 2019)
    ]
