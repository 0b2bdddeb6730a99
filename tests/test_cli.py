"""End-to-end CLI tests, from raw logger files to a base table and a status board."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from stationlake.cli import main
from tests.made_up_network import aliases


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "station_status_board           Which stations are live"
        in capsys.readouterr().out
    )
