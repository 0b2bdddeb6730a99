from __future__ import annotations

import os

import pytest

from stationlake.operators import quality
from stationlake.plans.common import defaults
from stationlake.scaling import iteration, joins, ordering, parallelism
from stationlake.session import build_session
from stationlake.sinks import snapshots
from stationlake.sources import text_files
from tests.made_up_network import write_network_tables
from tests.support import NOW


@pytest.fixture(scope="session", autouse=True)
def defaults_of_the_test_tables():
    """Pin ``now`` to the end of the test data and set request filters to match the queries' SQL."""
    defaults.now = NOW
    defaults.catalog_requests = {
        "one_station": {"stations": ["axolu"]},
        "historical_solar": {"historical": True, "file_type": "SD"},
        "weather_2020": {"file_type": "MD", "year": 2020},
    }
    defaults.ledger_requests = {
        "one_station": {"stations": ["axolu"]},
        "weather": {"file_type": "MD"},
        "treated_solar": {"file_type": "SD", "treated": True},
    }


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone where DST skips midnight, to expose time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def dirty_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("dirty")
    write_network_tables(folder, seed=1)
    return str(folder)


def _shrink_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower all size thresholds so that small datasets exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "SALTS", 3)
    monkeypatch.setattr(joins, "LARGE_SCAN_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 5)
    monkeypatch.setattr(joins, "MAX_PUSHED_RANGES", 3)
    monkeypatch.setattr(ordering, "CHUNK_ROWS", 50)
    monkeypatch.setattr(parallelism, "SMALL_BYTES_PER_CORE", 0)
    monkeypatch.setattr(iteration, "MAX_VALUES_IN_ROW", 40)
    monkeypatch.setattr(quality, "CROWDED_DAY_ROWS", 100)
    monkeypatch.setattr(snapshots, "ROWS_PER_PART", 100)
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", 200)


@pytest.fixture
def tight_limits(monkeypatch):
    _shrink_limits(monkeypatch)


@pytest.fixture(scope="class", params=["sample", "dirty", "dirty_at_tight_limits"])
def tables(request, sample_tables, dirty_tables):
    """Yield the input tables folder for each test scenario."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        if request.param == "dirty_at_tight_limits":
            _shrink_limits(monkeypatch)
        yield sample_tables if request.param == "sample" else dirty_tables
