"""Checkpointing and reporting for resumable job runs."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession

from stationlake.functions.paths import run_stamp
from stationlake.functions.sql import named_columns
from stationlake.sinks.versions import VersionedTable

logger = logging.getLogger("stationlake")


class Run:
    """A single job run, identified by job name, run time and options.

    Completed stages and reports are stored under ``<folder>/runs``. Restarting the job with the
    same run time and options resumes the run and skips them; a new run time starts a new run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job_name: str,
        run_time: datetime,
        **options: object,
    ) -> None:
        digest = hashlib.sha256(
            json.dumps(options, sort_keys=True).encode()
        ).hexdigest()[:8]
        self.spark = spark
        self.time = run_time
        self.name = f"{job_name}_{run_stamp(run_time)}_{digest}"
        self.area = f"runs/{self.name}"
        self._folder = f"{folder}/{self.area}"

    def _stage(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self._folder}/{name}")

    def _read(self, name: str, file_format: str) -> DataFrame:
        stage = self._stage(name)
        path = stage.current()
        if path is None:
            raise KeyError(f"Run {self.name} has no {name}")
        return self.spark.read.load(path, file_format, schema=stage.facts()["schema"])

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Execute ``action`` unless this run has already completed the step."""
        stage = self._stage(name)
        if stage.current() is None:
            stage.publish(lambda _: action())

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint a table as Parquet and read it back; a resumed run reuses the checkpoint."""
        stage = self._stage(name)
        if stage.current() is None:
            df = build()
            stage.publish(df.write.parquet, schema=df.schema.toNullable().toDDL())
        return self.read_table(name)

    def read_table(self, name: str) -> DataFrame:
        return self._read(name, "parquet")

    def report(self, name: str, df: DataFrame, level: int = logging.WARNING) -> None:
        """Write a report as JSON Lines and, if it is not empty, log its row count and path."""
        stage = self._stage(f"reports/{name}")
        if stage.current() is None:
            observation = Observation()
            write = df.observe(observation, *named_columns(n="count(*)")).write.json
            path = stage.publish(write, schema=df.schema.toNullable().toDDL())
            if n_rows := observation.get["n"]:
                logger.log(
                    level, "%s: %d rows in %s", name.replace("_", " "), n_rows, path
                )

    def read_report(self, name: str) -> DataFrame:
        return self._read(f"reports/{name}", "json")


@dataclass(frozen=True)
class JobResult:
    """A job's main output (``rows``) and the ``run`` that provides access to its reports."""

    rows: DataFrame
    run: Run
