"""Versioned, copy-on-write tables.

Each write goes to a new numbered subfolder and becomes visible only once its commit marker exists,
so a job that fails midway leaves the previous version readable. Concurrent writers are not
supported, and old versions must be cleaned up externally.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.sql import add_columns
from stationlake.functions.times import month_of
from stationlake.scaling.checkpoints import freeze_and_measure
from stationlake.session import HUGE_METHOD_LIMIT_SETTING, session_setting
from stationlake.sources.tables import empty_table
from stationlake.storage import Location

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = r"v\d{8}"

# Update a hint file every N versions so the latest can be found without listing all of them.
VERSION_HINT_INTERVAL = 8
_VERSION_HINT_NAME = "_RECENT"

# Number of station hash shards per month. Spark further splits any that grow too large.
_STATION_SHARDS = 8


class VersionedTable:
    """A table stored as a sequence of immutable versions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = Location(spark, folder)

    def _version(self, number: int) -> Location:
        return self.folder / f"v{number:08d}"

    def _recent_numbers(self) -> list[int]:
        """Return version numbers from the hint onward, or list all if there is no valid hint."""
        hint_file = self.folder / _VERSION_HINT_NAME
        hint = hint_file.read_text() if hint_file.exists() else ""
        if (
            re.fullmatch(_VERSION_PATTERN, hint)
            and (self.folder / f"{hint}/{_COMMIT_MARKER}").exists()
        ):
            return list(
                takewhile(lambda n: self._version(n).exists(), count(int(hint[1:])))
            )
        return [
            int(name[1:])
            for name in self.folder.names()
            if re.fullmatch(_VERSION_PATTERN, name)
        ]

    def current(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        versions = map(self._version, reversed(self._recent_numbers()))
        return next(
            (
                version.path
                for version in versions
                if (version / _COMMIT_MARKER).exists()
            ),
            None,
        )

    def facts(self) -> dict:
        """Return the commit metadata of the current version."""
        path = self.current()
        if path is None:
            return {}
        return json.loads(
            Location(self.folder.spark, f"{path}/{_COMMIT_MARKER}").read_text()
        )

    def read(self, schema: str) -> DataFrame:
        """Read the current version as Parquet, or return an empty DataFrame if there is none."""
        spark, path = self.folder.spark, self.current()
        return (
            spark.read.schema(schema).parquet(path)
            if path
            else empty_table(spark, schema)
        )

    def next_path(self) -> str:
        return self._version(max(self._recent_numbers(), default=0) + 1).path

    def commit(self, path: str, **metadata: object) -> None:
        Location(self.folder.spark, f"{path}/{_COMMIT_MARKER}").create_text(
            json.dumps(metadata)
        )
        version_name = path.rpartition("/")[2]
        if int(version_name[1:]) % VERSION_HINT_INTERVAL == 0:
            (self.folder / _VERSION_HINT_NAME).write_text(version_name)

    def publish(self, write_fn: Callable[[str], object], **metadata: object) -> str:
        """Write a new version with ``write_fn``, commit it and return its path."""
        path = self.next_path()
        write_fn(path)
        self.commit(path, **metadata)
        return path


class PartitionedTable:
    """A versioned table where each version stores only the changed partitions.

    ``partition_expr`` must be a low-cardinality SQL expression, such as a date.
    """

    column = "part"

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partition_expr: str
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition = partition_expr
        self.versions = VersionedTable(spark, folder)

    def _stored(self) -> dict[str, str]:
        """Map each partition to the version that contains its current data."""
        return self.versions.facts().get(f"{self.column}s", {})

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.column)

    def _ordered(self, df: DataFrame) -> DataFrame:
        return df

    def last_run(self) -> str | None:
        """Return the ID of the run that wrote the current version, if any."""
        return self.versions.facts().get("run")

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        paths = [
            f"{self.versions.folder.path}/{version}/{self.column}={partition}"
            for partition, version in self._stored().items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def publish(
        self,
        df: DataFrame,
        run_id: str,
        partitions: Collection[str] | None = None,
        shuffle: bool = True,
    ) -> None:
        """Commit a version in which ``df`` replaces the given partitions, or the whole table.

        ``shuffle`` can be disabled if ``df`` is already clustered by the table's partition key.
        """
        unchanged = (
            {}
            if partitions is None
            else {p: v for p, v in self._stored().items() if p not in partitions}
        )
        path = self.versions.next_path()
        keyed_df = add_columns(df, **{self.column: self.partition})
        output_df = self._ordered(self._arranged(keyed_df) if shuffle else keyed_df)
        with session_setting(self.spark, *HUGE_METHOD_LIMIT_SETTING):
            output_df.write.partitionBy(self.column).parquet(path)
        written = {
            name.partition("=")[2]: path.rpartition("/")[2]
            for name in Location(self.spark, path).names()
            if name.startswith(f"{self.column}=")
        }
        self.versions.commit(
            path, run=run_id, **{f"{self.column}s": unchanged | written}
        )

    def touched_by(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Materialize ``df`` and return it with the set of partitions it affects."""
        df, metrics = freeze_and_measure(df, parts=f"collect_set({self.partition})")
        return df, set(map(str, metrics["parts"]))


class MonthlyTable(PartitionedTable):
    """A base table of readings partitioned by month start date, such as ``2024-01-01``."""

    column = "month"

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        super().__init__(spark, folder, schema, month_of("ts"))

    def _arranged(self, df: DataFrame) -> DataFrame:
        return (
            add_columns(df, shard=f"pmod(hash(acronym), {_STATION_SHARDS})")
            .hint("rebalance", "month", "shard")
            .drop("shard")
        )

    def _ordered(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("month", "acronym", "ts")
