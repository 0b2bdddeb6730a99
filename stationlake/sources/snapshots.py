"""Read the latest Parquet snapshots written by refresh runs, regardless of their schemas.

Station folders are listed in Spark tasks, and only the latest snapshot for each station and file
type is opened. A snapshot may be a folder of part files or a single file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lower
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake import file_tasks
from stationlake.functions import paths
from stationlake.functions.sql import add_columns, named_columns
from stationlake.functions.times import to_time
from stationlake.scaling.checkpoints import freeze
from stationlake.scaling.joins import Lookup
from stationlake.storage import Location

_FILE_TIMESTAMP_PATTERN = r"^.*_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.parquet\z"
_PART_FILE_PATTERN = rf"^({paths.SNAPSHOT_FOLDER}/[^/]+/[^/]+\.parquet)/[^/]+\z"


@dataclass(frozen=True)
class LatestSnapshots:
    """The ``readable`` snapshots, their ``rows``, and the ``unreadable`` ones with their errors.

    Snapshot metadata consists of ``snapshot_id``, ``station``, ``file_type``, ``written_at``,
    ``file_path`` and ``column_names`` (null if unregistered). Each data row has ``snapshot_id``,
    ``row_no`` and ``cells``.
    """

    readable: DataFrame
    rows: DataFrame
    unreadable: DataFrame

    def described_rows(self, snapshots_df: DataFrame | None = None) -> DataFrame:
        """Join the rows to the snapshot metadata in ``snapshots_df`` (default: ``readable``)."""
        metadata_lookup = Lookup(
            self.readable if snapshots_df is None else snapshots_df
        )
        return metadata_lookup.attach(self.rows, ["snapshot_id"], salt_by="row_no")


def collapse_snapshot_parts(listing_df: DataFrame) -> DataFrame:
    """Aggregate the part files in a ``file_listing`` into one row per snapshot."""
    return listing_df.groupBy(
        *named_columns(
            file_path=f"regexp_replace(file_path, r'{_PART_FILE_PATTERN}', '$1')"
        )
    ).agg(*named_columns(size_bytes="sum(size_bytes)", modified_at="max(modified_at)"))


def _run_storage_task(
    paths_df: DataFrame, root: Location, task: Callable, schema: str
) -> DataFrame:
    """Repartition by ``stored_path`` and run a storage I/O task on each partition."""
    output_schema = StructType.fromDDL(schema)
    repartitioned_df = paths_df.repartition(
        root.spark.sparkContext.defaultParallelism, "stored_path"
    )
    map_fn = partial(task, folder_uri=root.uri(), schema=to_arrow_schema(output_schema))
    return repartitioned_df.mapInArrow(map_fn, output_schema)


def _list_children(paths_df: DataFrame, root: Location) -> DataFrame:
    schema = "parent string, stored_path string, modified_at timestamp_ntz"
    return _run_storage_task(
        paths_df.select("stored_path"), root, file_tasks.list_inside, schema
    )


def _find_latest_snapshots(root: Location, stations: Sequence[str]) -> DataFrame:
    """Find the latest snapshot for each station and file type.

    Snapshots are ordered by the run timestamp in their name, falling back to modification time.
    """
    folders_df = _list_children(
        root.spark.sql(f"SELECT '{paths.SNAPSHOT_FOLDER}' AS stored_path"), root
    )
    path_expr = paths.from_stored_path("stored_path")
    station_expr = f"split_part({path_expr}, '/', 2)"
    if stations:
        folders_df = folders_df.where(
            lower(expr(station_expr)).isin([code.lower() for code in stations])
        )
    run_time_expr = to_time(
        f"regexp_replace({path_expr}, r'{_FILE_TIMESTAMP_PATTERN}', '$1-$2-$3 $4:$5:$6')"
    )
    snapshots_df = add_columns(
        _list_children(folders_df, root).where(
            "endswith(stored_path, '.parquet') AND stored_path != parent"
        ),
        station=station_expr,
        file_type=paths.snapshot_type(paths.file_name(path_expr)),
        written_at=f"coalesce({run_time_expr}, modified_at)",
    )
    latest_df = (
        snapshots_df.where("file_type IS NOT NULL")
        .groupBy("station", "file_type")
        .agg(*named_columns(newest="max(struct(written_at, stored_path))"))
        .select("station", "file_type", "newest.*")
    )
    return freeze(
        add_columns(latest_df, file_path=path_expr, snapshot_id="xxhash64(stored_path)")
    )


def read_latest_snapshots(
    spark: SparkSession, folder: str, stations: Sequence[str] = ()
) -> LatestSnapshots:
    """Read the latest snapshots for ``stations`` (default: all). Each read is all-or-nothing."""
    root = Location(spark, folder)
    latest_df = _find_latest_snapshots(root, stations)
    parents_df = latest_df.selectExpr("stored_path AS parent", "snapshot_id")
    part_files_df = _list_children(latest_df, root).join(parents_df, "parent")
    schema = (
        "snapshot_id bigint, row_no bigint, cells array<string>, column_names array<string>, "
        "problem string"
    )
    results_df = freeze(
        _run_storage_task(part_files_df, root, file_tasks.read_snapshot_parts, schema)
    )
    read_status_df = (
        results_df.where("cells IS NULL")
        .groupBy("snapshot_id")
        .agg(*named_columns(column_names="max(column_names)", problem="max(problem)"))
    )
    snapshots_df = freeze(
        latest_df.drop("stored_path").join(read_status_df, "snapshot_id")
    )
    return LatestSnapshots(
        snapshots_df.where("problem IS NULL").drop("problem"),
        results_df.where("cells IS NOT NULL").select("snapshot_id", "row_no", "cells"),
        snapshots_df.where("problem IS NOT NULL").select("file_path", "problem"),
    )
