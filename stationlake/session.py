"""SparkSession setup for the CLI, and the shared folder for intermediate data."""

from __future__ import annotations

import atexit
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# With wide rows, codegen produces methods too large to JIT-compile unless Spark splits them up.
HUGE_METHOD_LIMIT_SETTING = ("spark.sql.codegen.hugeMethodLimit", "8000")

# Performance and housekeeping settings only; results never depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    HUGE_METHOD_LIMIT_SETTING[0]: HUGE_METHOD_LIMIT_SETTING[1],
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _single_machine_settings(master: str) -> dict[str, str]:
    """Return local mode settings: smaller splits, fewer shuffle partitions, throughput JVM flags."""
    cores_match = re.search(r"\d+", master)
    return {
        "spark.sql.shuffle.partitions": (
            cores_match[0] if cores_match else str(os.cpu_count())
        ),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
        ),
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's value."""
    conf = dict(RECOMMENDED_SETTINGS)
    if master:
        conf["spark.master"] = master
        if master.startswith("local"):
            conf |= _single_machine_settings(master)
    builder = SparkSession.builder.appName("stationlake")
    return builder.config(map={**conf, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder that lasts as long as
    the process. On a cluster that would lose data, so there the setting is required.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stationlake-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
