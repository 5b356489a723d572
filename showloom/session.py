"""Local SparkSession setup and config helpers. On a cluster, jobs use the session passed in."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Loads run many short queries. On small data, runtime is dominated by capturing call sites and
# plans, compiling generated code and zeroing memory pages. The last five settings reduce this.
LOCAL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.buffer.pageSize": "2m",
}

_settings_lock = threading.RLock()


def local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session with one shuffle partition per core. ``settings`` override defaults."""
    cores = cores or os.cpu_count() or 1
    config = {
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("showloom")
    return builder.config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def changed_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session-wide config. Holds a lock, so keep the block short."""
    with _settings_lock:
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
