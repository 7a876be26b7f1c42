"""Spark session setup for the CLI, and the shared checkpoint directory where all jobs stage data."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs have more stages than the default codegen cache holds, and streams rerun them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("routerisk").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and staged tables, which must survive executor loss.

    Uses the cluster's `spark.checkpoint.dir`. Only a local session may leave it unset, in which case
    a temporary directory is created and deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return configured_dir or sc.getCheckpointDir()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="routerisk-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir


def with_isolated_session(
    table: DataFrame, conf_overrides: Mapping[str, Any]
) -> DataFrame:
    """Return `table` bound to a copy of its session with `conf_overrides`. The original session is unaffected."""
    parent_session = table.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    isolated_session = parent_session.newSession()
    parent_conf = {
        key: value
        for key, value in parent_session.conf.getAll.items()
        if parent_session.conf.isModifiable(key)
    }
    for key, value in {**parent_conf, **conf_overrides}.items():
        isolated_session.conf.set(key, value)
    table.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        isolated_session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
