"""SparkSession setup for the CLI, and helpers for the working folder shared by all executors."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Default config for new sessions. ``spark-submit`` and caller settings take precedence.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small query plans that can reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The first-level hash map is slower than the general one on long string keys.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. ``master`` defaults to the ``spark-submit`` value."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    overrides = {
        "spark.app.name": "galewire",
        **({"spark.master": master} if master else {}),
        **(settings or {}),
    }
    # The spark-submit config is only readable once the JVM is running, and the JVM needs the overrides at startup.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(overrides.items())))
    return SparkSession.builder.config(
        map={**_DEFAULTS, **dict(SparkConf().getAll()), **overrides}
    ).getOrCreate()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and working tables, setting Spark's checkpoint directory if unset.

    ``spark.checkpoint.dir`` is optional only in local mode, which falls back to a temporary folder
    that is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="galewire-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Generate a folder or database name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_working_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder for one run's output."""
    return f"{ensure_shared_folder(spark)}/galewire/{make_unique_name(prefix)}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> tuple:
    """Run independent steps in a thread pool so that their Spark jobs can use otherwise idle executors."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return tuple(future.result() for future in futures)
