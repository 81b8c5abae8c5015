"""SparkSession creation and the session configuration used by the library."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_OVERRIDE_LOCKS: WeakKeyDictionary = WeakKeyDictionary()

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches reuse the same generated code, so compile it only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter read from the Spark config. It never affects results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with at most this many rows are never treated as hot keys.
HOT_KEY_MIN_ROWS = Setting("spark.flintmill.hotKeyMinRows", 20_000)
# Minimum rows that justify a separate task, and the approximate maximum per Python call.
ROWS_PER_BLOCK = Setting("spark.flintmill.rowsPerBlock", 20_000)
# Approximate rows per core in each micro-batch when a stored table is replayed in order.
ROWS_PER_BATCH_TASK = Setting("spark.flintmill.rowsPerBatchTask", 2_000_000)
# Input bytes per core in each micro-batch when a table is streamed directly from its files.
BYTES_PER_BATCH_TASK = Setting("spark.flintmill.bytesPerBatchTask", 512 * 1024 * 1024)
# Approximate maximum keys, including duplicates, that one task extracts from text and counts.
KEYS_PER_TASK = Setting("spark.flintmill.keysPerTask", 3_000_000)


def start_session(
    app_name: str = "flintmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it.

    `SQL_DEFAULTS` apply only to keys not set by `settings` or the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in get_unset_defaults(spark, SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> dict[str, object]:
    """Return the entries of `defaults` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings within a `with` block, holding a per-session lock throughout."""

    def apply_settings(values: Mapping[str, object]) -> None:
        for key, value in values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, str(value))

    with _OVERRIDE_LOCKS.setdefault(spark, RLock()):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            apply_settings(settings)
            yield
        finally:
            apply_settings(original_settings)


def child_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Create a session with the same config plus `settings`, leaving other queries unaffected."""
    child = spark.newSession()
    for key, value in (
        *(spark.conf.getAll.items() - child.conf.getAll.items()),
        *settings.items(),
    ):
        child.conf.set(key, str(value))
    return child


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind the logical plan of `df` to another session in the same application."""
    view_name = f"flintmill_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def map_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
