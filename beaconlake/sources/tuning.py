"""Spark config overrides scoped to one step. They affect how work is split, never the result."""

from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

TASK_BYTES = 16 * 2**20
TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
MAX_OPEN_FILES = 32

_lock = Lock()
_holders: Counter[tuple] = Counter()
_original_configs: dict[tuple, str | None] = {}


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap the target size of input and shuffle partitions at `TASK_BYTES`.

    Spark sizes partitions by compressed bytes. Readings are 20x larger in memory, so a
    default-sized task spills whenever it sorts or aggregates.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for key in TASK_SIZE_CONFIG_KEYS:
            size_bytes = min(parse_bytes(spark.conf.get(key)), TASK_BYTES)
            stack.enter_context(_override_config(spark, key, size_bytes))
        yield


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output writers. Otherwise Spark sorts rows, even for a single partition."""
    with _override_config(
        spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
    ):
        yield


@contextmanager
def _override_config(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily override a config. If threads overlap, the last to exit restores the original."""
    override_key = spark._jsparkSession.hashCode(), key
    with _lock:
        if not _holders[override_key]:
            _original_configs[override_key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        _holders[override_key] += 1
    try:
        yield
    finally:
        with _lock:
            _holders[override_key] -= 1
            if not _holders[override_key]:
                del _holders[override_key]
                if (original_value := _original_configs.pop(override_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)
