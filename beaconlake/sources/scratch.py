"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from beaconlake.settings import MissingSettingsError, require_settings
from beaconlake.sources.filesystem import Folder, write_parquet

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise MissingSettingsError(f"missing settings: {CHECKPOINT_DIR}")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="beaconlake-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, destination: str | None = None) -> str:
    """Return `destination` (must not be blank), or an application-scoped temp path if None."""
    if destination is None:
        return f"{_application_folder(get_shared_folder(spark))}/output-{uuid4().hex}"
    require_settings(destination=destination)
    return destination


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once and survives executor loss.

    Unlike `checkpoint()`, the copy is columnar and has accurate size statistics, so later steps
    benefit from column pruning and Spark broadcasts it only if it really is small.
    """
    spark = df.sparkSession
    path = (
        f"{_scope.get() or _application_folder(get_shared_folder(spark))}/{uuid4().hex}"
    )
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, rather than at application shutdown."""
    folder = Folder(spark, _application_folder(get_shared_folder(spark)))
    with folder.staging() as name:
        token = _scope.set(folder.path(name))
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they remain until garbage collection, and a chain of large steps needs disk space for
    all of them. This is safe as long as each step's result is materialized.
    """
    original_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, original_value)


@lru_cache
def _application_folder(shared: str) -> str:
    folder = Folder(SparkSession.active(), shared)
    return folder.path(folder.temporary())
