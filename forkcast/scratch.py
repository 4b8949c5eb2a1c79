"""Intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once are materialized there as Parquet. This truncates the lineage, tolerates
executor loss, and enables column pruning on later reads.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forkcast.sources.locations import Location, TemporaryFolder

_run_folders: dict[str, TemporaryFolder] = {}
_run_folders_lock = threading.Lock()
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def _run_folder(spark: SparkSession) -> TemporaryFolder:
    """Get or create this application's folder under the checkpoint root. It is deleted on exit."""
    root = get_checkpoint_root(spark)
    cache_key = f"{spark.sparkContext.applicationId}@{root}"
    with _run_folders_lock:
        if cache_key not in _run_folders:
            _run_folders[cache_key] = TemporaryFolder(Location(spark, root), "forkcast")
            _run_folders[cache_key].remove_at_exit()
        return _run_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path that is accessible to all executors."""
    folder = _scoped_folder.get() or _run_folder(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create a temporary folder. The caller should remove it as soon as it is no longer needed."""
    return TemporaryFolder(_run_folder(spark), prefix)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once and return a scan of the stored result."""
    return write_and_read_back(df, scratch_path(df.sparkSession, prefix))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit. Results must be stored elsewhere."""
    folder = scratch_folder(spark, "scope")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize_with_cleanup(
    spark: SparkSession, prefix: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = scratch_path(spark, prefix)
    with scratch_scope(spark):
        return write_and_read_back(compute(), path)
