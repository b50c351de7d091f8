"""Temporary tables stored in the cluster's shared checkpoint folder, so they survive executor loss.

The library only ever deletes folders that it created and named during the same run.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from copaylake.sources import filesystem

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted on application exit."""
    return _create_temp_folder(spark, label)[0]


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in this block when it exits, so streaming jobs don't accumulate them."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a temporary table and read it back, computing it once and truncating its lineage."""
    return _write_and_read(df, create_scratch_folder(df.sparkSession, label))


class IterationCheckpointer:
    """Checkpoints an iterative computation, retaining only the latest iteration."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._remove_latest: Callable[[], None] = lambda: None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, then delete the previous checkpoint, which makes its DataFrame unreadable."""
        folder, delete_folder = _create_temp_folder(df.sparkSession, self._label)
        checkpointed_df = _write_and_read(df, folder)
        self._remove_latest()
        self._remove_latest = delete_folder
        return checkpointed_df


def _create_temp_folder(
    spark: SparkSession, label: str
) -> tuple[str, Callable[[], None]]:
    folder = filesystem.join(_get_scratch_root(spark), f"{label}-{uuid.uuid4().hex}")
    delete_folder = filesystem.make_folder(spark, folder, temporary=True)
    if cleanup_stack := _cleanup.get():
        cleanup_stack.callback(delete_folder)
    return folder, delete_folder


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    path = filesystem.join(folder, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="copaylake-"))
    return sc.getCheckpointDir()
