"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gradeledger.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


class ScratchFolder(Folder):
    """A new temporary directory in shared storage, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{get_scratch_root(spark)}/gradeledger-{uuid.uuid4().hex}"
        )
        self._made = self._hadoop_path(self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)


_active_scratch_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "intermediates", default=None
)


def _new_temporary_folder() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="gradeledger-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = _new_temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete all results materialized inside the `with` block when it exits."""
    folder = ScratchFolder(spark)
    token = _active_scratch_folder.set(folder)
    try:
        yield
    finally:
        _active_scratch_folder.reset(token)
        folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so downstream steps do not recompute it.

    Unlike a cache, the table survives executor loss. Readers also get column pruning and accurate size
    statistics, which Spark uses to decide whether to broadcast it in a join.
    """
    spark = df.sparkSession
    path = f"{(_active_scratch_folder.get() or ScratchFolder(spark)).path}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` with a reliable checkpoint. Cheaper than `materialize` for small DataFrames."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()
