"""Materialize intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from feedwarden.storage.files import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_stages: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "stages", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a temporary folder that lasts
    as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="feedwarden-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/feedwarden/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, write the result to the shared folder and read it back.

    This truncates lineage like a checkpoint. Unlike a checkpoint, the stored table has accurate
    size statistics for join planning and supports column pruning.
    """
    spark = rows.sparkSession
    folder = OwnedFolder(spark, new_scratch_path(spark, "stage"))
    if (staging_folders := _temporary_stages.get()) is not None:
        staging_folders.append(folder)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the staging folders that `materialize` created inside the block.

    Results materialized outside such a block are retained, as a DataFrame may still read them.
    """
    staging_folders: list[OwnedFolder] = []
    token = _temporary_stages.set(staging_folders)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for folder in staging_folders:
            folder.remove()


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate staging folders."""
    outer_context = copy_context()
    with temporary_stages():
        return outer_context.run(materialize, compute())


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark deletes the shuffle files of completed writes.

    Spark cleans them up only after a GC, which may otherwise not run for 30 minutes.
    """
    spark._jvm.System.gc()
