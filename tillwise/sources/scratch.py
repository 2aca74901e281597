"""Materialize intermediate results in the cluster's shared directory so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.filesystem import Location, OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# A Spark local property, so the scope applies to one thread and the threads `map_concurrently` starts from it.
_SCOPE_PROPERTY = "tillwise.scratch.scope"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: the one the session names in `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder, which is removed when Python exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillwise-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        # MLlib only truncates lineage in long training runs if the SparkContext has a checkpoint directory.
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _get_application_folder(context: SparkContext, shared: str) -> OwnedFolder:
    folder = OwnedFolder(Location(context, shared), "tillwise")
    folder.remove_when_spark_exits()
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new directory in shared storage, deleted when the enclosing `scratch_scope` or the application ends."""
    scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    parent = (
        Location(spark, scope)
        if scope
        else _get_application_folder(spark.sparkContext, get_shared_folder(spark))
    )
    return OwnedFolder(parent, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so a long run only needs storage for one step at a time."""
    context = spark.sparkContext
    folder = create_scratch_folder(spark, "scope")
    outer_scope = context.getLocalProperty(_SCOPE_PROPERTY)
    context.setLocalProperty(_SCOPE_PROPERTY, str(folder))
    try:
        yield
    finally:
        context.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet in the shared directory and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it is compressed, supports column pruning
    and has size statistics, so Spark chooses broadcast joins based on its actual size.
    """
    return _write(rows, create_scratch_folder(rows.sparkSession, "scratch"))


def materialize_step(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn` and delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark, "scratch")
    with scratch_scope(spark):
        return _write(build_fn(), folder)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit so streaming jobs do not fill the shared directory."""
    folder = create_scratch_folder(rows.sparkSession, "scratch")
    try:
        yield _write(rows, folder)
    finally:
        folder.remove()


def _write(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
