"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hoplake.location import Location, TempDirectory
from hoplake.session import SKEW_JOIN_CONF, preferring

_active_scope: ContextVar[TempDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def materialize(df: DataFrame, location: Location | None = None) -> DataFrame:
    """Compute the DataFrame once, write it as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    the actual data size instead of an estimate. The files are removed when the enclosing
    ``scratch_scope`` exits or, without one, when the application exits. If ``location`` is given,
    the caller controls their lifetime.
    """
    location = location or scratch_folder(df.sparkSession, "table")
    with preferring(df.sparkSession, SKEW_JOIN_CONF):
        df.write.parquet(location.uri)
    return location.spark.read.schema(df.schema).parquet(location.uri)


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch path accessible to all executors."""
    parent = _active_scope.get() or _get_application_folder(
        spark, get_shared_root(spark)
    )
    return parent / f"{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables created within the context when it exits."""
    scope_dir = TempDirectory.create(
        _get_application_folder(spark, get_shared_root(spark)), "job"
    )
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        scope_dir.remove()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_application_folder(spark: SparkSession, root: str) -> TempDirectory:
    app_dir = TempDirectory.create(Location(spark, root), "hoplake")
    app_dir.remove_on_exit()
    return app_dir
