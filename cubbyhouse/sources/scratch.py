"""Scratch space on shared storage that all executors can access and that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cubbyhouse.sources.files import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
# Zstandard compresses IDs and dates better than Spark's default codec.
FILE_OPTIONS = {"compression": "zstd"}

_staging_dir: ContextVar[str | None] = ContextVar("stage_folder", default=None)
_application_dirs: dict[str, str] = {}


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/cubbyhouse-{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    The table is deleted when the enclosing ``temporary_stages`` context exits, or else on application exit.
    """
    spark = rows.sparkSession
    path = f"{_staging_dir.get() or _get_application_staging_dir(spark)}/{uuid4().hex}"
    rows.write.options(**FILE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit. Do not use those DataFrames outside the context."""
    with Folder(spark, _get_checkpoint_dir(spark)).temporary_child(
        "cubbyhouse-stages"
    ) as path:
        token = _staging_dir.set(path)
        try:
            yield
        finally:
            _staging_dir.reset(token)


def _get_application_staging_dir(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_dirs:
        _application_dirs[checkpoint_dir] = Folder(
            spark, checkpoint_dir
        ).child_until_exit("cubbyhouse-stages")
    return _application_dirs[checkpoint_dir]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="cubbyhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
