"""Intermediate results written to shared storage so that they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.sources.folders import Folder, get_file_system

_current_work_folder: ContextVar[Folder | None] = ContextVar(
    "current_work", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadfunnel-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return an empty, uniquely named folder on shared storage."""
    return Folder(
        spark,
        posixpath.join(
            shared_root(spark), "leadfunnel", f"{purpose}-{uuid.uuid4().hex}"
        ),
    )


def create_intermediate_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return an empty folder for a lazily read result. It is deleted with the enclosing `work_folder`, if any."""
    work_dir = _current_work_folder.get()
    return (
        work_dir.child(f"{purpose}-{uuid.uuid4().hex}")
        if work_dir
        else create_scratch_folder(spark, purpose)
    )


def checkpoint_result(rows: DataFrame) -> DataFrame:
    """Materialize a small result so that downstream steps can reuse it without recomputation.

    Inside a `work_folder` block, the data is deleted when the block exits. Otherwise it is a Spark checkpoint, which
    is cleaned up once unreferenced if `spark.cleaner.referenceTracking.cleanCheckpoints` is enabled.
    """
    if work_dir := _current_work_folder.get():
        return work_dir.write(f"checkpoint-{uuid.uuid4().hex}", rows)
    shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a temporary folder for a job's intermediate tables and delete it on exit."""
    folder = create_scratch_folder(spark, "work")
    token = _current_work_folder.set(folder)
    try:
        yield folder
    finally:
        _current_work_folder.reset(token)
        fs, hadoop_path = get_file_system(spark, folder.root)
        fs.delete(hadoop_path, True)
