"""Named datasets on shared storage, overwritten without deleting the previous files."""

from __future__ import annotations

import logging
import posixpath
import time
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_log = logging.getLogger(__name__)

_FINISHED = "_SUCCESS"
_REWRITES = "_rewrites"
_REPLACED = "_replaced"

# On object stores, a rename copies every file and is not atomic.
_OBJECT_STORES = ("s3", "s3a", "s3n", "gs", "oss", "wasb", "wasbs")

# UTF-8 with a header, embedded quotes doubled, whitespace preserved, and nulls written as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system for `path` and the fully qualified Hadoop path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


class Folder:
    """A folder on any Hadoop file system, with one subfolder per named dataset.

    A dataset is committed once Spark has written its success marker. Overwriting a dataset writes the new files to a
    numbered folder under `_rewrites`, and reads resolve to the latest committed rewrite. The marker therefore makes
    the overwrite atomic: a failure at any point leaves either the old or the new dataset readable. Where renames are
    cheap, the rewrite is then moved to the dataset's canonical path so that other tools can find it. Previous files
    are archived under `_replaced`; their retention is up to the folder's owner.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files, qualified_path = get_file_system(spark, str(root))
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self.root: str = qualified_path.toString()
        self._renames_are_cheap = self.root.partition(":")[0] not in _OBJECT_STORES

    def path(self, *names: str) -> str:
        """Return the canonical path of a dataset or subfolder."""
        return posixpath.join(self.root, *names)

    def location(self, name: str) -> str:
        """Return the path of the latest committed rewrite, or the canonical path if there is none."""
        committed = (
            path
            for path in reversed(self._rewrites(name))
            if self._exists(posixpath.join(path, _FINISHED))
        )
        return next(committed, self.path(name))

    def child(self, name: str) -> Folder:
        """Return a subfolder that holds its own datasets."""
        return Folder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        """Return whether the dataset has been committed."""
        return self._exists(self.path(name, _FINISHED)) or self.location(
            name
        ) != self.path(name)

    def names(self) -> list[str]:
        """List the dataset names in alphabetical order, including uncommitted datasets."""
        entries = {*self._listing(self.root), *self._listing(self.path(_REWRITES))}
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a Parquet dataset. Passing `schema` avoids a schema inference job."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.location(name))

    def write(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write `rows` as a Parquet dataset and return a DataFrame that reads it back."""
        writer = rows.write.format("parquet")
        self.save(name, writer.partitionBy(partition_by) if partition_by else writer)
        stored_df = self.read(name, rows.schema)
        return stored_df.select(*rows.columns) if partition_by else stored_df

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Like `write`, but without moving files, so a catalog entry stays valid until its location is updated."""
        self.save(name, rows.write.format("parquet"), move_into_place=False)
        return self.read(name, rows.schema)

    def write_once(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the dataset, building and writing it first unless a previous run committed it."""
        if not self.has(name):
            return self.write(name, build_fn())
        _log.info("keeping %s from an earlier run", self.path(name))
        return self.read(name)

    def write_csv(self, name: str, rows: DataFrame) -> None:
        """Write `rows` as one CSV file per partition, each with a header."""
        self.save(name, rows.write.format("csv").options(**_CSV_OPTIONS))

    def save(
        self, name: str, writer: DataFrameWriter, move_into_place: bool = True
    ) -> None:
        """Run a configured writer and commit its output as the named dataset."""
        target_path = self.path(name)
        start_time = time.monotonic()
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        if self.has(name):
            rewrite_id = 1 + max(
                (int(posixpath.basename(path)) for path in self._rewrites(name)),
                default=0,
            )
            rewrite_path = self.path(_REWRITES, name, f"{rewrite_id:06d}")
            writer.save(rewrite_path)
            if move_into_place and self._renames_are_cheap:
                self.retire_earlier(name)
                self._move(rewrite_path, target_path)
        else:
            self._set_aside(name, target_path)
            writer.save(target_path)
        _log.info("wrote %s in %.1f s", target_path, time.monotonic() - start_time)

    def retire_earlier(self, name: str) -> None:
        """Archive the dataset's stale files under `_replaced`. No-op on object stores, where renames copy data."""
        if self._renames_are_cheap:
            for path in {self.path(name), *self._rewrites(name)} - {
                self.location(name)
            }:
                self._set_aside(name, path)

    def _set_aside(self, name: str, path: str) -> None:
        if self._exists(path):
            self._move(path, self.path(_REPLACED, f"{name}-{uuid.uuid4().hex}"))

    def _rewrites(self, name: str) -> list[str]:
        return [
            self.path(_REWRITES, name, rewrite_id)
            for rewrite_id in sorted(self._listing(self.path(_REWRITES, name)))
        ]

    def _listing(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path(path))
        ]

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._hadoop_path(path))

    def _move(self, source: str, destination: str) -> None:
        self._files.mkdirs(self._hadoop_path(destination).getParent())
        if not self._files.rename(
            self._hadoop_path(source), self._hadoop_path(destination)
        ):
            raise OSError(f"could not move {source} to {destination}")
