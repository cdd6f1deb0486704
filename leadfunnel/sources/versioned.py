"""Versioned tables, stored as numbered Parquet datasets so that every write is atomic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadfunnel.operators.joins import is_broadcastable
from leadfunnel.session import run_templated_sql
from leadfunnel.sources.catalog import quote_identifier
from leadfunnel.sources.folders import Folder

_CHANGES, _FULL = "changes", "full"

# Compaction is worthwhile once pending deltas reach this fraction of the snapshot's rows, or this many versions.
COMPACTION_RATIO_THRESHOLD = 0.2
COMPACTION_VERSION_THRESHOLD = 200

# Only delta rows are ranked. The snapshot is anti-joined, without a shuffle if the changed keys can be broadcast.
_CURRENT_ROWS_SQL = """
    SELECT /*+ {strategy}(changed) */ {columns}
    FROM {base} kept LEFT ANTI JOIN (SELECT {key} FROM {changes} WHERE {may_replace}) changed ON {same_key}
    UNION ALL
    SELECT {columns}
    FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _version DESC) AS _age FROM {changes})
    WHERE _age = 1 AND _deleted IS NOT TRUE
"""


class VersionedTable:
    """A merge-on-read table in which each version is either a full snapshot or a delta from the previous version.

    A version is visible only once committed, so a job that fails mid-write leaves the table unchanged. Writing
    the latest version again overwrites it, which makes micro-batch replays idempotent.
    `schema` is a DDL string; columns missing from a write are filled with null. Upserts require a `key`.
    The optional SQL predicate `insert_where` marks delta rows with new keys, which reads omit from the anti join.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str] = (),
        insert_where: str = "false",
    ):
        self.folder = folder
        self.key = list(key)
        self._may_replace = f"({insert_where}) IS NOT TRUE"
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _version BIGINT, _deleted BOOLEAN"
        )
        self._columns = self._stored_schema.names[:-2]

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return next(
            (
                _parse_version_number(name)
                for name in reversed(self.folder.names())
                if self.folder.has(name)
            ),
            None,
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at its latest version, or at version `as_of`."""
        version_names = self._parts(as_of)
        if not self.key or len(version_names) < 2:
            return self._read_parts(version_names).select(self._columns)
        query = self._current_rows("{base}", "{changes}", version_names)
        return run_templated_sql(
            query,
            base=self._read_parts(version_names[:1]),
            changes=self._read_parts(version_names[1:]),
        )

    def as_sql(self) -> str:
        """Return a SQL query for the table's current rows that any session can run without this library."""

        def build_table_reference(names: list[str]) -> str:
            relative_paths = (
                self.folder.location(name).removeprefix(self.folder.path(""))
                for name in names
            )
            return quote_identifier(
                "parquet", self.folder.path("{" + ",".join(relative_paths) + "}")
            )

        version_names = self._parts(None)
        if not self.key or len(version_names) < 2:
            return f"SELECT {', '.join(self._columns)} FROM {build_table_reference(version_names)}"
        return self._current_rows(
            build_table_reference(version_names[:1]),
            build_table_reference(version_names[1:]),
            version_names,
        )

    def changes(self, after: int, up_to: int) -> DataFrame:
        """Return the rows written by appends and upserts in the version range (`after`, `up_to`]."""
        delta_names = [
            name
            for name in self.folder.names()
            if name.endswith(_CHANGES) and after < _parse_version_number(name) <= up_to
        ]
        return self._read_parts(list(filter(self.folder.has, delta_names))).select(
            self._columns
        )

    def superseded(self) -> list[str]:
        """Return the paths of versions no longer needed to read the table or to replay the latest write."""
        required_names = self._parts((self.latest_version() or 0) - 1)
        return [
            self.folder.location(name)
            for name in self.folder.names()
            if required_names and name < required_names[0]
        ]

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with `df` as a full snapshot."""
        self._write_next(df, version, _FULL)

    def append(self, df: DataFrame, version: int) -> None:
        """Append `df` to the table."""
        self._write_next(df, version, _CHANGES)

    def upsert(self, df: DataFrame, version: int, delete_where: str = "false") -> None:
        """Insert or update one row per key, or delete the key if its row matches the SQL predicate `delete_where`.

        Only the rows in `df` are written.
        """
        changes_df = df.selectExpr("*", f"({delete_where}) IS TRUE AS _deleted")
        if any(
            _parse_version_number(name) < version and self.folder.has(name)
            for name in self.folder.names()
        ):
            self.append(changes_df, version)
        else:
            self.replace(changes_df.filter("NOT _deleted"), version)

    def compact(self, latest_is_final: bool = False) -> bool:
        """Compact pending upserts into a snapshot if a threshold is reached, and return whether compaction ran.

        The latest version is excluded because it may be rewritten, so this can run concurrently with the writer.
        The writer itself can pass `latest_is_final` to include that version. Compaction then also runs if the
        pending deltas would force every read to shuffle the whole table.
        """
        version_names = self._parts(
            None if latest_is_final else (self.latest_version() or 0) - 1
        )
        if not self.key or len(version_names) < 2:
            return False
        base_count = self._read_parts(version_names[:1]).count()
        delta_count = self._read_parts(version_names[1:]).count()
        below_thresholds = (
            len(version_names) <= COMPACTION_VERSION_THRESHOLD
            and delta_count < COMPACTION_RATIO_THRESHOLD * base_count
        )
        if below_thresholds and not (
            latest_is_final and self._reads_shuffle(version_names)
        ):
            return False
        version = _parse_version_number(version_names[-1])
        self._write(self.read(version), version, _FULL)
        return True

    def _reads_shuffle(self, version_names: list[str]) -> bool:
        return not is_broadcastable(
            self._read_parts(version_names[1:])
            .filter(self._may_replace)
            .select(self.key)
        )

    def _current_rows(
        self, base_ref: str, changes_ref: str, version_names: list[str]
    ) -> str:
        return _CURRENT_ROWS_SQL.format(
            strategy="MERGE" if self._reads_shuffle(version_names) else "BROADCAST",
            may_replace=self._may_replace,
            columns=", ".join(self._columns),
            key=", ".join(self.key),
            same_key=" AND ".join(
                f"kept.{name} <=> changed.{name}" for name in self.key
            ),
            base=base_ref,
            changes=changes_ref,
        )

    def _read_parts(self, version_names: list[str]) -> DataFrame:
        return self.folder.spark.read.schema(self._stored_schema).parquet(
            *map(self.folder.location, version_names)
        )

    def _write_next(self, df: DataFrame, version: int, version_type: str) -> None:
        if (self.latest_version() or 0) > version:
            raise ValueError(
                f"{self.folder.root} has later versions and can't go back to {version}"
            )
        self._write(df, version, version_type)

    def _write(self, df: DataFrame, version: int, version_type: str) -> None:
        versioned_df = df.withColumn("_version", F.lit(version).cast("bigint")).to(
            self._stored_schema
        )
        self.folder.save(
            f"{version:012d}-{version_type}", versioned_df.write.format("parquet")
        )

    def _parts(self, as_of: int | None) -> list[str]:
        """Return the dataset names of the latest snapshot and subsequent deltas up to `as_of`, oldest first."""
        version_names = []
        for name in reversed(self.folder.names()):
            if (
                as_of is None or _parse_version_number(name) <= as_of
            ) and self.folder.has(name):
                version_names.append(name)
                if name.endswith(_FULL):
                    break
        return version_names[::-1]


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])
