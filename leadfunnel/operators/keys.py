"""Primary and foreign key checks that determine which input lines are loaded into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.functions.constraints import UNKNOWN_LEAD_REASON
from leadfunnel.operators.history import ENTRY_ORDER
from leadfunnel.operators.joins import LookupTable
from leadfunnel.operators.quality import find_unknown_leads
from leadfunnel.operators.ranking import with_row_numbers
from leadfunnel.schema import TableSpec
from leadfunnel.sources.csv_files import INVALID, VALID
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import checkpoint_result

KEY_TAKEN = "key_taken"
KEY_CONFLICT = "key_conflict"
REPEAT = "repeat"
ORPHAN = "orphan"
LOADED = "loaded"


def classify_lines(
    lines: DataFrame,
    spec: TableSpec,
    leads: DataFrame | None,
    existing_keys: DataFrame | None = None,
) -> DataFrame:
    """Replace each line's `status` with an `outcome`. Duplicate keys get null, for `resolve_duplicate_keys` to decide.

    If `leads` is given, lines that reference any other lead are orphans. `existing_keys` are the incoming keys that
    are already in the table. Only keys and lead ids are shuffled, as long as the flagged ones can be broadcast.
    """
    valid_lines = _filter_valid(lines)
    is_orphan = F.lit(False)
    key_counts = valid_lines.filter(F.isnotnull(spec.key)).groupBy(spec.key).count()
    flagged_keys = key_counts.filter("count > 1").selectExpr(
        spec.key, "true AS is_repeated"
    )
    if existing_keys is not None:
        flagged_keys = flagged_keys.union(existing_keys.selectExpr(spec.key, "false"))
        flagged_keys = flagged_keys.groupBy(spec.key).agg(
            F.bool_or("is_repeated").alias("is_repeated")
        )
    if leads is not None:
        lines = find_unknown_leads(valid_lines, leads).join(lines)
        is_orphan = F.isnotnull("unknown")
    outcome = f"""CASE WHEN status != '{VALID}' THEN status
                       WHEN is_repeated THEN NULL
                       WHEN is_repeated IS NOT NULL THEN '{KEY_TAKEN}'
                       WHEN is_orphan THEN '{ORPHAN}'
                       ELSE '{LOADED}' END"""
    joined = LookupTable(checkpoint_result(flagged_keys), spec.key).join(
        lines.withColumn("is_orphan", is_orphan)
    )
    return joined.selectExpr(
        "file",
        "line_text",
        "reason",
        *spec.columns,
        "is_orphan",
        f"{outcome} AS outcome",
    )


def split_clean_lines(
    classified_lines: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Split classified lines into those that can be loaded as is (usually the majority) and the rest.

    The rest get a nondeterministic `serial` id to distinguish identical lines, so they should be materialized.
    """
    is_clean = F.col("outcome").eqNullSafe(LOADED) & F.isnotnull(spec.key)
    return classified_lines.filter(is_clean), classified_lines.filter(
        ~is_clean
    ).withColumn("serial", F.monotonically_increasing_id())


def resolve_duplicate_keys(
    lines: DataFrame, spec: TableSpec, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one record per duplicate key and `group_columns`, with its `outcome` and its count of `lines`.

    `origin` holds the file and text of one of the classified lines. Duplicates are identical exactly when their min
    and max values are equal, and both are partially aggregated before the shuffle.
    """
    values = F.struct(*(name for name in spec.columns if name != spec.key), "is_orphan")
    deduplicated = (
        lines.filter(F.isnull("outcome"))
        .groupBy(spec.key, *group_columns)
        .agg(
            F.min(values).alias("values"),
            F.min(F.struct("file", "line_text")).alias("origin"),
            F.count("*").alias("lines"),
            (F.min(values) != F.max(values)).alias("conflict"),
        )
    )
    outcome = f"CASE WHEN conflict THEN '{KEY_CONFLICT}' WHEN values.is_orphan THEN '{ORPHAN}' ELSE '{LOADED}' END"
    return deduplicated.selectExpr(
        spec.key, *group_columns, "values.*", "origin", "lines", f"{outcome} AS outcome"
    )


def get_loadable_rows(
    spec: TableSpec, clean_lines: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return the loadable rows that already have a key: the clean lines, plus one row per accepted duplicate key."""
    return clean_lines.select(spec.columns).union(
        resolved.filter(F.col("outcome") == LOADED).select(spec.columns)
    )


def assign_missing_ids(
    with_ids: DataFrame, without_ids: DataFrame, id_offset: int, work_dir: Folder
) -> DataFrame:
    """Union both sets of history entries, giving `without_ids` deterministic ids that start at `id_offset` + 1."""
    sort_columns = [*ENTRY_ORDER, "stage", "serial"]
    numbered = with_row_numbers(
        without_ids.drop("history_id"),
        sort_columns,
        "history_id",
        after=id_offset,
        work=work_dir,
    )
    return with_ids.unionByName(numbered.drop("serial"), allowMissingColumns=True)


def get_quarantined_lines(
    spec: TableSpec,
    lines: DataFrame,
    resolved: DataFrame,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the `file`, `line_text`, `outcome` and `reason` of each rejected line.

    This covers every classified line that isn't skipped, deduplicated or loaded.
    """
    rejected = resolved.filter(F.col("outcome").isin(KEY_TAKEN, KEY_CONFLICT))
    rejected_keys = LookupTable(
        rejected.selectExpr(spec.key, *group_columns, "outcome AS refusal"),
        spec.key,
        *group_columns,
    )
    reason = f"""CASE WHEN outcome = '{INVALID}' THEN reason
                      WHEN outcome = '{ORPHAN}' THEN '{UNKNOWN_LEAD_REASON}'
                      WHEN {spec.key} IS NULL THEN 'line:already_loaded'
                      ELSE '{spec.key}:primary_key' END"""
    return (
        rejected_keys.join(lines.filter(~F.col("outcome").eqNullSafe(LOADED)))
        .withColumn("outcome", F.coalesce("outcome", "refusal"))
        .filter(F.col("outcome").isin(INVALID, KEY_TAKEN, KEY_CONFLICT, ORPHAN))
        .selectExpr("file", "line_text", "outcome", f"{reason} AS reason")
        .union(
            resolved.filter(F.col("outcome") == ORPHAN).selectExpr(
                "origin.*", "outcome", f"'{UNKNOWN_LEAD_REASON}'"
            )
        )
    )


def line_counts(
    spec: TableSpec,
    lines: DataFrame,
    resolved: DataFrame,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute `line_count` and `highest_key` per `table_name`, `group_columns` and `outcome`, counting every line."""
    duplicate_outcome = (
        f"if(outcome IN ('{KEY_TAKEN}', '{KEY_CONFLICT}'), outcome, '{REPEAT}')"
    )
    with_outcome = lines.dropna(subset="outcome").selectExpr(
        spec.key, *group_columns, "outcome", "1L AS lines"
    )
    duplicates = resolved.selectExpr(
        spec.key,
        *group_columns,
        f"stack(2, outcome, 1L, {duplicate_outcome}, lines - 1) AS (outcome, lines)",
    )
    return (
        with_outcome.union(duplicates.filter("lines > 0"))
        .groupBy(F.lit(spec.name).alias("table_name"), *group_columns, "outcome")
        .agg(F.sum("lines").alias("line_count"), F.max(spec.key).alias("highest_key"))
    )


def _filter_valid(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("status") == VALID)
