"""Append CSV files to the tables of a store (see `maintain`) without modifying existing rows.

Each file is one delivery, and files take precedence in name order. All files are processed in a single pass and
committed as one version per table, so an interrupted run leaves a table with either all of them or none. Rejected
lines are written to `quarantine/<table>-<version>` with the rejection reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.concurrency import run_concurrently
from leadfunnel.operators.joins import LookupTable
from leadfunnel.operators.keys import (
    KEY_TAKEN,
    LOADED,
    ORPHAN,
    get_loadable_rows,
    line_counts,
    get_quarantined_lines,
    resolve_duplicate_keys,
    classify_lines,
    split_clean_lines,
    assign_missing_ids,
)
from leadfunnel.operators.merge import INSERTED
from leadfunnel.plans.maintain import (
    get_current_version,
    get_history_table,
    get_lead_table,
    quarantine,
)
from leadfunnel.schema import HISTORY, LEADS, TableSpec
from leadfunnel.session import estimate_num_partitions
from leadfunnel.sources.csv_files import VALID, read_delivery
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.scratch import checkpoint_result, work_folder
from leadfunnel.sources.versioned import VersionedTable

_FILE_SCOPE = ("file",)


def append_deliveries(leads_csv: str, history_csv: str, store: Folder) -> DataFrame:
    """Append the lead files, then the history files. Idempotent: reloading the same files adds no rows.

    Returns the `line_count` per table, file and outcome, with the table's row count after that file as `table_rows`.
    """
    with work_folder(store.spark) as work_dir:
        lead_counts, history_lines = run_concurrently(
            store.spark,
            lambda: _append_to_table(
                _parse_and_stage(leads_csv, LEADS, work_dir),
                LEADS,
                get_lead_table(store),
                store,
                work_dir,
            ),
            lambda: _parse_and_stage(history_csv, HISTORY, work_dir),
        )
        return lead_counts.union(
            _append_to_table(
                history_lines, HISTORY, get_history_table(store), store, work_dir
            )
        )


def _parse_and_stage(csv_path: str, spec: TableSpec, work_dir: Folder) -> DataFrame:
    return work_dir.write(
        f"{spec.name}_lines", read_delivery(work_dir.spark, csv_path, spec)
    )


def _append_to_table(
    lines: DataFrame,
    spec: TableSpec,
    table: VersionedTable,
    store: Folder,
    work_dir: Folder,
) -> DataFrame:
    leads = get_lead_table(store).read() if spec is HISTORY else None
    version = get_current_version(table) + 1
    existing = table.read()
    key_stats = checkpoint_result(_match_stored_keys(existing, lines, spec))
    table_stats = key_stats.selectExpr(
        "nvl(sum(n_rows), 0) AS n_rows", "least(min(lowest_id), 0) AS lowest_id"
    ).first()
    existing_keys = key_stats.select(spec.key).dropna()

    clean_lines, remaining_lines = split_clean_lines(
        classify_lines(lines, spec, leads, existing_keys), spec
    )
    file_digests = (
        checkpoint_result(_compute_file_digests(lines)) if spec is HISTORY else None
    )
    if spec is HISTORY:
        remaining_lines = _reject_existing_keys(
            _flag_previously_loaded(remaining_lines, file_digests, existing)
        )
    remaining_lines = work_dir.write(f"{spec.name}_rest", remaining_lines)
    flagged = _flag_existing_keys(
        resolve_duplicate_keys(remaining_lines, spec, _FILE_SCOPE),
        existing_keys,
        spec.key,
    )
    records = work_dir.write(f"{spec.name}_records", _reject_existing_keys(flagged))

    # Commit the table last: after the commit, a restarted run could no longer tell which rows these lines added.
    all_lines = clean_lines.unionByName(remaining_lines, allowMissingColumns=True)
    counts = _add_table_row_counts(
        line_counts(spec, all_lines, records, _FILE_SCOPE), table_stats.n_rows
    )
    counts, _, new_rows = run_concurrently(
        store.spark,
        lambda: store.child("line_counts").write(f"{spec.name}-{version}", counts),
        lambda: quarantine(
            store,
            spec.name,
            version,
            get_quarantined_lines(spec, remaining_lines, records, _FILE_SCOPE),
        ),
        lambda: _build_new_rows(
            get_loadable_rows(spec, clean_lines, records),
            remaining_lines,
            spec,
            file_digests,
            table_stats.lowest_id,
            work_dir,
        ),
    )
    table.append(new_rows, version)
    return counts


def _match_stored_keys(
    existing: DataFrame, lines: DataFrame, spec: TableSpec
) -> DataFrame:
    """Compute `n_rows` and `lowest_id` for each existing key that also appears in `lines`, in a single scan.

    All other existing rows are aggregated under a null key. If the incoming keys are too large to broadcast,
    both sides are repartitioned by key before any task sorts them.
    """
    key_lookup = LookupTable(
        lines.filter(F.col("status") == VALID).select(spec.key).dropna(), spec.key
    )
    existing_keys = existing.select(spec.key)
    incoming_keys = F.broadcast(key_lookup.table)
    if not key_lookup.is_small:
        num_partitions = estimate_num_partitions(lines, existing)
        existing_keys = existing_keys.repartition(num_partitions, spec.key)
        incoming_keys = (
            key_lookup.table.distinct()
            .repartition(num_partitions, spec.key)
            .hint("merge")
        )
    history_id = F.col(spec.key) if spec is HISTORY else F.lit(0)
    return (
        existing_keys.select(
            F.when(F.col(spec.key).isin(incoming_keys), F.col(spec.key)).alias(
                spec.key
            ),
            history_id.alias("id"),
        )
        .groupBy(spec.key)
        .agg(F.count("*").alias("n_rows"), F.min("id").alias("lowest_id"))
    )


def _flag_existing_keys(records: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Add `is_taken`, true if the key already exists in the table or is loaded by an earlier file.

    Each key has at most one record per file. Neither side is skewed, so both are repartitioned by key before
    any task sorts or hashes them.
    """
    num_partitions = estimate_num_partitions(records, existing)
    existing_keys = (
        existing.select(key)
        .repartition(num_partitions, key)
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    first_loaded_file = (
        f"min(if(outcome = '{LOADED}', file, NULL)) OVER (PARTITION BY {key})"
    )
    joined = records.repartition(num_partitions, key).join(
        existing_keys.hint("merge"), key, "left"
    )
    return joined.selectExpr(
        "* EXCEPT (is_stored)", f"is_stored OR file > {first_loaded_file} AS is_taken"
    )


def _compute_file_digests(lines: DataFrame) -> DataFrame:
    """Return each history file's `lowest_id` and a digest of its name and lines as `delivery`."""
    digest = "xxhash64(substring_index(file, '/', -1), sum(CAST(xxhash64(line_text) AS DECIMAL(28, 0))))"
    return lines.groupBy("file").agg(
        F.expr(f"{digest} AS delivery"), F.min(HISTORY.key).alias("lowest_id")
    )


def _flag_previously_loaded(
    lines: DataFrame, file_digests: DataFrame, existing: DataFrame
) -> DataFrame:
    """Add the file's `delivery` digest and an `is_taken` flag for previously loaded entries without an id.

    An entry is flagged if it has no id and entries for its lead were already loaded from the same file. Entries
    without an id are stored with their file's digest, as there is no other way to detect a reload.
    """
    previous_loads = LookupTable(file_digests.select("delivery"), "delivery").join(
        existing.select("delivery", "lead_id"), "left_semi"
    )
    loaded_lookup = LookupTable(
        checkpoint_result(
            previous_loads.distinct().withColumn("is_taken", F.lit(True))
        ),
        "delivery",
        "lead_id",
    )
    is_missing_id = F.isnull(HISTORY.key) & F.col("outcome").isin(LOADED, ORPHAN)
    flagged = loaded_lookup.join(
        LookupTable(file_digests.select("file", "delivery"), "file").join(lines)
    )
    return flagged.withColumn("is_taken", F.col("is_taken") & is_missing_id)


def _reject_existing_keys(flagged: DataFrame) -> DataFrame:
    return flagged.withColumn(
        "outcome", F.when(F.col("is_taken"), KEY_TAKEN).otherwise(F.col("outcome"))
    )


def _build_new_rows(
    rows_with_id: DataFrame,
    remaining_lines: DataFrame,
    spec: TableSpec,
    file_digests: DataFrame | None,
    min_existing_id: int,
    work_dir: Folder,
) -> DataFrame:
    """Build the rows to append, generating ids for history entries that lack one.

    Generated ids are negative and lower than every id seen so far, because later files will contain higher ids.
    """
    if spec is LEADS:
        return rows_with_id.withColumn("merge_action", F.lit(INSERTED))
    rows_without_id = remaining_lines.filter(F.col("outcome") == LOADED).select(
        *spec.columns, "delivery", "serial"
    )
    min_id = file_digests.select(
        F.least(F.min("lowest_id"), F.lit(min_existing_id))
    ).first()[0]
    return assign_missing_ids(
        rows_with_id, rows_without_id, min_id - rows_without_id.count() - 1, work_dir
    )


def _add_table_row_counts(counts: DataFrame, initial_row_count: int) -> DataFrame:
    cumulative_loaded = (
        f"sum(if(outcome = '{LOADED}', line_count, 0)) OVER (ORDER BY file)"
    )
    return counts.selectExpr(
        "table_name",
        "file AS file_name",
        "outcome",
        "line_count",
        f"{initial_row_count}L + {cumulative_loaded} AS table_rows",
    )
