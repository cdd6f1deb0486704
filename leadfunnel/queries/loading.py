"""Queries that load CSV deliveries, archived in the data folder as tables of raw lines, and assign history IDs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.concurrency import run_concurrently
from leadfunnel.operators import history
from leadfunnel.plans import append, load, maintain, publish
from leadfunnel.schema import (
    HISTORY,
    HISTORY_CSV_LINES,
    LEAD_CSV_LINES,
    LEADS,
    TableSpec,
)
from leadfunnel.sources.csv_files import unpack_delivery
from leadfunnel.sources.scratch import create_scratch_folder, work_folder
from leadfunnel.sources.tables import read_table

_FIELD = '("(?:[^"]|"")*"|[^",]*),'
_FORMATS = {
    "date": r"\d{4}-\d{2}-\d{2}",
    "decimal": r"[+-]?(\d+\.?\d*|\.\d+)",
    "long": r"[+-]?\d+",
    "byte": r"[+-]?\d+",
    "string": r"(?s).*",
}


@contextmanager
def _unpack_deliveries(
    spark: SparkSession, data_dir: str, *archives: TableSpec
) -> Iterator[list[str]]:
    """Unpack archived deliveries to temporary CSV files and yield their paths, valid until the context exits."""
    with work_folder(spark) as work_dir:
        tasks = (
            partial(
                unpack_delivery, read_table(spark, data_dir, spec), work_dir, spec.name
            )
            for spec in archives
        )
        yield run_concurrently(spark, *tasks)


def _outcomes_sql(lines_spec: TableSpec, spec: TableSpec, scope: str = "true") -> str:
    """Build SQL for each line's typed `record` and `outcome`, deduplicating within `scope` (no foreign key check)."""
    struct_fields = []
    checks = [
        f"len(fields) = {len(spec.types)}",
        f"regexp_full_match(line, '({_FIELD})*')",
    ]
    for position, (name, data_type) in enumerate(spec.types.items(), start=1):
        text = f"fields[{position}]"
        value = f"TRY_CAST({text} AS {data_type.simpleString()})"
        is_well_formed = f"regexp_full_match({text}, '{_FORMATS[data_type.typeName()]}') AND {value} IS NOT NULL"
        struct_fields.append(f"{name} := {value}")
        checks.append(
            f"({is_well_formed})"
            if name in spec.required
            else f"({text} IS NULL OR {is_well_formed})"
        )
        if data_type.typeName() == "date":
            checks.append(f"(year({value}) > 0) IS NOT FALSE")
    checks += [
        f"(length(record.{name}) <= {max_length}) IS NOT FALSE"
        for name, max_length in spec.max_lengths.items()
    ]
    checks += [
        f"record.{name} IN {allowed}" for name, allowed in spec.allowed_values.items()
    ]
    return f"""(
        WITH split AS (
            SELECT file_name, ltrim(line_text, chr(65279)) || ',' AS line,
                   [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
                    FOR field IN regexp_extract_all(line, '{_FIELD}', 1)] AS fields
            FROM {lines_spec.name}
        ),
        typed AS (
            SELECT file_name, record,
                   CASE WHEN line = ',' OR regexp_matches(line, '(?i)^({spec.key}|"{spec.key}"),') THEN 'skipped'
                        WHEN ({" AND ".join(checks)}) IS NOT TRUE THEN 'invalid' END AS refusal
            FROM (SELECT *, struct_pack({", ".join(struct_fields)}) AS record FROM split)
        )
        SELECT file_name, record,
               CASE WHEN refusal IS NOT NULL THEN refusal
                    WHEN record.{spec.key} IS NULL THEN 'loaded'
                    WHEN count(DISTINCT record) OVER same_key > 1 THEN 'key_conflict'
                    WHEN row_number() OVER same_key > 1 THEN 'repeat'
                    ELSE 'loaded' END AS outcome
        FROM typed WINDOW same_key AS (PARTITION BY {scope}, refusal, record.{spec.key}))"""


_LEAD_LINES = _outcomes_sql(LEAD_CSV_LINES, LEADS)
_HISTORY_LINES = _outcomes_sql(HISTORY_CSV_LINES, HISTORY)


def load_leads_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lead CSV files into the typed lead table, enforcing its constraints and quarantining rejected lines."""
    with _unpack_deliveries(spark, data_dir, LEAD_CSV_LINES) as (leads_csv,):
        return load.load_leads(leads_csv, create_scratch_folder(spark, "load")).table


LOAD_LEADS_CSV_SQL = f"SELECT record.* FROM {_LEAD_LINES} WHERE outcome = 'loaded'"


def load_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history CSV files into the typed history table, assigning IDs to entries that lack one."""
    with _unpack_deliveries(spark, data_dir, HISTORY_CSV_LINES) as (history_csv,):
        return load.load_history(
            history_csv, create_scratch_folder(spark, "load")
        ).table


LOAD_HISTORY_CSV_SQL = f"""
    SELECT * REPLACE (
        coalesce(history_id, greatest(max(history_id) OVER (), 0)
            + row_number() OVER (PARTITION BY history_id ORDER BY lead_id, stage_order, entry_date, stage))
        AS history_id)
    FROM (SELECT record.* FROM {_HISTORY_LINES} WHERE outcome = 'loaded')
"""


def load_database(
    spark: SparkSession, data_dir: str, namespace: str = "lead_delivery"
) -> DataFrame:
    """Load both deliveries as catalog tables, enforcing the foreign key, and return line counts by outcome."""
    with _unpack_deliveries(spark, data_dir, LEAD_CSV_LINES, HISTORY_CSV_LINES) as (
        leads_csv,
        history_csv,
    ):
        return load.load_database(
            leads_csv, history_csv, create_scratch_folder(spark, "load"), namespace
        )


LOAD_DATABASE_SQL = f"""
    WITH leads AS (FROM {_LEAD_LINES})
    SELECT 'sales_leads' AS table_name, outcome, count(*) AS line_count FROM leads GROUP BY ALL
    UNION ALL
    SELECT 'lead_stage_history', if(outcome = 'loaded' AND is_orphan, 'orphan', outcome), count(*)
    FROM (SELECT *, record.lead_id NOT IN (SELECT record.lead_id FROM leads WHERE outcome = 'loaded') AS is_orphan
          FROM {_HISTORY_LINES})
    GROUP BY ALL
"""


def append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each CSV file to existing tables, enforcing primary and foreign keys, and count lines by outcome."""
    store = create_scratch_folder(spark, "store")
    maintain.seed_store(store, data_dir)
    with _unpack_deliveries(spark, data_dir, LEAD_CSV_LINES, HISTORY_CSV_LINES) as (
        leads_csv,
        history_csv,
    ):
        return append.append_deliveries(leads_csv, history_csv, store)


def _append_outcomes_sql(
    lines_spec: TableSpec, spec: TableSpec, orphan_condition: str
) -> str:
    """Build SQL for each line's outcome when files are appended to the stored table in file name order."""
    key = f"record.{spec.key}"
    return f"""(
        SELECT '{spec.name}' AS table_name, (SELECT count(*) FROM {spec.name}) AS rows_before, file_name, record,
               if(alone NOT IN ('skipped', 'invalid') AND {key} IS NOT NULL
                      AND ({key} IN (SELECT {spec.key} FROM {spec.name})
                           OR file_name > min(file_name) FILTER (alone = 'loaded') OVER (PARTITION BY {key})),
                  'key_taken', alone) AS outcome
        FROM (SELECT file_name, record, if(outcome = 'loaded' AND {orphan_condition}, 'orphan', outcome) AS alone
              FROM {_outcomes_sql(lines_spec, spec, scope="file_name")}))"""


APPEND_DELIVERIES_SQL = f"""
    WITH leads AS (FROM {_append_outcomes_sql(LEAD_CSV_LINES, LEADS, "false")}),
    known AS (SELECT lead_id FROM sales_leads UNION SELECT record.lead_id FROM leads WHERE outcome = 'loaded'),
    history AS (FROM {_append_outcomes_sql(HISTORY_CSV_LINES, HISTORY, "record.lead_id NOT IN (FROM known)")})
    SELECT DISTINCT table_name, file_name, outcome,
           count(*) OVER (PARTITION BY table_name, file_name, outcome) AS line_count,
           rows_before + count(*) FILTER (outcome = 'loaded') OVER (PARTITION BY table_name ORDER BY file_name)
               AS table_rows
    FROM (SELECT * EXCLUDE record FROM leads UNION ALL SELECT * EXCLUDE record FROM history)
"""


def save_tables(
    spark: SparkSession, data_dir: str, namespace: str = "lead_copy"
) -> DataFrame:
    """Save the lead and history tables to the catalog and verify that each is readable."""
    leads_df, history_df = (
        read_table(spark, data_dir, spec) for spec in (LEADS, HISTORY)
    )
    return publish.save_tables(
        leads_df, history_df, create_scratch_folder(spark, "tables"), namespace
    )


SAVE_TABLES_SQL = """
    SELECT 'sales_leads' AS table_name, count(*) AS row_count FROM sales_leads
    UNION ALL
    SELECT 'lead_stage_history', count(*) FROM lead_stage_history
"""


def assign_history_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, gapless IDs from 1 to all history entries, in place of a database auto-increment."""
    return history.assign_history_ids(
        read_table(spark, data_dir, HISTORY),
        create_scratch_folder(spark, "history-ids"),
    )


ASSIGN_HISTORY_IDS_SQL = """
    SELECT row_number() OVER (ORDER BY lead_id, stage_order, entry_date, history_id) AS new_history_id, *
    FROM lead_stage_history
"""
