"""Tests for CSV ingestion. All input lines are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import io
import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType

from leadfunnel.operators import joins
from leadfunnel.plans import maintain
from leadfunnel.plans.append import append_deliveries
from leadfunnel.plans.load import load_database, load_history, load_leads
from leadfunnel.schema import HISTORY, LEADS, TableSpec
from leadfunnel.sources.csv_files import parse_lines, unpack_delivery
from leadfunnel.sources.folders import Folder
from tests.comparison import bag, collect_tuples, written_plans
from tests.faults import stopped_while_writing
from tests.rows import make_history_entries, frame, lead

LEAD_LINES = [
    ",".join(LEADS.columns).title(),
    'L1,"Booth ""A"", left",2024-02-29,,1.25,,Deal Closed,Yes,99.5,,',
    'L1,"Booth ""A"", left",2024-02-29,"",1.3,,Deal Closed,Yes,100,,',
    "L2, Referral ,2024-01-01,,,,Initial Contact,No,,,",
    "L3,Referral,2024-01-01,,,,Initial Contact,No,,,",
    "L3,Referral,2024-01-01,,0,,Initial Contact,No,,,",
    "",
    "L4,,2023-02-29,,,,Initial Contact,Maybe,,,",
    'L5,"cut short',
    "L6,Referral",
]
HISTORY_LINES = [
    ",".join(HISTORY.columns),
    "10,L1,Initial Contact,1,2024-03-01",
    ",L1,Deal Closed,5,2024-03-09",
    ",L1,Deal Closed,5,2024-03-09",
    "11,L2,Initial Contact,1,2024-01-01",
    "11,L9,Initial Contact,1,2024-01-01",
    "99,L3,Initial Contact,1,2024-01-01",
    "99,L3,Initial Contact,1,2024-01-01",
    "12,L2,Initial Contact,128,2024-01-01",
]


@pytest.fixture
def delivery(tmp_path):
    """Write lead and history CSVs with a BOM and CRLF line endings, as a spreadsheet would, and return their paths."""
    paths = tmp_path / "leads.csv", tmp_path / "history.csv"
    for path, lines in zip(paths, (LEAD_LINES, HISTORY_LINES)):
        path.write_text("\r\n".join(lines), encoding="utf-8-sig")
    return [str(path) for path in paths]


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.tuples(*[st.text('ab ,"\\\t#é\r\0', max_size=6)] * 3),
        min_size=50,
        max_size=100,
    )
)
def test_parse_lines_round_trips_csv_writer_output(spark, records):
    spec = TableSpec("texts", dict.fromkeys(["x", "y", "z"], StringType()))
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append((buffer.getvalue().removesuffix("\r\n"),))
    parsed_df = parse_lines(
        spark.createDataFrame(lines, "line_text STRING"), spec
    ).select("status", *spec.columns)
    assert collect_tuples(parsed_df) == [
        ("valid", *(field or None for field in record)) for record in records
    ]


def test_validates_very_long_lines_without_truncation(spark):
    line = 'L1,"{}",2024-01-01,,,,Initial Contact,No,,,'.format('a"",' * 200_000)
    parsed_df = parse_lines(
        spark.createDataFrame([(line,), ("," * 200_000,)], "line_text STRING"), LEADS
    )
    assert collect_tuples(parsed_df.select("reason")) == [
        ("lead_source:max_length",),
        ("line:field_count",),
    ]


def test_load_leads_casts_types_and_quarantines_invalid_lines_with_reasons(
    delivery, output
):
    result = load_leads(delivery[0], output)
    assert sorted(
        collect_tuples(
            result.table.select(
                "lead_source", "date_created", "response_hours", "deal_value"
            )
        )
    ) == [
        (" Referral ", date(2024, 1, 1), None, None),
        ('Booth "A", left', date(2024, 2, 29), Decimal("1.3"), 100),
    ]
    assert dict(collect_tuples(result.quarantine.select("line_text", "reason"))) == {
        LEAD_LINES[4]: "lead_id:primary_key",
        LEAD_LINES[5]: "lead_id:primary_key",
        LEAD_LINES[7]: "date_created:format lead_source:not_null converted:enum",
        LEAD_LINES[8]: "line:quoting",
        LEAD_LINES[9]: "line:field_count",
    }
    assert result.quarantine.first().file.endswith("/leads.csv")


def test_load_history_is_idempotent_including_generated_ids(delivery, output):
    first_run_rows = bag(load_history(delivery[1], output).table)
    assert sorted(row[0] for row in first_run_rows) == [10, 99, 100, 101]
    assert bag(load_history(delivery[1], output).table) == first_run_rows


def test_load_database_reconciles_line_counts_and_registers_both_tables(
    spark, delivery, output, namespace
):
    counts = {
        row[:2]: row[2]
        for row in collect_tuples(load_database(*delivery, output, namespace))
    }
    expected = {
        LEADS.name: {
            "skipped": 2,
            "invalid": 3,
            "key_conflict": 2,
            "repeat": 1,
            "loaded": 2,
        },
        HISTORY.name: {
            "skipped": 1,
            "invalid": 1,
            "key_conflict": 2,
            "repeat": 1,
            "orphan": 1,
            "loaded": 3,
        },
    }
    assert counts == {
        (table, outcome): n
        for table, outcomes in expected.items()
        for outcome, n in outcomes.items()
    }
    assert spark.table(f"{namespace}.sales_leads").count() == 2
    ids_df = spark.sql(
        f"SELECT history_id FROM {namespace}.lead_stage_history ORDER BY 1"
    )
    assert collect_tuples(ids_df) == [(10,), (11,), (12,)]
    orphans_df = (
        output.child("quarantine").read(HISTORY.name).filter("outcome = 'orphan'")
    )
    assert collect_tuples(orphans_df.select("line_text", "reason")) == [
        (HISTORY_LINES[6], "lead_id:foreign_key")
    ]


def test_restarted_load_matches_uninterrupted_load(
    spark, delivery, output, namespace, tmp_path
):
    def collect_tables():
        return [
            bag(spark.table(f"{namespace}.{spec.name}")) for spec in (LEADS, HISTORY)
        ]

    load_database(
        *delivery, Folder(spark, str(tmp_path / "it's undisturbed")), namespace
    )
    expected = collect_tables()
    with stopped_while_writing(HISTORY.dataset):
        load_database(*delivery, output, namespace)
    load_database(*delivery, output, namespace)
    assert collect_tables() == expected
    assert "/output/" in spark.table(f"{namespace}.sales_leads").inputFiles()[0]

    with stopped_while_writing(LEADS.dataset, finished=True):
        load_database(*delivery, output, namespace)
    spark.catalog.refreshTable(f"{namespace}.sales_leads")
    assert collect_tables() == expected == list(map(bag, maintain.read_tables(output)))


@pytest.mark.parametrize("first", range(3))
def test_bom_and_line_break_handling_is_independent_of_line_position(
    spark, output, first
):
    lines = [
        f"\ufeff{LEAD_LINES[0]}",
        f"\ufeff{LEAD_LINES[1]}",
        f"{LEAD_LINES[3]}\n{LEAD_LINES[4]}",
    ]
    lines += [
        f"{LEAD_LINES[4]}\r",
        'L7,"two\r\nlines 100%",2024-01-01,,,,Initial Contact,No,,,',
    ]
    rows = [("é 100%/*.csv", line) for line in lines[first:] + lines[:first]]
    archive_df = spark.createDataFrame(
        rows, "file_name STRING, line_text STRING"
    ).coalesce(1)
    result = load_leads(unpack_delivery(archive_df, output, "restored"), output)
    assert sorted(row[:2] for row in collect_tuples(result.table)) == [
        ("L1", 'Booth "A", left'),
        ("L7", "two\r\nlines 100%"),
    ]
    assert dict(collect_tuples(result.line_counts.drop("table_name"))) == {
        "skipped": 1,
        "loaded": 2,
        "invalid": 2,
    }
    assert sorted(collect_tuples(result.quarantine.select("file", "line_text"))) == [
        ("é 100%/*.csv", x) for x in lines[2:4]
    ]


def test_append_preserves_existing_rows_and_is_idempotent(
    spark, delivery, output, tmp_path
):
    def run_append():
        counts = append_deliveries(*delivery, output).collect()
        existing_key_counts = {
            row.table_name: row.line_count
            for row in counts
            if row.outcome == "key_taken"
        }
        return existing_key_counts, [
            sorted(row[0] for row in df.collect())
            for df in maintain.read_tables(output)
        ]

    maintain.seed_table(
        maintain.get_lead_table(output),
        lambda: frame(spark, LEADS, [lead("L2", "Stored")]),
    )
    maintain.seed_table(
        maintain.get_history_table(output),
        lambda: frame(spark, HISTORY, make_history_entries(("L2", 1, 0))),
    )
    maintain.refresh_monthly_trend(output)
    with stopped_while_writing("lead_stage_history/000000000001-"):
        run_append()
    expected_keys = [["L1", "L2"], [-2, -1, 1, 10]]
    assert run_append() == ({LEADS.name: 3}, expected_keys)
    assert run_append() == ({LEADS.name: 3, HISTORY.name: 3}, expected_keys)

    (tmp_path / "leads.csv").write_text(LEAD_LINES[4])
    (tmp_path / "history.csv").write_text(
        "\n".join(HISTORY_LINES[n] for n in (1, 2, 6))
    )
    assert run_append() == (
        {HISTORY.name: 1},
        [["L1", "L2", "L3"], [-3, -2, -1, 1, 10, 99]],
    )
    assert (
        maintain.read_tables(output)[0].filter("lead_id = 'L2'").first().lead_source
        == "Stored"
    )
    assert (
        sum(row.total_leads for row in maintain.refresh_monthly_trend(output).collect())
        == 3
    )
    rejected_df = output.child("quarantine").read(f"{HISTORY.name}-3").drop("file")
    assert collect_tuples(rejected_df) == [
        (HISTORY_LINES[1], "key_taken", "history_id:primary_key")
    ]


@pytest.fixture
def rows_written(monkeypatch) -> dict[str, int]:
    """Record the row count of each dataset written by `Folder.write`, keyed by path."""
    row_counts, original_write = {}, Folder.write

    def write_and_count(folder, name, *args):
        written_df = original_write(folder, name, *args)
        row_counts[folder.path(name)] = written_df.count()
        return written_df

    monkeypatch.setattr(Folder, "write", write_and_count)
    return row_counts


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_append_quarantines_key_violations_and_writes_valid_rows_once(
    spark, delivery, output, tmp_path, monkeypatch, rows_written, can_broadcast
):
    if not can_broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    valid_lines = [f"{n},L1,Qualified Lead,2,2024-03-02" for n in range(100, 150)]
    conflicting_lines = [
        "7,L1,Deal Closed,5,2024-03-09",
        "10,L9,Deal Closed,5,2024-03-09",
    ]
    (tmp_path / "history").mkdir()
    (tmp_path / "history/a.csv").write_text("\n".join(HISTORY_LINES + valid_lines))
    (tmp_path / "history/b.csv").write_text(
        "\n".join([*conflicting_lines, "-5,L1,,1,", ",L9,Deal Closed,5,2024-03-09"])
    )
    existing_ids = [7, 7, 11, None, -20]
    existing_rows = [
        make_history_entries(("L2", 1, 0))[0] | {"history_id": history_id}
        for history_id in existing_ids
    ]
    maintain.seed_table(
        maintain.get_lead_table(output),
        lambda: frame(spark, LEADS, [lead("L2"), lead("L2"), lead(None)]),
    )
    maintain.seed_table(
        maintain.get_history_table(output), lambda: frame(spark, HISTORY, existing_rows)
    )
    with written_plans() as plans:
        counts = append_deliveries(
            delivery[0], str(tmp_path / "history"), output
        ).collect()

    table_sizes = {(row.file_name.rpartition("/")[2], row.table_rows) for row in counts}
    assert table_sizes == {("leads.csv", 4), ("a.csv", 58), ("b.csv", 58)}
    appended_ids = [
        row.history_id
        for row in maintain.get_history_table(output).changes(0, 1).collect()
    ]
    assert sorted(appended_ids) == [-22, -21, 10, *range(100, 150)]
    rejected_df = (
        output.child("quarantine")
        .read(f"{HISTORY.name}-1")
        .filter("outcome != 'invalid'")
        .drop("file")
    )
    assert sorted(collect_tuples(rejected_df)) == sorted(
        [
            (line, "key_taken", "history_id:primary_key")
            for line in conflicting_lines + HISTORY_LINES[4:6]
        ]
        + [
            (line, "orphan", "lead_id:foreign_key")
            for line in (HISTORY_LINES[6], ",L9,Deal Closed,5,2024-03-09")
        ]
    )
    assert (
        sum(row_count >= len(valid_lines) for row_count in rows_written.values()) == 1
    )
    join_strategy = "BroadcastHashJoin" if can_broadcast else "SortMergeJoin"
    assert (
        re.findall(r"(\w+Join) .*ExistenceJoin", "".join(plans)) == [join_strategy] * 2
    )


@pytest.mark.parametrize(
    ("ids", "generated"),
    [(range(1, 41), 41), (range(-40, 0), 1), ([*range(40), 50, 50], 51)],
)
def test_load_generates_ids_after_max_loaded_id_and_writes_valid_rows_once(
    spark, output, tmp_path, rows_written, ids, generated
):
    valid_lines = [f"{n},L1,Qualified Lead,2,2024-03-02" for n in ids]
    conflicting_lines = [
        "70,L1,Deal Closed,5,2024-03-09",
        "70,L1,Deal Closed,5,2024-03-10",
    ]
    edge_case_lines = [
        "",
        HISTORY_LINES[2],
        "60,L9,Deal Closed,5,2024-03-09",
        *conflicting_lines,
        "80,,Deal Closed,5,2024-03-09",
    ]
    (tmp_path / "history.csv").write_text("\n".join(valid_lines + edge_case_lines))
    leads_df = frame(spark, LEADS, [lead("L1"), lead("L1"), lead(None)])
    with written_plans() as plans:
        result = load_history(str(tmp_path / "history.csv"), output, leads_df)

    assert sorted(row.history_id for row in result.table.collect()) == sorted(
        {*ids, generated}
    )
    assert result.line_counts.columns == ["table_name", "outcome", "line_count"]
    assert sum(row.line_count for row in result.line_counts.collect()) == len(
        valid_lines + edge_case_lines
    )
    assert (
        sum(row_count > 2 * len(edge_case_lines) for row_count in rows_written.values())
        == 1
    )
    assert (
        sum(
            "partial_sum(lines" in plan and "partial_max(history_id" in plan
            for plan in plans
        )
        == 1
    )
