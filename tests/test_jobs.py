"""Test batch job outputs, reruns and recovery from interrupted runs."""

from __future__ import annotations

import csv
from collections import Counter
from pathlib import Path

import pytest

from leadfunnel.operators.cleaning import clean_leads
from leadfunnel.operators.views import ALL_VIEWS
from leadfunnel.plans import prepare, publish
from leadfunnel.plans.analyse import run_analysis
from leadfunnel.plans.end_to_end import raw_to_dashboard
from leadfunnel.plans.validate import validate
from leadfunnel.queries import all_queries
from leadfunnel.queries.quality import REPORTING_PERIOD
from leadfunnel.queries.reporting import RAW_TO_DASHBOARD_SQL
from leadfunnel.schema import EVENTS, HISTORY, LEADS, RAW_LEADS
from leadfunnel.sources import scratch
from leadfunnel.sources.tables import (
    read_events,
    read_history,
    read_leads,
    read_raw_leads,
    get_table_sql_reference,
)
from tests.comparison import assert_matches_sql, bag, get_reference_sql, collect_tuples
from tests.faults import stopped_while_writing
from tests.rows import (
    add_file,
    day,
    make_history_entries,
    make_event,
    frame,
    lead,
    minute,
)

QUERIES = all_queries()


@pytest.fixture
def odd_tables(spark, odd_dir):
    return read_leads(spark, str(odd_dir)), read_history(spark, str(odd_dir))


@pytest.fixture
def sound_tables(spark):
    return frame(spark, LEADS, [lead("L1")]), frame(
        spark, HISTORY, make_history_entries(("L1", 1, 0))
    )


def assert_csv_matches(csv_dir: Path, expected_df) -> None:
    actual_rows = Counter()
    for path in csv_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == expected_df.columns
        actual_rows.update(map(tuple, records))
    assert actual_rows == Counter(
        tuple("" if value is None else str(value) for value in row)
        for row in expected_df.collect()
    )


def test_export_cleaned_leads_overwrites_csv_with_cleaned_rows(
    spark, odd_dir, output, tmp_path
):
    prepare.export_cleaned_leads(frame(spark, RAW_LEADS, [lead("EARLIER")]), output)
    cleaned_df = prepare.export_cleaned_leads(
        read_raw_leads(spark, str(odd_dir)), output
    )
    assert_csv_matches(tmp_path / "output" / "cleaned_leads", cleaned_df)


def test_clean_leads_is_idempotent(spark, odd_dir):
    cleaned_df = clean_leads(read_raw_leads(spark, str(odd_dir)))
    assert bag(clean_leads(cleaned_df)) == bag(cleaned_df)


def test_export_stage_history_writes_rebuilt_history_to_csv(
    spark, odd_dir, output, tmp_path
):
    raw_df = read_raw_leads(spark, str(odd_dir))
    events_df = read_events(spark, str(odd_dir))
    assert_csv_matches(
        tmp_path / "output" / "stage_history",
        prepare.export_stage_history(raw_df, events_df, output),
    )


def test_non_monotonic_funnel_is_rejected(spark):
    history_df = frame(
        spark, HISTORY, make_history_entries(("L1", 1, 0), ("L1", 2, 1), ("L2", 2, 1))
    )
    with pytest.raises(ValueError, match="Qualified Lead has 2 rows"):
        prepare.validate_funnel_monotonicity(history_df)


def test_reports_match_reference_sql_and_are_overwritten_on_rerun(
    odd_dir, odd_tables, sound_tables, output
):
    run_analysis(*sound_tables, output)
    run_analysis(*odd_tables, output)
    report_names = set(output.names()) - {"headlines"}
    assert len(report_names) == 21
    for name in report_names:
        assert_matches_sql(output.read(name), get_reference_sql(QUERIES[name]), odd_dir)


def test_validate_writes_findings_and_clears_them_when_all_checks_pass(
    odd_dir, odd_tables, sound_tables, output
):
    def count_findings() -> Counter:
        findings = output.child("findings")
        flagged_leads = findings.read(
            "leads", "lead_id STRING, check_name STRING"
        ).collect()
        other_counts = {
            name: findings.read(name).count()
            for name in findings.names()
            if name != "leads"
        }
        return Counter(row.check_name for row in flagged_leads) + Counter(other_counts)

    report_df = validate(*odd_tables, output, REPORTING_PERIOD)
    assert count_findings() == dict(
        collect_tuples(report_df.filter("NOT passed").drop("passed"))
    )
    profile = output.child("profile")
    assert len(profile.names()) == 6
    for name in profile.names():
        assert_matches_sql(
            profile.read(name), get_reference_sql(QUERIES[name]), odd_dir
        )

    assert [
        row.passed
        for row in validate(*sound_tables, output, REPORTING_PERIOD).collect()
    ] == [True] * 11
    assert not count_findings()


@pytest.mark.parametrize(
    "name",
    [
        "assign_history_ids",
        "build_stage_history",
        "load_leads_csv",
        "analysis_report",
        "raw_to_dashboard",
    ],
)
def test_completed_job_leaves_only_its_output_directory(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    # Redirect the shared scratch directory, which other sessions may be using. Disable Spark checkpoints, which would also outlive the job.
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", None)
    QUERIES[name](spark, str(odd_dir))
    assert len(list(tmp_path.glob("*/*"))) == 1


def test_extracts_are_partitioned_by_panel_and_overwritten_on_rerun(
    odd_tables, sound_tables, output
):
    publish.write_dashboard_extracts(*odd_tables, output)
    publish.write_dashboard_extracts(*sound_tables, output)
    extracts = output.child("extracts")
    assert len(extracts.names()) == 7
    assert collect_tuples(extracts.read("panel=funnel")) == [
        ("Initial Contact", "reached", 1)
    ]


def test_saved_tables_round_trip_through_catalog(
    spark, odd_tables, sound_tables, output, namespace
):
    for tables in (sound_tables, odd_tables):
        publish.save_tables(*tables, output, namespace).collect()
    for spec, expected_df in zip((LEADS, HISTORY), odd_tables):
        assert bag(spark.table(f"{namespace}.{spec.name}")) == bag(expected_df)


def test_views_reflect_source_table_changes_and_can_be_republished(
    spark, odd_dir, tmp_path
):
    add_file(tmp_path, LEADS, [lead("L1")])
    add_file(tmp_path, HISTORY, make_history_entries(("L1", 1, 0)))
    for data_dir in (odd_dir, tmp_path):
        publish.publish_views(
            spark,
            *(
                get_table_sql_reference(spark, str(data_dir), spec)
                for spec in (LEADS, HISTORY)
            ),
        )
    assert {row.lead_total for row in publish.view_inventory(spark).collect()} == {1}
    add_file(tmp_path, LEADS, [lead("L2")])
    add_file(tmp_path, HISTORY, make_history_entries(("L2", 1, 0)))
    assert {row.lead_total for row in publish.view_inventory(spark).collect()} == {2}


@pytest.mark.parametrize("name", ["vw_dropoff", "funnel_monotonicity"])
def test_stages_are_sorted_by_stage_order_then_name(spark, odd_dir, name):
    stages = [
        (row.stage_order, row.stage)
        for row in QUERIES[name](spark, str(odd_dir)).collect()
    ]
    assert len(stages) > 10 and stages == sorted(stages)


def test_interrupted_run_resumes_and_skips_completed_steps(
    spark, odd_dir, tmp_path, namespace
):
    with stopped_while_writing(HISTORY.dataset):
        raw_to_dashboard(spark, str(odd_dir), str(tmp_path), namespace)
    completed_paths = {
        path
        for name in ("screened_leads", "quarantine", LEADS.dataset)
        for path in tmp_path.glob(f"{name}/*")
    }

    assert_matches_sql(
        raw_to_dashboard(spark, str(odd_dir), str(tmp_path), namespace),
        RAW_TO_DASHBOARD_SQL,
        odd_dir,
    )
    assert completed_paths and all(path.exists() for path in completed_paths)
    history_df = spark.table(f"{namespace}.{HISTORY.name}")
    assert history_df.count() == history_df.select("history_id").distinct().count() > 0
    assert (
        history_df.count() == history_df.select("lead_id", "stage").distinct().count()
    )
    for view in ALL_VIEWS:
        assert_matches_sql(
            spark.table(f"{namespace}.{view.name}"),
            get_reference_sql(QUERIES[view.name]),
            tmp_path,
        )

    paths_before_rerun = set(tmp_path.rglob("*"))
    raw_to_dashboard(spark, str(odd_dir), str(tmp_path), namespace)
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_preexisting_tables_are_not_treated_as_completed_steps(
    spark, odd_dir, namespace
):
    paths_before = set(odd_dir.rglob("*"))
    with pytest.raises(ValueError, match="other data"):
        raw_to_dashboard(spark, str(odd_dir), str(odd_dir), namespace)
    assert set(odd_dir.rglob("*")) == paths_before


def test_stored_history_uses_deduplicated_lead_and_does_not_impute_dates(
    spark, tmp_path, output, namespace
):
    raw_leads = [
        lead("L1", sales_stage="Proposal Sent", first_contact_time=day(3)),
        lead(
            "L1",
            sales_stage="sales meeting",
            first_contact_time=day(5),
            exported_at=minute(1),
        ),
        lead("L2", first_contact_time=None),
        lead("L3", converted="Pending"),
    ]
    add_file(tmp_path, RAW_LEADS, raw_leads)
    add_file(
        tmp_path,
        EVENTS,
        [make_event("L1", "QUALIFIED LEAD", 0), make_event("L1", "Deal Closed", 0)],
    )
    raw_to_dashboard(spark, str(tmp_path), output.root, namespace)
    assert bag(
        output.read(HISTORY.dataset).select("lead_id", "stage_order", "entry_date")
    ) == Counter(
        [("L1", 1, day(3)), ("L1", 2, day(366)), ("L1", 3, None), ("L2", 1, None)]
    )
    assert collect_tuples(output.read("quarantine").select("lead_id", "reason")) == [
        ("L3", "converted:enum")
    ]
    findings_df = output.read("history_findings").drop("stage", "entry_date")
    assert bag(findings_df) == Counter(
        [("L1", 3, day(366), "not_null"), ("L2", 1, None, "not_null")]
    )
    check_results = dict(
        collect_tuples(
            output.child("validation").read("report").select("check_name", "passed")
        )
    )
    assert (
        list(check_results.values()) == [True] * 10
        and "outside_period" not in check_results
    )

    add_file(tmp_path, RAW_LEADS, [lead("L4")])
    with pytest.raises(ValueError, match="other input"):
        raw_to_dashboard(spark, str(tmp_path), output.root, namespace)
