"""Test each CLI command against a small synthetic dataset."""

from __future__ import annotations

import pytest

from leadfunnel.cli import main
from leadfunnel.queries import all_queries
from leadfunnel.schema import EVENTS, HISTORY, LEADS, RAW_LEADS
from tests.rows import add_file, make_history_entries, make_event, lead


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("data")
    add_file(data_dir, LEADS, [lead("L1")])
    add_file(data_dir, HISTORY, make_history_entries(("L1", 1, 0)))
    add_file(data_dir, RAW_LEADS, [lead("L2", "paid ads")])
    add_file(data_dir, EVENTS, [make_event("L2", "Initial Contact", 0)])
    return ["--data", str(data_dir)]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_prints_and_saves_result(data, output, capsys):
    assert main(["query", "distinct_sources", *data, "--save-to", output.root]) == 0
    assert "Referral" in capsys.readouterr().out and output.has("distinct_sources")


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("prepare", "stage_history"),
        ("analyse", "headlines"),
        ("extracts", "extracts"),
        ("raw-to-dashboard", "validation"),
        ("train --holdout-from 2024-10-01", "deal_value"),
        ("stream clean-leads", "cleaned_leads"),
        ("stream funnel", "funnel"),
        ("compact clean-leads", "median_hours"),
    ],
)
def test_job_writes_to_output_directory(data, output, command, written):
    assert main([*command.split(), *data, "--output", output.root]) == 0
    assert written in output.names()


@pytest.mark.parametrize(("year", "exit_code"), [(2024, 0), (2023, 1)])
def test_validate_exit_code_reflects_check_results(data, output, year, exit_code):
    period_args = ["--period", f"{year}-01-01", f"{year}-12-31"]
    assert main(["validate", *data, "--output", output.root, *period_args]) == exit_code


def test_loaded_files_can_be_published(spark, tmp_path, output, namespace):
    leads_path = tmp_path / "leads.csv"
    history_path = tmp_path / "history.csv"
    leads_path.write_text("L1,Referral,2024-01-01,,,,Initial Contact,No,,,\n")
    history_path.write_text(",L1,Initial Contact,1,2024-01-01\n")
    file_args = ["--leads", str(leads_path), "--history", str(history_path)]
    assert (
        main(["load", *file_args, "--output", output.root, "--namespace", namespace])
        == 0
    )
    assert main(["publish", "--namespace", namespace]) == 0
    assert (
        spark.newSession()
        .sql(f"SELECT leads_reached FROM {namespace}.vw_funnel")
        .first()[0]
        == 1
    )


def test_reports_read_store_after_nightly_load_and_csv_append(
    spark, data, tmp_path, output, namespace
):
    leads_path = tmp_path / "leads.csv"
    history_path = tmp_path / "history.csv"
    store_dir = str(tmp_path / "store")
    leads_path.write_text("L3,Referral,2024-01-01,,,,Initial Contact,No,,,\n")
    history_path.write_text(",L3,Initial Contact,1,2024-01-01\n")
    store_args = [*data, "--output", store_dir, "--store-namespace", namespace]
    assert main(["nightly", *store_args]) == 0
    assert (
        main(
            [
                "append",
                "--leads",
                str(leads_path),
                "--history",
                str(history_path),
                *store_args,
            ]
        )
        == 0
    )
    assert spark.sql(f"SELECT leads_reached FROM {namespace}.vw_funnel").first()[0] == 3
    assert main(["extracts", "--data", store_dir, "--output", output.root]) == 0
    assert (
        output.read("extracts")
        .filter("panel = 'kpi' AND measure = 'leads'")
        .first()
        .value
        == 3
    )
