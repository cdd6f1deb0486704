"""Run the lead-funnel queries and jobs from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.models.conversion import score_leads
from leadfunnel.models.deal_value import estimate_deal_values
from leadfunnel.plans import maintain, nightly, prepare, publish
from leadfunnel.plans.analyse import run_analysis
from leadfunnel.plans.append import append_deliveries
from leadfunnel.plans.end_to_end import raw_to_dashboard
from leadfunnel.plans.load import load_database
from leadfunnel.plans.validate import validate
from leadfunnel.queries import all_queries
from leadfunnel.schema import EVENTS, HISTORY, LEADS, RAW_LEADS
from leadfunnel.session import build_session
from leadfunnel.sources.catalog import quote_identifier
from leadfunnel.sources.folders import Folder
from leadfunnel.sources.tables import (
    read_events,
    read_leads,
    read_raw_leads,
    stream_table,
)
from leadfunnel.streaming.alerts import ResponseAlerts
from leadfunnel.streaming.feed import CurrentStage, HourlyLeadVolume, LiveFunnel
from leadfunnel.streaming.job import StreamJob
from leadfunnel.streaming.leads import CleanLeads, SourcePerformance

_MAX_DISPLAY_ROWS = 50

# Maps each streaming job name to its class and source table.
_STREAM_JOBS = {
    "clean-leads": (CleanLeads, RAW_LEADS),
    "source-performance": (SourcePerformance, LEADS),
    "funnel": (LiveFunnel, EVENTS),
    "response-alerts": (ResponseAlerts, EVENTS),
    "hourly-volume": (HourlyLeadVolume, EVENTS),
    "current-stage": (CurrentStage, EVENTS),
}

_ARGUMENTS = {
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "a query, as shown by the list command",
    },
    "job": {"choices": _STREAM_JOBS},
    "--data": {
        "required": True,
        "help": "folder with the input tables; for reports, a store will do",
    },
    "--output": {
        "required": True,
        "help": "folder to write under; give the same one to resume or replace",
    },
    "--save-to": {"help": "folder to store the whole result under, as Parquet"},
    "--leads": {"required": True, "help": "lead CSV file, or a folder of them"},
    "--history": {"required": True, "help": "history CSV file, or a folder of them"},
    "--namespace": {
        "default": "lead_funnel",
        "help": "catalog database for the tables and views",
    },
    "--store-namespace": {
        "default": "lead_store",
        "help": "catalog database for a store's tables and views",
    },
    "--period": {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST_DAY", "LAST_DAY"),
    },
    "--holdout-from": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day not to learn from",
    },
    "--interval": {
        "help": 'keep running at this interval, like "1 minute", instead of stopping once caught up'
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("leadfunnel").setLevel(logging.INFO)
    return options.run(build_session(), options) or 0


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one query and show its first rows."""
    result_df = all_queries()[options.name](spark, options.data)
    _show(
        Folder(spark, options.save_to).write(options.name, result_df)
        if options.save_to
        else result_df
    )


def _prepare(spark: SparkSession, options: Namespace) -> None:
    """Convert the raw export into cleaned lead and stage-history CSV files."""
    raw_df = read_raw_leads(spark, options.data)
    output = Folder(spark, options.output)
    prepare.export_cleaned_leads(raw_df, output)
    prepare.export_stage_history(raw_df, read_events(spark, options.data), output)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load lead and history CSV files into catalog tables."""
    _show(
        load_database(
            options.leads,
            options.history,
            Folder(spark, options.output),
            options.namespace,
        )
    )


def _validate(spark: SparkSession, options: Namespace) -> int:
    """Validate the stored tables, and exit with code 1 if any check fails."""
    report_df = validate(
        *_read_stored_tables(spark, options),
        Folder(spark, options.output),
        options.period,
    )
    _show(report_df)
    return 0 if report_df.filter("NOT passed").isEmpty() else 1


def _run_reports(spark: SparkSession, options: Namespace) -> None:
    """Write all business reports and show the headline metrics."""
    _show(
        run_analysis(
            *_read_stored_tables(spark, options), Folder(spark, options.output)
        )
    )


def _build_extracts(spark: SparkSession, options: Namespace) -> None:
    """Write the data extracts for the dashboard panels."""
    publish.write_dashboard_extracts(
        *_read_stored_tables(spark, options), Folder(spark, options.output)
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the reporting views over a namespace's tables."""
    table_names = (
        quote_identifier(options.namespace, spec.name) for spec in (LEADS, HISTORY)
    )
    publish.publish_views(spark, *table_names, options.namespace)
    _show(publish.view_inventory(spark, options.namespace))


def _run_pipeline(spark: SparkSession, options: Namespace) -> None:
    """Clean, load, validate and publish a raw export."""
    scorecard_df = raw_to_dashboard(
        spark, options.data, options.output, options.namespace, options.period
    )
    _show(scorecard_df.orderBy("total_leads", ascending=False))


def _run_nightly(spark: SparkSession, options: Namespace) -> None:
    """Merge the raw export and event feed into a store seeded from the stored tables, and publish its reports."""
    store = Folder(spark, options.output)
    maintain.seed_store(store, options.data)
    nightly.publish_store(store, options.store_namespace)
    raw_df = read_raw_leads(spark, options.data)
    events_df = read_events(spark, options.data)
    _show(
        nightly.nightly_refresh(
            raw_df, events_df, store, options.store_namespace, options.period
        )
    )


def _append(spark: SparkSession, options: Namespace) -> None:
    """Append lead and history CSV files to a store seeded from the stored tables."""
    store = Folder(spark, options.output)
    maintain.seed_store(store, options.data)
    _show(append_deliveries(options.leads, options.history, store))
    nightly.publish_store(store, options.store_namespace)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Fit the conversion and deal-value models, write their predictions and show their holdout metrics."""
    leads_df = read_leads(spark, options.data)
    for name, predict in {
        "conversion": score_leads,
        "deal_value": estimate_deal_values,
    }.items():
        output = Folder(spark, options.output).child(name)
        output.write("predictions", predict(leads_df, options.holdout_from, output))
        _show(output.read("quality"))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job, (_, source_table) = (
        _create_stream_job(spark, options),
        _STREAM_JOBS[options.job],
    )
    job.start(
        stream_table(spark, options.data, source_table), options.interval
    ).awaitTermination()
    _show(job.result())


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a streaming job's tables if enough changes have accumulated. Safe to use while the job is running."""
    _create_stream_job(spark, options).compact()


_COMMANDS = {
    "query": (_query, "name --data --save-to"),
    "prepare": (_prepare, "--data --output"),
    "load": (_load, "--leads --history --output --namespace"),
    "validate": (_validate, "--data --output --period"),
    "analyse": (_run_reports, "--data --output"),
    "extracts": (_build_extracts, "--data --output"),
    "publish": (_publish, "--namespace"),
    "raw-to-dashboard": (_run_pipeline, "--data --output --namespace --period"),
    "nightly": (_run_nightly, "--data --output --store-namespace --period"),
    "append": (_append, "--leads --history --data --output --store-namespace"),
    "train": (_train, "--data --output --holdout-from"),
    "stream": (_stream, "job --data --output --interval"),
    "compact": (_compact, "job --data --output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="leadfunnel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def _create_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    (job_cls, _), output = _STREAM_JOBS[options.job], Folder(spark, options.output)
    return (
        CleanLeads(output, read_leads(spark, options.data))
        if job_cls is CleanLeads
        else job_cls(output)
    )


def _read_stored_tables(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame]:
    return maintain.read_tables(Folder(spark, options.data))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
