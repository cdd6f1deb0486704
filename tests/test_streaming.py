"""Tests for streaming jobs across multiple micro-batches, including late data, crashes and restarts."""

from __future__ import annotations

import random
import re

import pytest

from leadfunnel.queries import streams
from leadfunnel.schema import EVENTS, LEAD_GENERATED, LEADS, RAW_LEADS
from leadfunnel.sources.tables import read_leads, stream_table
from leadfunnel.streaming.alerts import ResponseAlerts
from leadfunnel.streaming.feed import CurrentStage, HourlyLeadVolume, LiveFunnel
from leadfunnel.streaming.leads import CleanLeads, SourcePerformance
from tests.comparison import assert_matches_sql, collect_tuples
from tests.faults import stopped_while_writing
from tests.odd_tables import generate_edge_case_tables
from tests.rows import add_file, make_event, frame, lead

JOBS = {
    CleanLeads: (RAW_LEADS, streams.STREAM_CLEAN_LEADS_SQL),
    SourcePerformance: (LEADS, streams.STREAM_SOURCE_PERFORMANCE_SQL),
    LiveFunnel: (EVENTS, streams.STREAM_FUNNEL_DROPOFF_SQL),
    HourlyLeadVolume: (EVENTS, streams.STREAM_HOURLY_LEAD_VOLUME_SQL),
    CurrentStage: (EVENTS, streams.STREAM_CURRENT_STAGE_SQL),
    ResponseAlerts: (EVENTS, streams.STREAM_SLA_ALERTS_SQL),
}


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("job_type", JOBS)
def test_results_match_reference_sql_after_out_of_order_batches_and_crashes(
    spark, odd_dir, tmp_path, output, job_type
):
    table, reference_sql = JOBS[job_type]
    rows = generate_edge_case_tables()[table.name]
    random.Random(5).shuffle(rows)

    def run_job():
        job = (
            CleanLeads(output, read_leads(spark, str(odd_dir)))
            if job_type is CleanLeads
            else job_type(output)
        )
        job.compact()
        return job.catch_up(
            stream_table(spark, str(tmp_path), table, files_per_batch=1)
        )

    for batch_index in range(3):
        add_file(tmp_path, table, rows[batch_index::4])
    with stopped_while_writing("000000000001-"):
        run_job()
    with stopped_while_writing("000000000002-", finished=True):
        run_job()
    run_job()
    add_file(tmp_path, table, rows[3::4])
    assert_matches_sql(run_job(), reference_sql, odd_dir)


def test_running_stream_creates_updates_and_retracts_alerts(spark, tmp_path, output):
    job = ResponseAlerts(output)
    add_file(
        tmp_path, EVENTS, [make_event(lead_id, LEAD_GENERATED, 0) for lead_id in "AB"]
    )
    query = job.start(
        stream_table(spark, str(tmp_path), EVENTS), interval="100 milliseconds"
    )

    def process_and_get_alerts(*events):
        add_file(tmp_path, EVENTS, events)
        query.processAllAvailable()
        return sorted(
            collect_tuples(job.result().select("lead_id", "status", "minutes_waited"))
        )

    try:
        assert process_and_get_alerts(make_event("C", "Deal Closed", 60)) == []
        assert process_and_get_alerts(make_event("C", "Deal Closed", None)) == []
        assert process_and_get_alerts(make_event(None, None, 61)) == [
            ("A", "uncontacted", None),
            ("B", "uncontacted", None),
        ]
        contact_events = make_event("A", "Initial Contact", 60), make_event(
            "B", "Initial Contact", 90.9
        )
        assert process_and_get_alerts(*contact_events) == [("B", "late", 90)]
        assert process_and_get_alerts(
            make_event("A", LEAD_GENERATED, -1), make_event("B", "Initial Contact", -5)
        ) == [("A", "late", 61)]
    finally:
        query.stop()


def test_batch_upserts_only_hours_with_new_leads(spark, tmp_path, output):
    job = HourlyLeadVolume(output)
    for batch in ([("A", 0), ("B", 70)], [("A", 30), ("C", 80)]):
        add_file(
            tmp_path,
            EVENTS,
            [
                make_event(lead_id, LEAD_GENERATED, minutes)
                for lead_id, minutes in batch
            ],
        )
        result_df = job.catch_up(stream_table(spark, str(tmp_path), EVENTS))
    assert collect_tuples(result_df.orderBy("hour_start").select("leads")) == [
        (1,),
        (2,),
    ]
    assert job.table.folder.read(job.table.folder.names()[-1]).count() == 1


@pytest.mark.parametrize("ms_earlier", [0, 1])
@pytest.mark.parametrize(
    ("job_type", "count"), [(LiveFunnel, "leads_reached"), (HourlyLeadVolume, "leads")]
)
def test_deduplicates_events_when_clock_moves_backwards(
    spark, tmp_path, output, job_type, count, ms_earlier
):
    def run_job():
        return job_type(output).catch_up(stream_table(spark, str(tmp_path), EVENTS))

    event = make_event("A", LEAD_GENERATED, 0)
    add_file(tmp_path, EVENTS, [event])
    run_job()
    add_file(
        tmp_path,
        EVENTS,
        [event, event | {"event_id": 2}, make_event("B", LEAD_GENERATED, 0)],
    )
    with stopped_while_writing("000000000001-"):
        run_job()
    # Spark replays the uncommitted batch with the timestamp in its offset log entry, so backdate that timestamp.
    offsets_dir = tmp_path / "output" / "_checkpoint" / "offsets"
    timestamp_pattern = r'(?<="batchTimestampMs":)\d+'
    first_batch_ms = int(
        re.search(timestamp_pattern, (offsets_dir / "0").read_text())[0]
    )
    (offsets_dir / "1").write_text(
        re.sub(
            timestamp_pattern,
            str(first_batch_ms - ms_earlier),
            (offsets_dir / "1").read_text(),
        )
    )
    (offsets_dir / ".1.crc").unlink()
    assert collect_tuples(run_job().select(count)) == [(2,)]


def test_hot_key_events_are_deduplicated_per_salt_then_per_key(spark, tmp_path, output):
    add_file(
        tmp_path,
        EVENTS,
        [make_event("A", LEAD_GENERATED, 0) | {"event_id": n} for n in range(50_000)],
    )
    job = LiveFunnel(output)
    query = job.start(stream_table(spark, str(tmp_path), EVENTS))
    query.awaitTermination()
    dropped_by_key, dropped_by_salt = (
        op.customMetrics["numDroppedDuplicateRows"]
        for op in query.lastProgress.stateOperators
    )
    assert 0 < dropped_by_key < 5000 and dropped_by_key + dropped_by_salt == 49_999
    assert job.result().first().leads_reached == 1


def test_medians_persist_across_restarts_and_quarantine_records_rejection_reason(
    spark, tmp_path, output
):
    for run_index, known_hours in enumerate([3, 50]):
        add_file(tmp_path, RAW_LEADS, [lead(f"L{run_index}", hours=None), lead(None)])
        job = CleanLeads(
            output, known_leads=frame(spark, LEADS, [lead("OLD", hours=known_hours)])
        )
        cleaned_df = job.catch_up(stream_table(spark, str(tmp_path), RAW_LEADS))
    assert collect_tuples(cleaned_df.select("response_hours")) == [(3,), (3,)]
    assert (
        collect_tuples(job.quarantine.read().select("reason"))
        == [("lead_id:not_null",)] * 2
    )


def test_late_arriving_file_is_processed_regardless_of_age(spark, tmp_path, output):
    job = SourcePerformance(output)
    for age_in_days in (0, 30):
        add_file(tmp_path, LEADS, [lead(f"L{age_in_days}")], age_in_days)
        result_df = job.catch_up(stream_table(spark, str(tmp_path), LEADS))
    assert result_df.first().total_leads == 2


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, output
):
    add_file(tmp_path, EVENTS, [make_event("A", LEAD_GENERATED, 0)])
    original_conf = spark.conf.getAll
    query = CurrentStage(output).start(stream_table(spark, str(tmp_path), EVENTS))
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf
