"""Tests that streams match batch results across micro-batch splits, restarts, replays and crashes between writes.

All invoices and model responses are synthetic.
"""

import datetime
import json
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.brute_force import BRUTE_FORCE
from tests.brute_force.curation import get_active_config
from tests.brute_force.values import sort_rows, select_columns
from tests.support import (
    assert_same_rows,
    crash_after_writes,
    collect_rows,
    run_sql,
    table_rows,
    write_table,
)
from wattledger.jobs.intake import build_stub_model
from wattledger.models import offline_model
from wattledger.plans import intake as intake_queries
from wattledger.plans import streams
from wattledger.plans.catalog import load_sql_statements
from wattledger.scratch import shared_folder
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import table_path
from wattledger.streaming import extraction, intake, latency, records
from wattledger.streaming.runner import TriggerConfig

PARTS = 4
NOON = datetime.datetime(2025, 5, 1, 12)


class StreamCase(NamedTuple):
    start: Callable
    inputs: list[str]
    read: Callable


def table(name: str) -> Callable:
    return lambda spark, output: open_output_table(spark, output, name).read()


STREAMS = {
    "stream_curate_invoices": StreamCase(
        intake.curate, ["model_responses"], intake.read_curated
    ),
    "stream_daily_outcomes": StreamCase(
        intake.count_outcomes, ["model_responses"], table("daily_outcomes")
    ),
    "stream_arrivals": StreamCase(
        intake.register_arrivals, ["arrival_events"], table("arrival_register")
    ),
    "stream_upload_latency": StreamCase(
        latency.match_answers,
        ["raw_documents", "model_responses"],
        latency.read_latencies,
    ),
    "stream_upsert_invoice_store": StreamCase(
        records.upsert, ["invoice_writes"], table("invoices")
    ),
    "stream_stats": StreamCase(
        records.keep_figures, ["invoice_writes"], records.read_figures
    ),
    "stream_pue_breaches": StreamCase(
        records.alert_on_pue, ["invoice_writes"], table("pue_alerts")
    ),
}


def uncommit_last_batch(output: str) -> None:
    """Delete the last checkpoint commit to simulate a crash after a batch's writes but before its commit."""
    last_commit = max(
        Path(output).glob("checkpoints/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_restarts_replays_and_crashes(
    spark, awkward_dir, tmp_path, name
):
    stream = STREAMS[name]
    output = str(tmp_path / "output")
    input_paths = [str(tmp_path / source) for source in stream.inputs]
    if stream.start is intake.curate:
        input_paths.append(table_path(awkward_dir, "config_versions"))

    def write_parts_and_run(*parts: int) -> None:
        for source in stream.inputs:
            for part in parts:
                write_table(
                    tmp_path / source / f"{part}.parquet",
                    source,
                    table_rows(awkward_dir, source)[part::PARTS],
                )
        stream.start(
            spark, *input_paths, output, pace=TriggerConfig(files_per_batch=1)
        ).awaitTermination()

    write_parts_and_run(0, 1)
    with crash_after_writes(1), pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        write_parts_and_run(2)
    write_parts_and_run()
    uncommit_last_batch(output)
    write_parts_and_run(3)

    statement = load_sql_statements().get(name)
    expected = (
        run_sql(awkward_dir, statement) if statement else BRUTE_FORCE[name](awkward_dir)
    )
    assert_same_rows(stream.read(spark, output).select(*expected[0]), expected)
    if stream.inputs == ["model_responses"]:
        quarantined = BRUTE_FORCE["quarantine_responses"](awkward_dir)
        assert_same_rows(
            table("quarantine")(spark, output).select(*quarantined[0]), quarantined
        )
    if stream.start is intake.count_outcomes:
        reports = collect_rows(table("batch_reports")(spark, output))
        assert sorted(report["batch_id"] for report in reports) == list(range(PARTS))
        assert sum(report["failed_count"] for report in reports) == len(quarantined)


def deploy_config(
    config_dir: Path, config_id: int, deployed_at: datetime.datetime, euro_rate: float
) -> None:
    content = json.dumps(
        {"bedrock_model_id": "reader", "usd_exchange_rates": {"EUR": euro_rate}}
    )
    deployment = {
        "config_id": config_id,
        "deployed_at": deployed_at,
        "content": content,
    }
    write_table(config_dir / f"{config_id}.parquet", "config_versions", [deployment])


def test_running_stream_picks_up_new_exchange_rates(spark, tmp_path):
    response_dir = tmp_path / "answers"
    config_dir = tmp_path / "configs"
    output = str(tmp_path / "output")

    def write_config_and_response(number: int, euro_rate: float) -> None:
        timestamp = NOON + datetime.timedelta(hours=number)
        deploy_config(config_dir, number, timestamp, euro_rate)
        fields = {
            "vendor": "A",
            "invoice_date": "1/5/25",
            "currency": "EUR",
            "total_amount": 8,
        }
        text = json.dumps(fields | {"invoice_number": number})
        response = {
            "response_id": number,
            "started_at": timestamp,
            "responded_at": timestamp,
            "raw_response": text,
        }
        staging_path = Path(
            write_table(response_dir / f".{number}", "model_responses", [response])
        )
        staging_path.rename(response_dir / f"{number}.parquet")

    write_config_and_response(1, 0.8)
    query = intake.curate(
        spark,
        str(response_dir),
        str(config_dir),
        output,
        TriggerConfig(interval_seconds=1),
    )
    try:
        query.processAllAvailable()
        write_config_and_response(2, 0.5)
        query.processAllAvailable()
    finally:
        query.stop()
    amounts_df = intake.read_curated(spark, output).select(
        "record_key", "total_amount_usd"
    )
    assert dict(amounts_df.collect()) == {"1": 10, "2": 16}


def make_invoice_text(number: object, total: float) -> str:
    return f"Acme\nInvoice No: {number}\nDate: 1/5/25\nTotal: {total}"


def read_invoice_totals(spark, output: str) -> dict[str, float]:
    return dict(
        table("invoices")(spark, output).select("record_key", "total_amount").collect()
    )


@pytest.fixture
def landing(tmp_path):
    deploy_config(tmp_path / "configs", 1, datetime.datetime(2001, 1, 1), 0.8)
    (tmp_path / "bills/raw/invoices").mkdir(parents=True)
    return tmp_path / "bills/raw/invoices"


def test_ingests_every_upload_and_skips_model_calls_on_replay(spark, tmp_path, landing):
    output = f"{tmp_path}/bills/ledger"

    def run_stream(model_factory) -> None:
        intake.ingest(
            spark, f"{tmp_path}/bills", f"{tmp_path}/configs", output, model_factory
        ).awaitTermination()

    uploads = {
        "invoice.pdf": make_invoice_text(1, 10),
        "_scan.pdf": make_invoice_text(2, 20),
        ".a.pdf": make_invoice_text(3, 30),
    }
    for name, text in (
        uploads | {"letter.pdf": "Dear customer", "empty.pdf": ""}
    ).items():
        (landing / name).write_text(text)
    run_stream(offline_model)
    (landing / "corrected.pdf").write_text(make_invoice_text(1, 12))
    (landing / "invoice.pdf").write_text(make_invoice_text(4, 40))
    with crash_after_writes(1), pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        run_stream(offline_model)
    scratch_paths = set(Path(shared_folder(spark)).glob("*/*"))
    for _ in range(2):
        run_stream(lambda: lambda request: "called again")
    assert set(Path(shared_folder(spark)).glob("*/*")) == scratch_paths

    assert read_invoice_totals(spark, output) == {"1": 12, "2": 20, "3": 30, "4": 40}
    quarantined_files = {
        row.source_file for row in table("quarantine")(spark, output).collect()
    }
    assert quarantined_files == {
        "s3://bills/raw/invoices/letter.pdf",
        "s3://bills/raw/invoices/empty.pdf",
    }


def test_notifications_trigger_extraction_of_referenced_files(spark, tmp_path, landing):
    output = f"{tmp_path}/output"
    input_paths = [f"{tmp_path}/{name}" for name in ("events", "bills", "configs")]

    def notify_and_run(event_id: int, *names: str, bucket: str = "bills") -> None:
        entries = [
            {
                "s3": {
                    "bucket": {"name": bucket},
                    "object": {"key": f"raw/invoices/{name}"},
                }
            }
            for name in names
        ]
        event = {
            "event_id": event_id,
            "sent_at": NOON,
            "payload": json.dumps({"Records": entries}),
        }
        write_table(
            tmp_path / f"events/{event_id}.parquet", "arrival_events", [event, event]
        )
        extraction.extract_arrivals(
            spark, *input_paths, output, offline_model
        ).awaitTermination()

    for number, name in enumerate(
        ["my bill.pdf", "unannounced.pdf", "../outside.pdf"], start=1
    ):
        (landing / name).write_text(make_invoice_text(number, 10))
    missing = ["gone.pdf", "../outside.pdf", "x" * 300 + ".pdf"]
    notify_and_run(1, "my+bill.pdf", *missing)
    (landing / "my bill.pdf").write_text(make_invoice_text(4, 40))
    notify_and_run(2, "my%20bill.pdf")
    notify_and_run(3, "unannounced.pdf", bucket="another")

    assert read_invoice_totals(spark, output) == {"1": 10, "4": 40}
    errors_df = (
        extraction.read_outcomes(spark, output)
        .dropna(subset="error")
        .select("object_key", "error")
    )
    assert dict(errors_df.collect()) == {
        f"raw/invoices/{name}": "not_found" for name in [*missing, "unannounced.pdf"]
    }
    assert dict(
        table("notification_reports")(spark, output)
        .select("event_id", "message")
        .collect()
    ) == {
        1: "3 of 4 record(s) failed",
        2: "Successfully processed 1 invoice(s)",
        3: "1 of 1 record(s) failed",
    }


def test_extract_arrivals_resumes_without_repeating_model_calls(
    spark, sample_dir, tmp_path
):
    events = table_rows(sample_dir, "arrival_events")
    output = str(tmp_path / "output")
    input_paths = f"{tmp_path}/events", *[
        table_path(sample_dir, name) for name in ("raw_documents", "config_versions")
    ]

    def run_stream(model_factory) -> None:
        extraction.extract_arrivals(
            spark, *input_paths, output, model_factory
        ).awaitTermination()

    write_table(tmp_path / "events/0.parquet", "arrival_events", events[::2])
    with crash_after_writes(2), pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        run_stream(build_stub_model(spark, sample_dir))
    run_stream(lambda: lambda request: "called again")
    uncommit_last_batch(output)
    write_table(tmp_path / "events/1.parquet", "arrival_events", events[1::2])
    run_stream(build_stub_model(spark, sample_dir))

    outcomes_df = extraction.read_outcomes(spark, output)
    expected = BRUTE_FORCE["stream_extract_arrivals"](sample_dir)
    assert_same_rows(outcomes_df, expected)
    columns = ("record_key", "bedrock_model_used", "total_amount_usd")
    expected_invoices = [
        select_columns(row, *columns, write_id="event_id")
        for row in expected
        if row["is_stored"]
    ]
    assert_same_rows(
        table("invoices")(spark, output).select(*columns, "write_id"), expected_invoices
    )
    assert table("notification_reports")(spark, output).count() == len(
        {event["event_id"] for event in events}
    )


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_keeps_latest_upload_with_config_active_at_upload_time(
    spark, sample_dir, tmp_path, files_per_batch
):
    documents = table_rows(sample_dir, "raw_documents")
    output = str(tmp_path / "output")
    for part in range(3):
        write_table(
            tmp_path / f"documents/{part}.parquet", "raw_documents", documents[part::3]
        )

    def create_model():
        fields = {"invoice_date": "1/5/25", "currency": "EUR", "total_amount": 8}
        return lambda req: json.dumps(
            fields | {"vendor": req.model_id, "invoice_number": len(req.content or "")}
        )

    paths = f"{tmp_path}/documents", table_path(sample_dir, "config_versions"), output
    intake.ingest(
        spark, *paths, create_model, pace=TriggerConfig(files_per_batch=files_per_batch)
    ).awaitTermination()

    ready = {
        row["document_id"]
        for row in BRUTE_FORCE["build_model_requests"](sample_dir)
        if row["status"] == "ready"
    }
    expected = {}
    for upload in sort_rows(
        [row for row in documents if row["document_id"] in ready],
        "uploaded_at",
        "document_id",
    ):
        config = get_active_config(sample_dir, upload["uploaded_at"])
        rate = config["rates"].get("EUR", 0)
        settings = (
            config["config_id"],
            config["model_id"],
            config["model_id"],
            rate if rate > 0 else None,
        )
        expected[str(len(upload["page_text"] or ""))] = (
            upload["document_id"],
            *settings,
        )
    columns = (
        "record_key",
        "write_id",
        "config_id",
        "vendor",
        "bedrock_model_used",
        "usd_rate",
    )
    assert {
        row[0]: row[1:]
        for row in table("invoices")(spark, output).select(*columns).collect()
    } == expected
    assert len(expected) < len(ready) / 2


@pytest.mark.parametrize("name", ["stream_stats", "stream_upload_latency"])
def test_small_batch_updates_state_incrementally(spark, sample_dir, tmp_path, name):
    stream = STREAMS[name]
    output = str(tmp_path / "output")

    def write_slice_and_run(filename: str, row_slice: slice):
        for source in stream.inputs:
            write_table(
                tmp_path / source / filename,
                source,
                table_rows(sample_dir, source)[row_slice],
            )
        query = stream.start(
            spark, *[str(tmp_path / source) for source in stream.inputs], output
        )
        query.awaitTermination()
        return query.lastProgress

    write_slice_and_run("history.parquet", slice(3, None))
    with mock.patch.object(
        DataFrameReader, "parquet", side_effect=AssertionError("a table was read")
    ):
        [state] = write_slice_and_run("late.parquet", slice(3)).stateOperators
    assert state.numRowsUpdated < state.numRowsTotal / 100
    expected = run_sql(sample_dir, load_sql_statements()[name])
    assert_same_rows(stream.read(spark, output), expected)


def test_redelivered_rows_are_deduplicated_before_shuffle_and_stored_once_in_state(
    spark, tmp_path
):
    events = [
        {"event_id": min(number, 9), "sent_at": NOON, "payload": "{}"}
        for number in range(5000)
    ]
    source = write_table(tmp_path / "events.parquet", "arrival_events", events)
    query = intake.register_arrivals(spark, source, str(tmp_path / "output"))
    query.awaitTermination()
    [state] = [
        state
        for state in query.lastProgress.stateOperators
        if state.operatorName == "dedupe"
    ]
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        10,
        0,
    )


def test_stream_and_batch_send_same_documents_to_model(spark, data_dir):
    batch = collect_rows(
        intake_queries.extract_with_model(spark, data_dir).select(
            "document_id", "model_id", "error"
        )
    )
    requests = BRUTE_FORCE["build_model_requests"](data_dir)
    assert sorted(row["document_id"] for row in batch) == sorted(
        request["document_id"] for request in requests
    )
    assert_same_rows(
        streams.stream_ingest(spark, data_dir).select(
            "document_id", "model_id", "error"
        ),
        batch,
    )


def test_stream_rejects_output_path_inside_input(spark, tmp_path):
    with pytest.raises(ValueError, match="lies inside the input"):
        records.upsert(spark, str(tmp_path), str(tmp_path / "store"))
