"""Test the output and idempotency of the batch jobs through their entry points.

The invoices, model responses and corrupt files are synthetic test data.
"""

import csv
import datetime
import json
import os
from pathlib import Path

import pytest

from tests.brute_force.intake import arrival_attempts
from tests.brute_force.store import revalue_usd
from tests.brute_force.values import group_by, get_latest_row, select_columns
from tests.support import (
    assert_same_rows,
    crash_after_writes,
    collect_rows,
    table_rows,
    write_table,
)
from wattledger import cli
from wattledger.jobs import delivery, intake, maintenance
from wattledger.models import CallPolicy
from wattledger.operators.intake import scan_documents
from wattledger.operators.reports import STANDARD_REPORTS
from wattledger.plans import reports
from wattledger.schemas import RECORD_COLUMNS
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import load, read_table, table_path

NOON = datetime.datetime(2025, 5, 1, 12)
INVOICE_TEXT = "Acme Power\nInvoice No: A/1\nDate: 3 May 2025\nTotal: $1,250.00"


@pytest.fixture
def inputs(awkward_dir):
    return lambda *names: [table_path(awkward_dir, name) for name in names]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output):
    return lambda name, *columns: collect_rows(
        open_output_table(spark, output, name).read().select(*columns or ["*"])
    )


@pytest.fixture
def configs(tmp_path):
    content = json.dumps(
        {
            "bedrock_model_id": "reader",
            "prompt_version": "v3",
            "usd_exchange_rates": {"EUR": 0.8},
        }
    )
    deployment = {
        "config_id": 1,
        "deployed_at": datetime.datetime(1999, 1, 1),
        "content": content,
    }
    return write_table(tmp_path / "configs.parquet", "config_versions", [deployment])


def test_curate_writes_complete_record_and_quarantines_invalid_response(
    spark, tmp_path, configs, output, stored
):
    payload = {
        "vendor": " Acme ",
        "invoice_number": "A/1 x",
        "invoice_date": "31.01.2025",
        "period": "Dec 2024",
    }
    payload |= {
        "currency": "eur",
        "total_amount": "1.190,10 €",
        "tax_amount": 190.1,
        "meter": {"id": 7},
    }
    payload |= {
        "total_volume_kwh": "10,000 kWh",
        "base_rate": 0.1,
        "current_pue": 1.25,
        "pue_cap": 0.9,
    }
    response = {
        "response_id": 5,
        "document_id": 1,
        "bucket_name": "bills",
        "object_key": "raw/invoices/a.pdf",
    }
    response |= {
        "started_at": NOON,
        "responded_at": NOON,
        "raw_response": f"Sure: {json.dumps(payload)}",
    }
    refusal = response | {"response_id": 6, "raw_response": "I cannot read this."}
    responses_path = write_table(
        tmp_path / "answers.parquet", "model_responses", [response, refusal]
    )
    intake.curate(spark, responses_path, configs, output)

    [record] = stored("invoices")
    expected = {
        "record_key": "A-1_x",
        "vendor": "Acme",
        "invoice_date": datetime.date(2025, 1, 31),
        "period": "2024-12",
        "total_amount_usd": 1487.63,
        "pue_cap": None,
        "data_quality_warnings": [
            "below_one:pue_cap",
            "energy_mismatch",
            "period_year",
        ],
        "processed_at": "2025-05-01T12:00:00.000000+00:00",
        "source_file": "s3://bills/raw/invoices/a.pdf",
        "bedrock_model_used": "reader",
        "extra_fields": '{"meter":{"id":7}}',
    }
    assert select_columns(record, *expected) == expected
    [rejected] = stored("quarantine", "reason", "raw_response")
    assert rejected == {"reason": "invalid_json", "raw_response": "I cannot read this."}


def test_curate_is_idempotent(spark, inputs, output, stored):
    intake.curate(spark, *inputs("model_responses", "config_versions"), output)
    before = {name: stored(name) for name in ("invoices", "quarantine")}
    intake.curate(spark, *inputs("model_responses", "config_versions"), output)
    assert len(maintenance.compact(spark, output)) == 2
    for name, rows in before.items():
        assert_same_rows(stored(name), rows)


def test_process_arrivals_exits_nonzero_on_failures_and_persists_successes(
    spark, awkward_dir, inputs, output, stored, capsys
):
    paths = inputs(
        "arrival_events", "raw_documents", "model_responses", "config_versions"
    )
    options = [
        f"--{name}={path}"
        for name, path in zip(("events", "documents", "responses", "configs"), paths)
    ]
    attempts = list(arrival_attempts(awkward_dir))
    successes = [response for outcome, response in attempts if outcome["success"]]
    latest_records = [
        get_latest_row(rows, "responded_at", "response_id")
        for rows in group_by(successes, "record_key").values()
    ]
    assert latest_records
    for _ in range(2):
        assert cli.main(["process-arrivals", *options, "--output", output]) == 1
        assert (
            capsys.readouterr().out
            == f"{len(attempts) - len(successes)} of {len(attempts)} record(s) failed\n"
        )
        assert_same_rows(
            stored("invoices", *RECORD_COLUMNS),
            [select_columns(record, *RECORD_COLUMNS) for record in latest_records],
        )
        expected_outcomes = [
            outcome | {"duration_ms": response and response["duration_ms"]}
            for outcome, response in attempts
        ]
        assert_same_rows(stored("outcomes"), expected_outcomes)


def test_extract_retries_records_errors_and_resumes(
    spark, tmp_path, configs, output, stored
):
    pages = {
        "fine.pdf": "fine",
        "flaky.png": "flaky",
        "down.jpg": "down",
        "sheet.xlsx": "unsupported",
    }
    rows = [
        {
            "document_id": document_id,
            "bucket_name": "bills",
            "object_key": f"raw/invoices/{name}",
            "uploaded_at": NOON,
        }
        | {"page_text": text, "size_bytes": len(text)}
        for document_id, (name, text) in enumerate(pages.items())
    ]
    rows.append(
        rows[0] | {"document_id": 9, "uploaded_at": datetime.datetime(1990, 1, 1)}
    )
    documents_path = write_table(tmp_path / "documents.parquet", "raw_documents", rows)

    def make_flaky_model():
        calls = []

        def respond(request):
            calls.append(request.content)
            if request.content == "down" or (
                request.content == "flaky" and calls.count("flaky") < 3
            ):
                raise TimeoutError("no reply")
            return f"{request.media_subtype} {request.model_id} {request.max_tokens} {'pue_cap' in request.prompt}"

        return respond

    def read_responses():
        return {
            row["document_id"]: row["raw_response"] or row["error"]
            for row in stored("model_responses")
        }

    intake.extract(
        spark,
        documents_path,
        configs,
        output,
        make_flaky_model,
        CallPolicy(first_wait_seconds=0),
    )
    expected_first_run = {
        0: "pdf reader 2000 True",
        1: "png reader 2000 True",
        2: "TimeoutError: no reply",
        9: "no_config",
    }
    assert read_responses() == expected_first_run
    intake.extract(
        spark, documents_path, configs, output, lambda: lambda request: "second run"
    )
    assert read_responses() == expected_first_run | {2: "second run"}


def test_interrupted_extract_preserves_committed_batches(
    spark, tmp_path, configs, output, stored
):
    upload = {
        "bucket_name": "bills",
        "object_key": "raw/invoices/a.pdf",
        "uploaded_at": NOON,
        "size_bytes": 1,
    }
    for file_index, name in enumerate(["a b", "c%", "d"]):
        rows = [
            upload | {"document_id": document_id, "page_text": str(document_id)}
            for document_id in range(file_index, 10, 3)
        ]
        write_table(tmp_path / f"documents/{name}.parquet", "raw_documents", rows)

    def run_extract(run_label: str) -> None:
        def connect():
            return lambda request: f"{run_label} {request.content}"

        intake.extract(
            spark,
            f"{tmp_path}/documents",
            configs,
            output,
            connect,
            CallPolicy(documents_per_commit=3),
        )

    with crash_after_writes(2), pytest.raises(OSError, match="simulated crash"):
        run_extract("first")
    run_extract("second")
    run_labels = dict.fromkeys([0, 3, 6, 9, 1, 4], "first") | dict.fromkeys(
        [7, 2, 5, 8], "second"
    )
    expected = [
        {"document_id": document_id, "raw_response": f"{run_label} {document_id}"}
        for document_id, run_label in run_labels.items()
    ]
    assert_same_rows(stored("model_responses", "document_id", "raw_response"), expected)


def test_landing_files_are_read_regardless_of_name_or_size(spark, tmp_path):
    file_contents = {
        "_scan.pdf": "a",
        ".a.pdf": "b",
        "empty.pdf": "",
        "_old/[1] x=y:z/.b.gz": "c",
        "a.pdf._COPYING_": "d",
    }
    for name, content in file_contents.items():
        (tmp_path / "raw/invoices" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw/invoices" / name).write_text(content)
    documents_df = read_table(spark, str(tmp_path), "raw_documents")
    assert {
        row.object_key.removeprefix("raw/invoices/"): row.page_text
        for row in documents_df.collect()
    } == file_contents
    assert dict(scan_documents(documents_df).groupBy("error").count().collect()) == {
        None: 3,
        "unsupported_type": 2,
    }


def test_cli_runs_end_to_end_from_bucket_to_report(
    spark, tmp_path, configs, output, capsys
):
    landing_dir = tmp_path / "bills/raw/invoices"
    landing_dir.mkdir(parents=True)
    (landing_dir / "a b+c%.pdf").write_text(INVOICE_TEXT)
    (landing_dir / "photo.png").write_bytes(b"\x89PNG")
    invoices_option = f"--invoices={output}/invoices"
    model_option = "--connect=wattledger.models:offline_model"
    commands = [
        [
            "extract",
            f"--documents={tmp_path}/bills",
            f"--configs={configs}",
            f"--output={output}",
            model_option,
        ],
        [
            "curate",
            f"--responses={output}/model_responses",
            f"--configs={configs}",
            f"--output={output}",
        ],
        ["browse", invoices_option, "--search=ACME", "--sort=total_amount"],
        ["get", invoices_option, "--key=A-1"],
        ["show", f"--output={output}", "--table=quarantine"],
        [
            "export-sql",
            invoices_option,
            f"--output={output}/sql",
            "--statement=SELECT source_file, total_amount FROM invoices",
        ],
    ]
    assert [cli.main(command) for command in commands] == [0] * len(commands)
    stdout = capsys.readouterr().out
    assert stdout.count("Acme Power") == 2 and "photo.png" in stdout
    [part_file] = Path(stdout.splitlines()[-1]).glob("*.csv")
    assert (
        part_file.read_text()
        == "source_file,total_amount\ns3://bills/raw/invoices/a b+c%.pdf,1250.0\n"
    )


def test_interrupted_merge_recovers_on_rerun(spark, inputs, output, stored):
    writes_path, invoices_path = inputs("invoice_writes", "invoices")
    maintenance.merge_writes(spark, writes_path, output, invoices_path)
    expected = stored("invoices")
    for marker in sorted(Path(output).glob("invoices/*/_SUCCESS"))[1:]:
        marker.unlink()
    assert len(stored("invoices")) < len(expected)
    for _ in range(2):
        maintenance.merge_writes(spark, writes_path, output, invoices_path)
        assert_same_rows(stored("invoices"), expected)


def test_revalue_updates_only_usd_columns_and_is_idempotent(
    spark, awkward_dir, inputs, output, stored
):
    invoices_path, configs_path = inputs("invoices", "config_versions")
    row_pairs = zip(table_rows(awkward_dir, "invoices"), revalue_usd(awkward_dir))
    expected = [
        old | select_columns(new, "usd_rate", "total_amount_usd")
        for old, new in row_pairs
    ]
    for source_path in (invoices_path, f"{output}/invoices"):
        maintenance.revalue(spark, source_path, configs_path, output)
        assert_same_rows(stored("invoices", "record_key", *RECORD_COLUMNS), expected)


def test_migration_writes_complete_records_and_is_idempotent(
    spark, inputs, output, stored
):
    maintenance.migrate_itemized(
        spark, *inputs("itemized_invoices", "config_versions"), output
    )
    records = stored("invoices", *RECORD_COLUMNS)
    assert {
        (record["period"], record["city"], record["current_pue"]) for record in records
    } == {(None, None, None)}
    maintenance.migrate_itemized(
        spark, *inputs("itemized_invoices", "config_versions"), output
    )
    assert_same_rows(stored("invoices", *RECORD_COLUMNS), records)


def test_list_load_and_stats_jobs_skip_corrupt_files(spark, tmp_path, output, stored):
    bucket = str(tmp_path / "bills")
    processed_dir = Path(bucket, "processed/invoices")
    processed_dir.mkdir(parents=True)
    file_contents = {
        "A 1.json": b'{\n"total_amount_usd": "2.50"\n}',
        "notes.txt": b"{}",
    }
    file_contents |= {
        "cut.json": b'{"ven',
        "bytes.json": b"\xff",
        "E.json": b"",
        "_B.json": b"{}",
    }
    for name, content in file_contents.items():
        (processed_dir / name).write_bytes(content)
    expected_unreadable = [
        {"object_key": f"processed/invoices/{name}.json"}
        for name in ("cut", "bytes", "E")
    ]
    expected_records = [
        {"record_key": "A 1", "total_amount_usd": 2.5},
        {"record_key": "_B", "total_amount_usd": None},
    ]

    assert sorted(
        row.list_position
        for row in delivery.list_files(spark, bucket, output).collect()
    ) == [1, 2]
    assert_same_rows(stored("unreadable_files", "object_key"), expected_unreadable)
    for _ in range(2):
        maintenance.load_stored_files(spark, bucket, output)
        assert_same_rows(
            stored("invoices", "record_key", "total_amount_usd"), expected_records
        )
        assert_same_rows(stored("unreadable_files", "object_key"), expected_unreadable)
    [stats_file] = Path(delivery.export_stats(spark, bucket, output).path).glob(
        "*.json"
    )
    [period_stats] = json.loads(stats_file.read_text())["by_period"]
    assert period_stats == {"period": "Unknown", "total_usd": 2.5, "invoice_count": 2}


def test_reloading_overwritten_file_replaces_existing_record(
    spark, tmp_path, output, stored
):
    file = tmp_path / "bills/processed/invoices/A.json"
    file.parent.mkdir(parents=True)
    for record in (
        {"vendor": "Old", "processed_at": "2099-01-01T00:00:00+00:00"},
        {"vendor": "New"},
    ):
        file.write_text(json.dumps(record))
        maintenance.load_stored_files(spark, f"{tmp_path}/bills", output)
        assert stored("invoices", "vendor", "processed_at") == [
            {"processed_at": None} | record
        ]


def test_published_table_returns_all_records_unchanged(spark, data_dir):
    expected = [
        select_columns(row, *RECORD_COLUMNS) for row in table_rows(data_dir, "invoices")
    ]
    assert_same_rows(reports.publish_invoice_table(spark, data_dir), expected)


def test_publish_is_idempotent_and_sets_column_comments(
    spark, awkward_dir, inputs, output
):
    table_names = [
        delivery.publish(spark, *inputs("invoices"), output_dir)
        for output_dir in (output, os.path.relpath(output))
    ]
    assert spark.table(table_names[-1]).count() == len(
        table_rows(awkward_dir, "invoices")
    )
    assert spark.catalog.getTable(table_names[-1]).tableType == "EXTERNAL"
    assert all(
        column.description for column in spark.catalog.listColumns(table_names[-1])
    )


def test_publish_does_not_overwrite_unrelated_table(spark, tmp_path, inputs, output):
    spark.range(3).write.saveAsTable(
        "default.accounts", path=str(tmp_path / "accounts")
    )
    with pytest.raises(ValueError, match="holds something else"):
        delivery.publish(spark, *inputs("invoices"), output, "default", "accounts")
    assert spark.table("default.accounts").count() == 3


def test_bucket_is_read_in_place_and_fails_on_malformed_file(spark, tmp_path):
    processed_dir = tmp_path / "processed/invoices"
    processed_dir.mkdir(parents=True)
    (processed_dir / "_SUCCESS").write_text("done")
    (processed_dir / "_A 1+%ä.json").write_text('{"vendor": "Acme", "meter": 7}')
    [record] = read_table(spark, str(tmp_path), "invoices").collect()
    assert (record.record_key, record.vendor, record.period) == (
        "_A 1+%ä",
        "Acme",
        None,
    )
    (processed_dir / "cut.json").write_text('{"vendor"')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), "invoices").collect()


def test_exported_reports_preserve_row_counts(spark, data_dir):
    invoices_df = load(spark, data_dir, "invoices")
    expected = [
        {"report": name, "row_count": report(invoices_df).count()}
        for name, report in STANDARD_REPORTS.items()
    ]
    assert len(expected) == 12
    assert_same_rows(reports.export_report_pack(spark, data_dir), expected)


def test_exported_report_is_standard_csv_and_preserves_row_order(
    spark, awkward_dir, inputs, output
):
    [export] = delivery.export_reports(
        spark, *inputs("invoices"), output, ["vendor_pue_trend"]
    ).values()
    csv_rows = []
    for part_file in sorted(Path(export.path).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)
    expected = collect_rows(reports.vendor_pue_trend(spark, awkward_dir))
    string_columns = ("record_key", "vendor", "period")
    assert [select_columns(row, *string_columns) for row in csv_rows] == [
        select_columns(row, *string_columns) for row in expected
    ]


def test_export_rejects_unknown_report(spark, inputs, output):
    with pytest.raises(ValueError, match="no report profit"):
        delivery.export_reports(spark, *inputs("invoices"), output, ["profit"])


@pytest.mark.parametrize(
    "thresholds, flagged",
    [({"high_value_invoice_usd": 100}, "AB"), ({"pue_warning_threshold": 2}, "")],
)
def test_review_thresholds_come_from_latest_config(
    spark, tmp_path, thresholds, flagged
):
    rows = [
        {"record_key": "A", "total_amount_usd": 100.0},
        {"record_key": "B", "current_pue": 1.6},
    ]
    contents = [
        json.dumps({"business_thresholds": overrides})
        for overrides in ({"high_value_invoice_usd": 1}, thresholds)
    ]
    deployments = [
        {"config_id": config_id, "deployed_at": NOON, "content": content}
        for config_id, content in enumerate(contents)
    ]
    invoices_path = write_table(tmp_path / "invoices.parquet", "invoices", rows)
    configs_path = write_table(
        tmp_path / "configs.parquet", "config_versions", deployments
    )
    assert {
        row.record_key
        for row in cli.flag_for_review(spark, invoices_path, configs_path).collect()
    } == set(flagged)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"wattledger {command}" in capsys.readouterr().out
