"""Row-by-row reference implementations of the upload, notification and model request queries."""

import datetime
import functools
import unicodedata
from urllib.parse import unquote_plus

from tests.brute_force.curation import (
    curate_invoices,
    get_active_config,
    judged_answers,
    last_answer,
)
from tests.brute_force.pages import extract_invoices_by_rules
from tests.brute_force.values import (
    exact,
    group_by,
    is_processable,
    parse_json_number,
    to_record_key,
    get_latest_row,
    of_type,
    sort_rows,
    once,
    select_columns,
    round_half_up,
    parse_json_object,
)
from tests.support import MEASURED, table_rows


def land_uploads(data_dir):
    results, seen_keys = [], set()
    for request in sort_rows(
        table_rows(data_dir, "api_requests"), "requested_at", "request_id"
    ):
        if (request["http_method"], request["url_path"]) != ("POST", "/upload"):
            continue
        body = parse_json_object(request["body"] or "{}")
        filename = (
            None if body is None else of_type(body.get("filename", "upload.pdf"), str)
        )
        row = dict.fromkeys(
            ["object_key", "content_type", "expires_at", "supported", "reuses_key"]
        )
        if filename is not None:
            key = "raw/invoices/" + "".join(
                c for c in filename if unicodedata.category(c)[0] in "LN" or c in "._-"
            )
            row = {
                "object_key": key,
                "content_type": of_type(
                    body.get("content_type", "application/pdf"), str
                ),
                "expires_at": request["requested_at"] + datetime.timedelta(minutes=5),
                "supported": is_processable(key),
                "reuses_key": key in seen_keys,
            }
            seen_keys.add(key)
        results.append(
            {
                "request_id": request["request_id"],
                "accepted": filename is not None,
                **row,
            }
        )
    return results


def _get_string_at_path(value, *path: str) -> str | None:
    return of_type(
        functools.reduce(
            lambda node, key: (of_type(node, dict) or {}).get(key), path, value
        ),
        str,
    )


def decode_arrivals(data_dir):
    results = []
    for event in once(table_rows(data_dir, "arrival_events"), "event_id"):
        for index, entry in enumerate(
            of_type((parse_json_object(event["payload"]) or {}).get("Records"), list)
            or []
        ):
            bucket = _get_string_at_path(entry, "s3", "bucket", "name")
            key = _get_string_at_path(entry, "s3", "object", "key")
            if bucket is not None and unquote_plus(key or "").startswith(
                "raw/invoices/"
            ):
                object_fields = {
                    "record_index": index,
                    "bucket_name": bucket,
                    "object_key": unquote_plus(key),
                }
                results.append(
                    select_columns(event, "event_id", "sent_at") | object_fields
                )
    return results


def stream_arrivals(data_dir):
    return [
        {"bucket_name": bucket, "object_key": key, "arrivals": len(rows)}
        | {
            "first_sent_at": min(row["sent_at"] for row in rows),
            "last_sent_at": max(row["sent_at"] for row in rows),
        }
        for (bucket, key), rows in group_by(
            decode_arrivals(data_dir), "bucket_name", "object_key"
        ).items()
    ]


def unannounced_documents(data_dir):
    arrivals_by_object = group_by(
        decode_arrivals(data_dir), "bucket_name", "object_key"
    )
    results = []
    for bucket_and_key, versions in group_by(
        table_rows(data_dir, "raw_documents"), "bucket_name", "object_key"
    ).items():
        document, sent_times = get_latest_row(versions, "uploaded_at", "document_id"), [
            row["sent_at"] for row in arrivals_by_object[bucket_and_key]
        ]
        if is_processable(document["object_key"]) and all(
            sent_at < document["uploaded_at"] for sent_at in sent_times
        ):
            row = select_columns(
                document, "document_id", "bucket_name", "object_key", "uploaded_at"
            )
            results.append(row | {"last_announced_at": max(sent_times, default=None)})
    return results


def arrival_attempts(data_dir):
    versions_by_object = group_by(
        table_rows(data_dir, "raw_documents"), "bucket_name", "object_key"
    )
    responses_by_document = group_by(judged_answers(data_dir), "document_id")
    for arrival in decode_arrivals(data_dir):
        key = arrival["object_key"]
        uploaded_versions = [
            row
            for row in versions_by_object[arrival["bucket_name"], key]
            if row["uploaded_at"] <= arrival["sent_at"]
        ]
        document_id = (
            get_latest_row(uploaded_versions, "uploaded_at", "document_id") or {}
        ).get("document_id")
        response = last_answer(responses_by_document[(document_id,)])
        if not is_processable(key):
            error = "unsupported_type" if "." in key else "no_extension"
        else:
            error = (
                "not_found"
                if document_id is None
                else response["reason"] if response else "no_response"
            )
        output_key = (
            None if error else f"processed/invoices/{response['record_key']}.json"
        )
        outcome = {
            "document_id": document_id,
            "success": not error,
            "output_key": output_key,
            "error": error,
        }
        yield select_columns(
            arrival, "event_id", "record_index", "object_key"
        ) | outcome, response


def process_arrivals(data_dir):
    return [outcome for outcome, _ in arrival_attempts(data_dir)]


def batch_outcome_report(data_dir):
    batches = group_by(process_arrivals(data_dir), "event_id")
    results = []
    for event_id in {
        event["event_id"] for event in table_rows(data_dir, "arrival_events")
    }:
        records = batches[(event_id,)]
        errors = [record["error"] for record in records if record["error"]]
        status = "failed" if errors else "ok" if records else "empty"
        message = {
            "failed": f"{len(errors)} of {len(records)} record(s) failed",
            "ok": f"Successfully processed {len(records)} invoice(s)",
            "empty": "No records to process",
        }[status]
        counts = {
            "event_id": event_id,
            "record_count": len(records),
            "failed_count": len(errors),
        }
        results.append(
            counts | {"status": status, "message": message, "errors": errors}
        )
    return results


def retry_backlog(data_dir):
    responses_by_document = group_by(judged_answers(data_dir), "document_id")
    results = []
    for versions in group_by(
        table_rows(data_dir, "raw_documents"), "bucket_name", "object_key"
    ).values():
        document = get_latest_row(versions, "uploaded_at", "document_id")
        attempts = responses_by_document[(document["document_id"],)]
        if is_processable(document["object_key"]) and all(
            attempt["reason"] for attempt in attempts
        ):
            last_attempt = last_answer(attempts) or {
                "responded_at": None,
                "reason": "never_tried",
            }
            results.append(
                select_columns(
                    document, "document_id", "bucket_name", "object_key", "uploaded_at"
                )
                | {
                    "attempts": len(attempts),
                    **select_columns(
                        last_attempt,
                        last_attempt_at="responded_at",
                        last_reason="reason",
                    ),
                }
            )
    return results


def build_model_requests(data_dir):
    results = []
    for document in table_rows(data_dir, "raw_documents"):
        if not is_processable(document["object_key"]):
            continue
        config = get_active_config(data_dir, document["uploaded_at"])
        settings = config["document"]
        status = (
            "no_config"
            if settings is None
            else "no_model" if config["model_id"] is None else "ready"
        )
        row = dict.fromkeys(["temperature", "max_tokens", "prompt_version"])
        if status == "ready":
            overrides = {
                "temperature": parse_json_number(settings.get("temperature")),
                "max_tokens": of_type(settings.get("max_tokens"), int),
                "prompt_version": next(
                    (
                        name
                        for name in ("v2", "v3")
                        if settings.get("prompt_version") == name
                    ),
                    None,
                ),
            }
            row = {"temperature": 0.1, "max_tokens": 2000, "prompt_version": "v1"}
            row |= {
                name: value for name, value in overrides.items() if value is not None
            }
        subtype = (
            document["object_key"].lower().rpartition(".")[2].replace("jpg", "jpeg")
        )
        row |= {
            "document_id": document["document_id"],
            "media_subtype": subtype,
            "status": status,
        }
        results.append(row | select_columns(config, "config_id", "model_id"))
    return results


def trace_uploads(data_dir):
    versions_by_key = group_by(
        sort_rows(table_rows(data_dir, "raw_documents"), "uploaded_at", "document_id"),
        "object_key",
    )
    responses_by_document = group_by(judged_answers(data_dir), "document_id")
    notified_ids = {
        outcome["document_id"] for outcome in process_arrivals(data_dir)
    } - {None}
    curated_response_ids = {
        record["record_key"]: record["response_id"]
        for record in curate_invoices(data_dir)
    }
    request_times = {
        request["request_id"]: request["requested_at"]
        for request in table_rows(data_dir, "api_requests")
    }
    results = []
    for upload in (upload for upload in land_uploads(data_dir) if upload["accepted"]):
        requested_at, expires_at = (
            request_times[upload["request_id"]],
            upload["expires_at"],
        )
        uploaded_ids = [
            row["document_id"]
            for row in versions_by_key[(upload["object_key"],)]
            if requested_at <= row["uploaded_at"] <= expires_at
        ]
        document_id = uploaded_ids[0] if uploaded_ids else None
        response = (
            last_answer(
                [
                    row
                    for row in responses_by_document[(document_id,)]
                    if not row["reason"]
                ]
            )
            or {}
        )
        row = select_columns(upload, "request_id", "object_key") | {
            "document_id": document_id,
            "announced": document_id in notified_ids,
            "response_id": response.get("response_id"),
            "record_key": response.get("record_key"),
            "kept_response_id": curated_response_ids.get(response.get("record_key")),
            "elapsed_ms": (
                (response["responded_at"] - requested_at)
                // datetime.timedelta(milliseconds=1)
                if response
                else None
            ),
        }
        status_conditions = {
            "never_landed": not uploaded_ids,
            "stored": response and row["response_id"] == row["kept_response_id"],
            "overwritten": response,
            "rejected": responses_by_document[(document_id,)],
            "unsupported": not upload["supported"],
            "unannounced": not row["announced"],
            "unanswered": True,
        }
        results.append(
            row
            | {
                "fate": next(
                    status for status, applies in status_conditions.items() if applies
                )
            }
        )
    return results


def _build_flagged_record(invoice: dict, config: dict) -> dict:
    rate = config["rates"].get(invoice["currency"], 0)
    amount_usd = (
        round_half_up(exact(invoice["total_amount"]) / exact(rate))
        if rate > 0
        else None
    )
    pue = invoice["current_pue"]
    thresholds = of_type(config["document"].get("business_thresholds"), dict) or {}
    high_value_threshold, pue_threshold = (
        parse_json_number(thresholds.get(name))
        for name in ("high_value_invoice_usd", "pue_warning_threshold")
    )
    return {
        "record_key": to_record_key(invoice["invoice_number"]),
        "bedrock_model_used": config["model_id"],
        "total_amount_usd": amount_usd,
        "current_pue": pue,
        "high_value": None not in (amount_usd, high_value_threshold)
        and amount_usd >= high_value_threshold,
        "pue_warning": None not in (pue, pue_threshold) and pue > pue_threshold,
    }


def stream_extract_arrivals(data_dir):
    page_texts = {
        row["document_id"]: row["page_text"] or ""
        for row in table_rows(data_dir, "raw_documents")
    }
    extracted_invoices = {
        row["document_id"]: row for row in extract_invoices_by_rules(data_dir)
    }
    sent_times = {
        event["event_id"]: event["sent_at"]
        for event in table_rows(data_dir, "arrival_events")
    }
    record_columns = (
        "record_key",
        "bedrock_model_used",
        "total_amount_usd",
        "current_pue",
        "high_value",
        "pue_warning",
    )
    results, latest_by_key = [], {}
    arrivals = [
        row | {"sent_at": sent_times[row["event_id"]]}
        for row in process_arrivals(data_dir)
    ]
    for arrival in sort_rows(arrivals, "sent_at", "event_id", "record_index"):
        config = get_active_config(data_dir, arrival["sent_at"])
        document_id = arrival["document_id"]
        error_conditions = {
            "no_config": config["document"] is None,
            **{
                error: arrival["error"] == error
                for error in ("no_extension", "unsupported_type", "not_found")
            },
            "no_model": config["model_id"] is None,
            "no_response": not page_texts.get(document_id, "").strip(),
            "missing_fields": not extracted_invoices.get(document_id, {}).get(
                "complete"
            ),
        }
        row = select_columns(
            arrival, "event_id", "record_index", "object_key", "document_id"
        ) | select_columns(config, "config_id")
        row["error"] = next(
            (error for error, applies in error_conditions.items() if applies), None
        )
        row |= (
            dict.fromkeys(record_columns)
            if row["error"]
            else _build_flagged_record(extracted_invoices[document_id], config)
        )
        row["duration_ms"] = MEASURED
        results.append(row)
        latest_by_key[row["record_key"]] = row
    return [
        row
        | {"is_stored": not row["error"] and latest_by_key[row["record_key"]] is row}
        for row in results
    ]
