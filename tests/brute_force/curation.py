"""Row-by-row reference implementations of the configuration and model response queries."""

import datetime
import functools
from collections import Counter, defaultdict
from decimal import Decimal

from tests.brute_force.values import (
    WHITESPACE,
    INVALID,
    date_text,
    exact,
    group_by,
    parse_json_number,
    to_record_key,
    get_latest_row,
    of_type,
    sort_rows,
    once,
    period_text,
    select_columns,
    null_if_implausible,
    parse_formatted_number,
    parse_iso_date,
    round_half_up,
    parse_strict_json,
    parse_json_object,
    trimmed,
)
from tests.support import table_rows
from wattledger.schemas import NUMBER_FIELDS, RECORD_TYPES, TEXT_FIELDS


@functools.cache
def deployments(data_dir: str) -> list[dict]:
    configs = []
    for row in sort_rows(
        table_rows(data_dir, "config_versions"), "deployed_at", "config_id"
    ):
        settings = parse_json_object(row["content"])
        raw_rates = of_type((settings or {}).get("usd_exchange_rates"), dict) or {}
        rates = {
            code: rate
            for code, value in raw_rates.items()
            if (rate := parse_json_number(value, True)) is not None
        }
        model_id = of_type((settings or {}).get("bedrock_model_id"), str)
        configs.append(
            row | {"document": settings, "rates": rates, "model_id": model_id}
        )
    return configs


def get_active_config(data_dir: str, moment: datetime.datetime) -> dict:
    deployed_configs = [
        config for config in deployments(data_dir) if config["deployed_at"] <= moment
    ]
    return (
        deployed_configs[-1]
        if deployed_configs
        else {"config_id": None, "document": None, "rates": {}, "model_id": None}
    )


def load_exchange_rates(data_dir):
    configs = deployments(data_dir)
    end_times = [config["deployed_at"] for config in configs[1:]] + [None]
    return [
        select_columns(config, "config_id", valid_from="deployed_at")
        | {"currency": code, "usd_rate": rate, "usable": rate > 0, "valid_to": valid_to}
        for config, valid_to in zip(configs, end_times)
        for code, rate in config["rates"].items()
    ]


def _extract_json(text: str | None) -> dict:
    if text is None:
        return {"json_text": None, "status": "no_response", "answer": {}}
    if len(fence_parts := text.split("```")) > 2:
        text = fence_parts[1].removeprefix("json")
    elif 0 <= text.find("{") < text.rfind("}"):
        text = text[text.find("{") : text.rfind("}") + 1]
    parsed = parse_strict_json(text.strip(WHITESPACE))
    status = (
        "invalid_json"
        if parsed is INVALID
        else "ok" if type(parsed) is dict else "not_object"
    )
    return {
        "json_text": text.strip(WHITESPACE),
        "status": status,
        "answer": of_type(parsed, dict) or {},
    }


def _normalize_answer(answer: dict) -> dict:
    row = {field: trimmed(answer.get(field)) for field in TEXT_FIELDS}
    row["currency"] = row["currency"] and row["currency"].upper()
    row["country_code"] = row["country_code"] and row["country_code"].upper()[:2]
    row["invoice_date_text"], row["bad_date"] = date_text(
        trimmed(answer.get("invoice_date"))
    )
    row["invoice_date"] = parse_iso_date(row["invoice_date_text"])
    row["period"], row["bad_period"] = period_text(trimmed(answer.get("period")))
    warnings = []
    for field in NUMBER_FIELDS:
        raw_value = answer.get(field)
        number = (
            parse_formatted_number(raw_value)
            if type(raw_value) is str
            else parse_json_number(raw_value)
        )
        row[field] = null_if_implausible(field, number)
        if raw_value is not None and row[field] is None:
            warnings.append(
                f"{'unreadable' if number is None else 'negative' if number < 0 else 'below_one'}:{field}"
            )
    return row | {
        "warnings": sorted(
            warnings, key=lambda warning: warning.startswith("below_one")
        )
    }


def _convert_row_to_usd(row: dict, rates: dict) -> dict:
    rate = rates.get(row["currency"])
    error_conditions = {
        "usd_no_currency": row["currency"] is None,
        "usd_no_rates": not rates,
        "usd_unsupported": rate is None,
        "usd_bad_rate": (rate or 0) <= 0,
    }
    if error := next(
        (name for name, applies in error_conditions.items() if applies), None
    ):
        extracted_values = {
            name: parse_json_number(row["answer"].get(name))
            for name in ("usd_rate", "total_amount_usd")
        }
        return {"usd_status": error, **extracted_values}
    amount_usd = round_half_up(exact(row["total_amount"]) / exact(rate))
    return {"usd_status": "converted", "usd_rate": rate, "total_amount_usd": amount_usd}


def _collect_row_warnings(row: dict) -> list[str]:
    total, tax, kwh, rate, pue = (row[field] for field in NUMBER_FIELDS[:5])
    mismatch = False
    if None not in (tax, kwh, rate, pue):
        net = exact(total) - exact(tax)
        mismatch = abs(
            exact(round_half_up(exact(kwh) * exact(rate) * exact(pue))) - net
        ) > max(Decimal("0.5"), net / 20)
    checks = {
        "bad_date": row["bad_date"],
        "bad_period": row["bad_period"],
        row["usd_status"]: row["usd_status"] != "converted",
        "tax_exceeds_total": tax is not None and tax > total,
        "energy_mismatch": mismatch,
        "period_year": row["period"]
        and not row["period"].startswith(row["invoice_date_text"][:4]),
    }
    return row["warnings"] + [name for name, applies in checks.items() if applies]


@functools.cache
def judged_answers(data_dir: str) -> list[dict]:
    """Deduplicate, parse and validate the model responses, and return them with all derived fields."""
    results = []
    for response in once(table_rows(data_dir, "model_responses"), "response_id"):
        row = response | _extract_json(response["raw_response"])
        row |= _normalize_answer(row["answer"])
        required = (
            ("vendor", "invoice_number", "invoice_date_text", "total_amount")
            if row["status"] == "ok"
            else ()
        )
        row["missing_fields"] = [
            field.removesuffix("_text") for field in required if row[field] is None
        ]
        row["reason"] = (
            row["status"]
            if row["status"] != "ok"
            else "missing_fields" if row["missing_fields"] else None
        )
        row["source_file"] = f"s3://{row['bucket_name']}/{row['object_key']}"
        config = get_active_config(data_dir, row["started_at"])
        row["config_id"] = config["config_id"]
        row["bedrock_model_used"] = (
            "unknown" if config["model_id"] is None else config["model_id"]
        )
        if row["reason"] is None:
            row |= _convert_row_to_usd(row, config["rates"])
            row["data_quality_warnings"] = _collect_row_warnings(row)
            row["record_key"] = to_record_key(row["invoice_number"])
            row["processed_at"] = (
                row["responded_at"].isoformat(timespec="microseconds") + "+00:00"
            )
            row |= {
                "pipeline_version": "3.0",
                "processing_duration_ms": row["duration_ms"],
            }
        results.append(row)
    return results


def _get_valid_responses(data_dir):
    return [row for row in judged_answers(data_dir) if row["status"] == "ok"]


def accepted(data_dir):
    return [row for row in judged_answers(data_dir) if row["reason"] is None]


def last_answer(rows):
    return get_latest_row(rows, "responded_at", "response_id")


def isolate_response_json(data_dir):
    return [
        select_columns(row, "response_id", "json_text", "status")
        for row in judged_answers(data_dir)
    ]


def audit_response_keys(data_dir):
    expected_keys = {
        *TEXT_FIELDS,
        *NUMBER_FIELDS,
        "invoice_date",
        "period",
        "usd_rate",
        "total_amount_usd",
    }
    return [
        {
            "response_id": row["response_id"],
            "absent_keys": sorted(expected_keys - row["answer"].keys()),
            "null_keys": sorted(
                key for key in expected_keys if row["answer"].get(key, 0) is None
            ),
            "extra_keys": sorted(row["answer"].keys() - expected_keys),
        }
        for row in _get_valid_responses(data_dir)
    ]


def normalize_numbers(data_dir):
    return [
        select_columns(row, "response_id", *NUMBER_FIELDS, "warnings")
        for row in _get_valid_responses(data_dir)
    ]


def normalize_dates(data_dir):
    return [
        select_columns(
            row, "response_id", "invoice_date_text", "invoice_date", "bad_date"
        )
        for row in _get_valid_responses(data_dir)
    ]


def normalize_periods(data_dir):
    return [
        select_columns(row, "response_id", "period", "bad_period")
        for row in _get_valid_responses(data_dir)
    ]


def normalize_text_fields(data_dir):
    return [
        select_columns(row, "response_id", *TEXT_FIELDS)
        for row in _get_valid_responses(data_dir)
    ]


def quarantine_responses(data_dir):
    columns = ("response_id", "source_file", "reason", "missing_fields")
    return [
        select_columns(row, *columns)
        for row in judged_answers(data_dir)
        if row["reason"]
    ]


def convert_to_usd(data_dir):
    columns = (
        "response_id",
        "config_id",
        "currency",
        "total_amount",
        "usd_rate",
        "total_amount_usd",
    )
    return [
        select_columns(row, *columns, status="usd_status") for row in accepted(data_dir)
    ]


def collect_warnings(data_dir):
    return [
        select_columns(row, "response_id", "data_quality_warnings")
        | {"warning_count": len(row["data_quality_warnings"])}
        for row in accepted(data_dir)
    ]


def _build_evidence(row: dict, code: str, rates: dict) -> dict:
    warning_type, _, field = code.partition(":")
    raw_value = row["answer"].get(field)
    match warning_type:
        case "unreadable":
            return {
                "found_text": {
                    str: raw_value,
                    bool: "boolean",
                    list: "array",
                    dict: "object",
                }.get(type(raw_value))
            }
        case "negative" | "below_one":
            return {
                "found_value": (
                    parse_formatted_number(raw_value)
                    if type(raw_value) is str
                    else parse_json_number(raw_value)
                )
            }
        case "bad_date" | "bad_period":
            return {
                "found_text": row[
                    "invoice_date_text" if warning_type == "bad_date" else "period"
                ]
            }
        case "usd_unsupported" | "usd_bad_rate":
            return {
                "found_text": row["currency"],
                "found_value": rates.get(row["currency"]),
            }
        case "period_year":
            return {
                "found_text": row["period"],
                "compared_text": row["invoice_date_text"],
            }
        case "tax_exceeds_total":
            found = exact(row["tax_amount"])
            compared = exact(row["total_amount"])
        case "energy_mismatch":
            total, tax, kwh, rate, pue = (
                exact(row[name]) for name in NUMBER_FIELDS[:5]
            )
            found = exact(round_half_up(kwh * rate * pue))
            compared = total - tax
        case _:
            return {}
    return {
        "found_value": float(found),
        "compared_value": float(compared),
        "gap": round_half_up(abs(found - compared)),
    }


def warning_evidence(data_dir):
    return [
        {"response_id": row["response_id"], "position": position, "code": code}
        | dict.fromkeys(
            ["found_text", "found_value", "compared_text", "compared_value", "gap"]
        )
        | _build_evidence(
            row, code, get_active_config(data_dir, row["started_at"])["rates"]
        )
        for row in accepted(data_dir)
        for position, code in enumerate(row["data_quality_warnings"], start=1)
    ]


def curate_invoices(data_dir):
    latest_responses = map(
        last_answer, group_by(accepted(data_dir), "record_key").values()
    )
    return [
        select_columns(
            row, "record_key", "response_id", *RECORD_TYPES, "invoice_date_text"
        )
        for row in latest_responses
    ]


def stream_curate_invoices(data_dir):
    columns = (
        "record_key",
        "response_id",
        "config_id",
        "vendor",
        "invoice_number",
        "period",
        "currency",
    )
    columns += ("total_amount", "usd_rate", "total_amount_usd", "data_quality_warnings")
    response_groups = group_by(accepted(data_dir), "record_key").values()
    return [
        select_columns(last_answer(rows), *columns) | {"version_count": len(rows)}
        for rows in response_groups
    ]


def extraction_quality_by_model(data_dir):
    responses = [
        row | {"month": f"{row['responded_at']:%Y-%m}"}
        for row in judged_answers(data_dir)
    ]
    results = []
    for (model_id, month), rows in group_by(
        responses, "bedrock_model_used", "month"
    ).items():
        outcome_counts = Counter(
            (
                "rejected"
                if row["reason"]
                else "warned" if row["data_quality_warnings"] else "clean"
            )
            for row in rows
        )
        results.append(
            {"model_id": model_id, "response_month": month, "answers": len(rows)}
            | select_columns(outcome_counts, "rejected", "warned", "clean")
            | {"reject_rate": outcome_counts["rejected"] / len(rows)}
            | {"avg_duration_ms": sum(row["duration_ms"] for row in rows) / len(rows)}
        )
    return results


def stream_daily_outcomes(data_dir):
    grouped_durations = defaultdict(list)
    for row in judged_answers(data_dir):
        grouped_durations[
            row["responded_at"].date(), row["reason"] or "accepted"
        ].append(row["duration_ms"])
    return [
        {"response_date": day, "outcome": outcome, "answers": len(durations)}
        | {"total_duration_ms": sum(durations), "max_duration_ms": max(durations)}
        for (day, outcome), durations in grouped_durations.items()
    ]
