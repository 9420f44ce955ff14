"""Row-by-row reference implementations of the stored-file queries, USD revaluation and migration."""

import datetime
import re

from tests.brute_force.curation import get_active_config
from tests.brute_force.values import (
    exact,
    group_by,
    parse_json_number,
    to_record_key,
    of_type,
    sort_rows,
    select_columns,
    null_if_implausible,
    parse_iso_date,
    round_half_up,
    parse_json_object,
    trimmed,
)
from tests.support import table_rows
from wattledger.schemas import RECORD_TYPES


def _cast_value(value, sql_type: str):
    if sql_type == "double":
        return parse_json_number(value, quoted=True)
    if sql_type == "int":
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if sql_type == "array<string>":
        return (
            value
            if type(value) is list and all(type(element) is str for element in value)
            else None
        )
    return of_type(value, str)


def _list_stored_records(data_dir):
    records = []
    for file in sorted(
        table_rows(data_dir, "stored_files"), key=lambda row: row["object_key"]
    ):
        key_match, body = re.fullmatch(
            r"(?s)processed/invoices/(.*)\.json", file["object_key"]
        ), parse_json_object(file["body"])
        if key_match and body is not None:
            values = {
                column: _cast_value(body.get(column), sql_type)
                for column, sql_type in RECORD_TYPES.items()
            }
            records.append(
                {"object_key": file["object_key"], "record_key": key_match[1], **values}
            )
    return sorted(
        records,
        key=lambda row: [row[column] or "" for column in ("period", "invoice_date")],
        reverse=True,
    )


def list_stored_invoices(data_dir):
    records = _list_stored_records(data_dir)
    columns = (
        "vendor",
        "invoice_number",
        "invoice_date",
        "period",
        "currency",
        "total_amount",
        "total_amount_usd",
    )
    return [
        select_columns(row, "object_key", *columns)
        | {"list_position": position, "invoice_count": len(records)}
        for position, row in enumerate(records, 1)
    ]


def compact_stored_files(data_dir):
    return [
        select_columns(row, "record_key", *RECORD_TYPES)
        | {"invoice_date": parse_iso_date(row["invoice_date"])}
        for row in _list_stored_records(data_dir)
    ]


def stats_document(data_dir):
    dimensions = ("vendor", "period", "currency")
    records = [
        row | {name: row[name] or "Unknown" for name in dimensions}
        for row in _list_stored_records(data_dir)
    ]

    def total(rows, column):
        return sum(exact(row[column] or 0) for row in rows)

    def aggregate_by(dimension, extra_fields=lambda rows: {}):
        return [
            {
                dimension: value,
                "invoice_count": len(rows),
                "total_usd": float(total(rows, "total_amount_usd")),
            }
            | extra_fields(rows)
            for (value,), rows in group_by(records, dimension).items()
        ]

    def get_vendor_details(rows):
        return {
            "total_kwh": float(total(rows, "total_volume_kwh")),
            **select_columns(rows[0], "city", "country", "country_code"),
        }

    def by_spend_desc(entry):
        return -round_half_up(exact(entry["total_usd"]))

    total_usd = total(records, "total_amount_usd")
    total_kwh = total(records, "total_volume_kwh")
    pue_records = [row for row in records if row["current_pue"]]
    document = {
        "total_invoices": len(records),
        "total_spend_usd": round_half_up(total_usd),
        "avg_pue": (
            round_half_up(total(pue_records, "current_pue") / len(pue_records), 4)
            if pue_records
            else None
        ),
        "total_kwh": round_half_up(total_kwh),
        "effective_usd_per_kwh": (
            round_half_up(total_usd / total_kwh, 6) if total_kwh > 0 else None
        ),
        "vendors": [entry["vendor"] for entry in aggregate_by("vendor")],
        "currencies": [entry["currency"] for entry in aggregate_by("currency")],
        "by_vendor": sorted(
            aggregate_by("vendor", get_vendor_details), key=by_spend_desc
        ),
        "by_period": sorted(aggregate_by("period"), key=lambda entry: entry["period"]),
        "by_currency": sorted(aggregate_by("currency"), key=by_spend_desc),
    }
    return [document]


def audit_stored_files(data_dir):
    results = []
    for file in table_rows(data_dir, "stored_files"):
        body = parse_json_object(file["body"])
        checks = {
            "wrong_suffix": not file["object_key"].endswith(".json"),
            "unreadable": body is None,
        }
        if body is not None:
            date = body.get("invoice_date")
            numbers = [
                body.get(column)
                for column, sql_type in RECORD_TYPES.items()
                if sql_type == "double"
            ]
            checks |= {
                "multi_line": re.search("[\r\n]", file["body"].strip()),
                "old_layout": body.keys() & {"invoice_id", "vendor_name"},
                "bad_date": date is not None and not parse_iso_date(of_type(date, str)),
                "bad_number": any(
                    value is not None and parse_json_number(value) is None
                    for value in numbers
                ),
            }
        problems = [name for name, failed in checks.items() if failed]
        if problems and file["object_key"].startswith("processed/invoices/"):
            results.append(
                select_columns(file, "object_key", "modified_at")
                | {"problems": problems}
            )
    return results


def _convert_at_rate(total: float | None, rate: float | None) -> dict:
    if total is None or (rate or 0) <= 0:
        return {}
    return {
        "usd_rate": rate,
        "total_amount_usd": round_half_up(exact(total) / exact(rate)),
    }


def revalue_usd(data_dir):
    rates = get_active_config(data_dir, datetime.datetime.max)["rates"]
    results = []
    for row in table_rows(data_dir, "invoices"):
        converted = _convert_at_rate(row["total_amount"], rates.get(row["currency"]))
        status = (
            "kept"
            if not converted
            else "filled" if row["total_amount_usd"] is None else "revalued"
        )
        stored = select_columns(
            row,
            "record_key",
            "currency",
            "usd_rate",
            "total_amount_usd",
            old_amount_usd="total_amount_usd",
        )
        results.append(stored | converted | {"status": status})
    return results


def migrate_itemized_invoices(data_dir):
    records_by_key = {}
    for legacy_row in sort_rows(
        table_rows(data_dir, "itemized_invoices"), "extracted_at", "extraction_id"
    ):
        invoice_number = trimmed(legacy_row["invoice_id"])
        currency = trimmed(legacy_row["currency"] and legacy_row["currency"].upper())
        row = select_columns(legacy_row, "extraction_id", "invoice_date") | {
            "record_key": (
                to_record_key(invoice_number)
                if invoice_number
                else f"unknown_{legacy_row['extracted_at']:%Y%m%dT%H%M%SZ}"
            ),
            "vendor": trimmed(legacy_row["vendor_name"]),
            "invoice_number": invoice_number,
            "currency": currency,
            **{
                column: null_if_implausible(column, legacy_row[column])
                for column in ("total_amount", "tax_amount")
            },
            **dict.fromkeys(["usd_rate", "total_amount_usd"]),
        }
        row |= _convert_at_rate(
            row["total_amount"],
            get_active_config(data_dir, legacy_row["extracted_at"])["rates"].get(
                currency
            ),
        )
        row["complete"] = (
            None
            not in select_columns(
                row, "vendor", "invoice_number", "invoice_date", "total_amount"
            ).values()
        )
        records_by_key[row["record_key"]] = row
    return list(records_by_key.values())
