"""Row-by-row reference implementation of caption-based field extraction from page text."""

import itertools
import re
from collections import Counter
from decimal import Decimal

from tests.brute_force.curation import accepted, last_answer
from tests.brute_force.values import (
    WHITESPACE,
    date_text,
    exact,
    group_by,
    period_text,
    select_columns,
    null_if_implausible,
    parse_formatted_number,
    parse_iso_date,
    trimmed,
)
from tests.support import table_rows
from wattledger.schemas import NUMBER_FIELDS


def _split_page_lines(document: dict) -> list[str]:
    return list(
        filter(None, map(trimmed, re.split("[\r\n]", document["page_text"] or "")))
    )


def _detect_currency(text: str) -> str | None:
    markers = {
        "€": "EUR",
        "$": "USD",
        "£": "GBP",
        "¥": "JPY",
        "CHF": "CHF",
        "Fr": "CHF",
    }
    for is_word, chars in itertools.groupby(text, str.isalpha):
        for token in ["".join(chars)] if is_word else chars:
            if token in markers:
                return markers[token]
    return None


def infer_document_origin(data_dir):
    countries = sorted(
        table_rows(data_dir, "country_names"),
        key=lambda row: row["printed_name"],
        reverse=True,
    )
    countries_by_name = {row["printed_name"].lower(): row for row in countries}
    results = []
    for document in table_rows(data_dir, "raw_documents"):
        *_, city_text, country_text = [
            "",
            *"".join(_split_page_lines(document)[1:2]).split(","),
        ]
        country = countries_by_name.get(country_text.strip(WHITESPACE).lower(), {})
        detected_currency = _detect_currency(document["page_text"] or "")
        results.append(
            {
                "document_id": document["document_id"],
                "city": trimmed(re.sub("[0-9]", "", city_text)) if country else None,
                "country": country.get("country"),
                "country_code": country.get("country_code"),
                "currency": detected_currency or country.get("currency"),
                "currency_source": (
                    "symbol" if detected_currency else "country" if country else None
                ),
            }
        )
    return results


def _extract_captioned_fields(document: dict, labels: dict) -> dict:
    matches = []
    for position, segment in enumerate(
        re.split("[\r\n|]", document["page_text"] or "")
    ):
        caption, _, value = segment.partition(":")
        for label in (
            labels.get((caption.partition("(")[0].strip(WHITESPACE).lower(),), [])
            if trimmed(value)
            else []
        ):
            matches.append(
                (label["priority"], position, label["field_name"], trimmed(value))
            )
    return {field: value for _, _, field, value in sorted(matches, reverse=True)}


def extract_invoices_by_rules(data_dir):
    labels = group_by(
        [
            row | {"lower": row["caption"].lower()}
            for row in table_rows(data_dir, "field_labels")
        ],
        "lower",
    )
    results = []
    for document, origin in zip(
        table_rows(data_dir, "raw_documents"), infer_document_origin(data_dir)
    ):
        raw_fields = _extract_captioned_fields(document, labels)
        row = {
            field: null_if_implausible(
                field, parse_formatted_number(raw_fields.get(field, ""))
            )
            for field in ("subtotal", *NUMBER_FIELDS)
        }
        if (
            None not in (row.pop("subtotal"), row["total_amount"])
            and "tax_amount" not in raw_fields
        ):
            row["tax_amount"] = 0.0
        start_text, *rest = re.split(" – | [Tt][Oo] ", raw_fields.get("period", ""))
        period_start = rest and parse_iso_date(date_text(trimmed(start_text))[0])
        row |= select_columns(origin, "document_id", "currency", "country_code") | {
            "vendor": raw_fields.get("vendor")
            or next(iter(_split_page_lines(document)), None),
            "invoice_number": raw_fields.get("invoice_number"),
            "invoice_date_text": date_text(raw_fields.get("invoice_date"))[0],
            "period": (
                str(period_start)[:7]
                if period_start
                else period_text(raw_fields.get("period"))[0]
            ),
        }
        required = select_columns(
            row, "vendor", "invoice_number", "invoice_date_text", "total_amount"
        )
        results.append(row | {"complete": None not in required.values()})
    return results


def compare_rules_with_model(data_dir):
    fields = (
        "vendor",
        "invoice_number",
        "invoice_date_text",
        "period",
        "currency",
        "country_code",
        *NUMBER_FIELDS,
    )
    extractions = group_by(accepted(data_dir), "document_id")
    counts = {field: Counter() for field in fields}
    for rule_row in extract_invoices_by_rules(data_dir):
        model_row = last_answer(extractions[(rule_row["document_id"],)])
        for field in fields if model_row else ():
            rule_value = rule_row[field]
            model_value = model_row[field]
            if None in (rule_value, model_value):
                counts[field][
                    (
                        "neither"
                        if rule_value is model_value
                        else "rules_only" if model_value is None else "model_only"
                    )
                ] += 1
            else:
                is_close = field in NUMBER_FIELDS and abs(
                    exact(rule_value) - exact(model_value)
                ) <= Decimal("0.000001")
                counts[field][
                    "agree" if is_close or rule_value == model_value else "differ"
                ] += 1
    outcomes = ("agree", "differ", "rules_only", "model_only", "neither")
    return [
        {"field_name": field, **select_columns(field_counts, *outcomes)}
        for field, field_counts in counts.items()
    ]
