"""Tests for invoice review: rebilled invoice detection and data quality warning details.

All invoices and model responses are synthetic.
"""

import datetime
import json

from tests.support import create_df, write_tables
from wattledger.operators import answers, doubts, review
from wattledger.plans import analysis, curation

NOON = datetime.datetime(2025, 5, 1, 12)


def test_flags_later_invoice_as_rebilled_regardless_of_number(spark):
    charge = {
        "vendor": "Acme",
        "period": "2025-01",
        "currency": "EUR",
        "total_amount": 10.0,
    }
    dates = {
        "INV-9": datetime.date(2025, 2, 1),
        "INV-10": datetime.date(2025, 3, 1),
        "INV-1": None,
    }
    rows = [
        charge | {"record_key": key, "invoice_number": key, "invoice_date": day}
        for key, day in dates.items()
    ]
    rebilled_df = review.rebilled_invoices(create_df(spark, "invoices", rows)).select(
        "invoice_number", "original_number"
    )
    assert dict(rebilled_df.collect()) == {"INV-10": "INV-9", "INV-1": "INV-9"}


def test_rebilled_sample_invoices_never_predate_original(spark, sample_dir):
    rebilled_rows = (
        analysis.rebilled_invoices(spark, sample_dir)
        .dropna(subset="invoice_date")
        .collect()
    )
    assert rebilled_rows and all(
        row.invoice_date >= row.original_date for row in rebilled_rows
    )


def test_explains_every_stored_warning_with_details(spark):
    warnings = [
        "negative:tax_amount was -3",
        None,
        "hand_checked twice",
        "tax_exceeds_total",
    ]
    invoices_df = create_df(
        spark, "invoices", [{"record_key": "A", "data_quality_warnings": warnings}]
    )
    assert sorted(map(tuple, doubts.explain_warnings(invoices_df).collect())) == [
        (
            "A",
            1,
            "negative",
            "tax_amount",
            "was -3",
            "The value of tax_amount was negative and was dropped (was -3).",
        ),
        ("A", 3, "hand_checked", None, "twice", "hand_checked twice"),
        ("A", 4, "tax_exceeds_total", None, None, "The tax is greater than the total."),
    ]


def test_warning_evidence_includes_triggering_value(spark, tmp_path):
    valid_fields = {
        "vendor": "Acme",
        "invoice_number": "1",
        "invoice_date": "1/5/25",
        "total_amount": 110.1,
    }
    invalid_cases = [
        {
            "tax_amount": "n/a",
            "base_rate": "-0.2 €",
            "pue_cap": 0.9,
            "invoice_date": "soon",
            "currency": "pln",
        },
        {
            "tax_amount": 120.3,
            "total_volume_kwh": [1],
            "period": "2025 Q1",
            "currency": "GBP",
        },
        {
            "tax_amount": 10,
            "total_volume_kwh": 1000,
            "base_rate": 0.1,
            "current_pue": 1.25,
            "period": "Dec 2024",
        },
    ]
    responses = [
        {
            "response_id": response_id,
            "started_at": NOON,
            "raw_response": json.dumps(valid_fields | overrides),
        }
        for response_id, overrides in enumerate(invalid_cases)
    ]
    config = {
        "config_id": 1,
        "deployed_at": NOON,
        "content": json.dumps({"usd_exchange_rates": {"GBP": -1}}),
    }
    write_tables(
        tmp_path, {"model_responses": responses * 2, "config_versions": [config]}
    )
    actual = (
        curation.warning_evidence(spark, str(tmp_path))
        .orderBy("response_id", "position")
        .collect()
    )
    assert [row[2:] for row in actual] == [
        ("unreadable:tax_amount", "n/a", None, None, None, None),
        ("negative:base_rate", None, -0.2, None, None, None),
        ("below_one:pue_cap", None, 0.9, None, None, None),
        ("bad_date", "soon", None, None, None, None),
        ("usd_unsupported", "PLN", None, None, None, None),
        ("unreadable:total_volume_kwh", "array", None, None, None, None),
        ("bad_period", "2025 Q1", None, None, None, None),
        ("usd_bad_rate", "GBP", -1, None, None, None),
        ("tax_exceeds_total", None, 120.3, None, 110.1, 10.2),
        ("usd_no_currency", None, None, None, None, None),
        ("energy_mismatch", None, 125, None, 100.1, 24.9),
        ("period_year", "2024-12", None, "2025-05-01", None, None),
    ]


def test_preserves_digits_of_long_integers(spark):
    digits = "1" + "2" * 39
    fields = f'"vendor": "a \\" {digits}", "tax_amount": 0.{digits}, "x": [true, {digits}], "total_amount": {digits}'
    numbers = [digits, digits[:-1] + "3", f"-{digits}", digits[:38]]
    responses = [
        {"raw_response": f'{{{fields}, "invoice_number": {number}}}'}
        for number in numbers
    ]
    parsed_df = answers.parse_answers(create_df(spark, "model_responses", responses))
    actual = parsed_df.select(
        "invoice_number", "vendor", "tax_amount", "total_amount"
    ).collect()
    assert actual == [
        (number, f'a " {digits}', float(f"0.{digits}"), float(digits))
        for number in numbers
    ]
