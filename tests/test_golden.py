"""Golden tests that check six energy invoices and eight itemized invoices against hand-calculated values.

The vendors, invoices and model responses are synthetic test data.
"""

import datetime
import json

import pytest

from tests.support import create_df, write_tables
from wattledger.functions.dates import read_date, parse_iso_date
from wattledger.operators import dashboard, itemized, payments
from wattledger.operators.reports import STANDARD_REPORTS
from wattledger.plans.curation import curate_invoices

NOON = datetime.datetime(2024, 12, 1, 12)
RATES = {"USD": 1.0, "EUR": 0.92, "GBP": 0.79, "CHF": 0.88}

ENERGY_FIELDS = (
    *("invoice_date", "period", "currency", "total_volume_kwh", "base_rate"),
    *("current_pue", "pue_cap", "tax_amount", "total_amount"),
)
ENERGY_BILLS = [
    (
        "30 septembre 2024",
        "2024-09",
        "EUR",
        1947094,
        0.09175,
        1.302,
        1.50,
        "49.345,47 €",
        "296.072,81 €",
    ),
    (
        "31 October 2024",
        "October 2024",
        "GBP",
        823450,
        0.1124,
        1.385,
        1.45,
        "£25,120.09",
        "£150,720.53",
    ),
    (
        "31. Oktober 2024",
        "2024-10",
        "EUR",
        1124800,
        0.0882,
        1.28,
        1.35,
        25480.75,
        159589.95,
    ),
    (
        "31. Oktober 2024",
        "2024-10",
        "CHF",
        654200,
        0.1450,
        1.22,
        1.30,
        "CHF 10'119.25",
        "CHF 135'048.23",
    ),
    (
        "29 november 2024",
        "November 2024",
        "EUR",
        987320,
        0.0945,
        1.31,
        1.40,
        27989.99,
        161275.66,
    ),
    (
        "30 November 2024",
        "November 2024",
        "GBP",
        1203750,
        0.1056,
        1.41,
        1.50,
        38466.91,
        230801.47,
    ),
]

# Fields: raw invoice date, raw due date or payment terms, subtotal, tax, total.
ITEMIZED_BILLS = [
    ("September 3, 2024", "Net 30", 22180.00, 1885.30, 24065.30),
    ("15.08.2024", "30 Tage netto", 3852.50, 731.98, 4584.48),
    ("01 September 2024", "15 September 2024", 819.00, 163.80, 982.80),
    ("22.07.2024", "21.08.2024", 159475.00, 12917.48, 172392.48),
    ("June 1, 2024", "June 15, 2024", 12500.00, 1125.00, 13625.00),
    ("October 15, 2024", "Net 30", 5250.00, 465.94, 5715.94),
    ("01/10/2024", "31/10/2024", 10400.00, 2080.00, 12480.00),
    ("05 November 2024", "05 December 2024", 727.22, 145.44, 872.66),
]


def column(df, name: str) -> list:
    return [row[name] for row in df.collect()]


@pytest.fixture(scope="module")
def invoices(spark, tmp_path_factory):
    responses = [
        {"response_id": index, "started_at": NOON, "responded_at": NOON}
        | {
            "raw_response": json.dumps(
                dict(
                    zip(ENERGY_FIELDS, bill),
                    vendor=f"Site {index}",
                    invoice_number=index,
                )
            )
        }
        for index, bill in enumerate(ENERGY_BILLS, start=1)
    ]
    config = {
        "config_id": 1,
        "deployed_at": NOON,
        "content": json.dumps({"usd_exchange_rates": RATES}),
    }
    tables = {"model_responses": responses, "config_versions": [config]}
    return curate_invoices(
        spark, write_tables(tmp_path_factory.mktemp("golden"), tables)
    ).orderBy("record_key")


def test_energy_invoices_are_converted_to_usd_and_validated(invoices):
    assert column(invoices, "total_amount_usd") == [
        321818.27,
        190785.48,
        173467.34,
        153463.90,
        175299.63,
        292153.76,
    ]
    # French and German dates are left unparsed, so they don't start with the period's year.
    locale_warnings = ["bad_date", "energy_mismatch", "period_year"]
    fee_warnings = ["energy_mismatch"]
    assert column(invoices, "data_quality_warnings") == [
        locale_warnings,
        [],
        locale_warnings,
        locale_warnings,
        fee_warnings,
        fee_warnings,
    ]


def test_per_invoice_reports_match_golden_values(invoices):
    costs_df = STANDARD_REPORTS["cost_per_kwh"](invoices).orderBy("vendor")
    assert column(costs_df, "effective_usd_per_kwh") == [
        0.165281,
        0.231690,
        0.154221,
        0.234583,
        0.177551,
        0.242703,
    ]
    pue_df = STANDARD_REPORTS["pue_analysis"](invoices).orderBy("vendor")
    assert column(pue_df, "pue_over_cap") == [
        -0.198,
        -0.065,
        -0.07,
        -0.08,
        -0.09,
        -0.09,
    ]
    assert column(STANDARD_REPORTS["top_invoices"](invoices), "invoice_number") == list(
        "162534"
    )


def test_totals_match_golden_values(invoices):
    assert tuple(STANDARD_REPORTS["summary_kpis"](invoices).first()) == (
        6,
        1306988.38,
        217831.40,
        6740614,
        1.3178,
    )
    assert tuple(dashboard.totals(invoices).first()) == (
        6,
        1306988.38,
        6740614,
        1.3178,
        0.193898,
        True,
        6,
        3,
    )
    currency_totals_df = STANDARD_REPORTS["spend_by_currency"](invoices).select(
        "currency", "total_local", "total_usd"
    )
    assert currency_totals_df.collect() == [
        ("EUR", 616938.42, 670585.24),
        ("GBP", 381522.00, 482939.24),
        ("CHF", 135048.23, 153463.90),
    ]


def test_period_over_period_matches_golden_values(invoices):
    assert [
        (row[0], row[1], *row[-2:])
        for row in STANDARD_REPORTS["period_over_period"](invoices).collect()
    ] == [
        ("2024-09", 321818.27, None, None),
        ("2024-10", 517716.72, 195898.45, 60.9),
        ("2024-11", 467453.39, -50263.33, -9.7),
    ]


def test_itemized_reconciliation_and_due_dates_match_golden_values(spark):
    rows = [
        {"extraction_id": index, "service_description": raw_date, "payment_note": terms}
        | {"subtotal": subtotal, "tax_amount": tax, "total_amount": total}
        | {
            "line_items": [
                {"line_total": 100.1},
                {"line_total": round(subtotal - 100.1, 2)},
            ]
        }
        for index, (raw_date, terms, subtotal, tax, total) in enumerate(ITEMIZED_BILLS)
    ]
    source_columns = {"invoice_date": "service_description", "due_date": "payment_note"}
    date_columns = {
        name: parse_iso_date(read_date(source))
        for name, source in source_columns.items()
    }
    itemized_df = create_df(spark, "itemized_invoices", rows).withColumns(date_columns)
    assert set(
        itemized.reconcile(itemized_df)
        .select("total_gap", "line_gap", "status")
        .collect()
    ) == {(0, 0, "ok")}
    overbilled_df = itemized.reconcile(
        itemized_df.withColumn("total_amount", itemized_df["total_amount"] + 0.51)
    )
    assert set(overbilled_df.select("total_gap", "status").collect()) == {
        (-0.51, "mismatch")
    }
    due_dates = [
        due_date and f"{due_date:%m-%d}"
        for due_date in column(payments.with_due_dates(itemized_df), "due_date")
    ]
    assert due_dates == [
        "10-03",
        None,
        "09-15",
        "08-21",
        "06-15",
        "11-14",
        "10-31",
        "12-05",
    ]
