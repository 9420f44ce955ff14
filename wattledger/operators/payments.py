"""Due dates and payment status of itemized invoices, derived from their payment terms and notes."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.arithmetic import cents, sum_or_zero
from wattledger.functions.text import (
    NO_LETTER_BEFORE,
    WHITESPACE_PATTERN,
    fill_unknown,
    collapse_whitespace,
    strip,
    build_phrase_regex,
)
from wattledger.operators.itemized import latest_extractions

STATUSES = ("OVERDUE", "PAID", "UNPAID")

NET_TERM = rf"{NO_LETTER_BEFORE}(?i:net){WHITESPACE_PATTERN}*([0-9]{{1,3}})(?![0-9])"
ZERO_BALANCE = r"balance(?: due)?: 0[0.,]*+(?![0-9])"

# (status, pattern) rules for payment notes. The first match wins, so "not paid" is never classified as "paid".
STATUS_RULES = (
    ("PAID", f"{build_phrase_regex('paid in full')}|{ZERO_BALANCE}"),
    ("OVERDUE", build_phrase_regex("overdue", "past due")),
    (
        "UNPAID",
        build_phrase_regex(
            "unpaid", "not paid", "not yet paid", "outstanding", "please pay"
        ),
    ),
    ("PAID", build_phrase_regex("paid", "settled", "payment received")),
)

# Maximum days past due (inclusive) for each aging bucket.
AGING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}


def stated_status() -> Column:
    """Return the stored ``payment_status`` trimmed and uppercased, or null if it is not a valid status."""
    status = F.upper(strip("payment_status"))
    return F.when(status.isin(*STATUSES), status)


def with_due_dates(extractions: DataFrame) -> DataFrame:
    """Fill a missing ``due_date`` from a 'Net N' term, adding ``net_days`` and ``due_source`` (stated or terms)."""
    derived_due_date = F.date_add("invoice_date", "net_days")
    source = F.when(F.isnotnull("due_date"), "stated").when(
        F.isnotnull(derived_due_date), "terms"
    )
    with_terms = extractions.withColumn(
        "net_days", F.regexp_extract("payment_note", NET_TERM, 1)
    )
    with_terms = with_terms.withColumn(
        "net_days", F.nullif("net_days", F.lit("")).cast("int")
    )
    return with_terms.withColumns(
        {"due_date": F.coalesce("due_date", derived_due_date), "due_source": source}
    )


def with_payment_status(extractions: DataFrame) -> DataFrame:
    """Fill a missing or invalid ``payment_status`` from the payment note, adding ``status_source`` (stated or note)."""
    derived_status = F.coalesce(
        *[
            F.when(F.col("_note").rlike(pattern), status)
            for status, pattern in STATUS_RULES
        ]
    )
    source = F.when(F.isnotnull("_stated"), "stated").when(
        F.isnotnull("payment_status"), "note"
    )
    return (
        extractions.withColumns(
            {
                "_stated": stated_status(),
                "_note": collapse_whitespace(F.lower("payment_note")),
            }
        )
        .withColumn("payment_status", F.coalesce("_stated", derived_status))
        .withColumn("status_source", source)
        .drop("_stated", "_note")
    )


def payables_aging(extractions: DataFrame, report_date: datetime.date) -> DataFrame:
    """Sum open amounts by vendor, currency and aging bucket as of ``report_date``. An unknown status counts as open."""
    days_past_due = F.datediff(F.lit(report_date), "due_date")
    aging_bucket = F.coalesce(
        F.when(F.isnull("due_date"), "no_due_date"),
        *[
            F.when(days_past_due <= max_days, name)
            for name, max_days in AGING_BUCKETS.items()
        ],
        F.lit("over_90"),
    )
    invoices = with_payment_status(with_due_dates(latest_extractions(extractions)))
    return (
        invoices.filter(~F.col("payment_status").eqNullSafe("PAID"))
        .withColumns(
            {
                "vendor_name": fill_unknown("vendor_name"),
                "currency": fill_unknown("currency"),
                "age_band": aging_bucket,
            }
        )
        .groupBy("vendor_name", "currency", "age_band")
        .agg(
            F.count("*").alias("invoice_count"),
            cents(sum_or_zero("total_amount")).alias("open_amount"),
        )
    )
