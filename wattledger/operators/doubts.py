"""Human-readable data quality warnings for invoice reviewers, with the values that triggered them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import strict_json
from wattledger.functions.amounts import read_amount
from wattledger.functions.arithmetic import cents, exact_add
from wattledger.functions.columns import map_lookup, all_not_null
from wattledger.functions.text import clean
from wattledger.operators.configuration import configured_rate
from wattledger.operators.curation import energy_charge, net_amount
from wattledger.schemas import NUMBER_FIELDS

# Message template per warning kind; {} is replaced with the field name from the warning code.
WARNING_MESSAGES = {
    "unreadable": "The value of {} could not be read as a number and was dropped",
    "negative": "The value of {} was negative and was dropped",
    "below_one": "The value of {} was under 1, which no facility can reach, and was dropped",
    "bad_date": "The invoice date is in no known form and was kept as written",
    "bad_period": "The billing period is in no known form and was kept as written",
    "usd_no_currency": "The total was not converted, because the invoice names no currency",
    "usd_no_rates": "The total was not converted, because no exchange rates were configured",
    "usd_unsupported": "The total was not converted, because its currency has no exchange rate",
    "usd_bad_rate": "The total was not converted, because the configured rate is not positive",
    "tax_exceeds_total": "The tax is greater than the total",
    "energy_mismatch": "Energy times price times PUE is far from the total net of tax",
    "period_year": "The billing period and the invoice date lie in different years",
}


def _explode_warnings(df: DataFrame) -> DataFrame:
    """Explode to one row per ``warning``, with a 1-based ``warning_number``, its ``kind`` and its ``field_name``."""
    exploded = df.select(
        "*", F.posexplode("data_quality_warnings").alias("index", "warning")
    )
    code_parts = F.split(F.substring_index("warning", " ", 1), ":", 2)
    warning_cols = {
        "warning_number": F.col("index") + 1,
        "kind": F.get(code_parts, 0),
        "field_name": F.get(code_parts, 1),
    }
    return exploded.filter(all_not_null("warning")).withColumns(warning_cols)


def explain_warnings(invoices: DataFrame) -> DataFrame:
    """Return one row per stored warning with its kind, field, ``details`` (the text after the code) and message.

    Warnings of an unknown kind use the stored text as their message.
    """
    details = clean(F.regexp_extract("warning", "(?s) (.*)", 1))
    base_message = F.replace(
        map_lookup("kind", WARNING_MESSAGES),
        F.lit("{}"),
        F.coalesce("field_name", F.lit("a field")),
    )
    full_message = F.concat(
        base_message,
        F.coalesce(F.concat(F.lit(" ("), details, F.lit(").")), F.lit(".")),
    )
    return _explode_warnings(invoices).select(
        *("record_key", "warning_number", "kind", "field_name"),
        details.alias("details"),
        F.coalesce(full_message, "warning").alias("message"),
    )


def _case_when(column: str, cases: dict[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col(column) == value, result) for value, result in cases.items()]
    )


def collect_warning_evidence(checked_answers: DataFrame) -> DataFrame:
    """Return one row per warning from :func:`~wattledger.operators.curation.collect_warnings`, with its values.

    ``found_text`` or ``found_value`` holds the offending value, even if it was dropped from the record. Cross-field
    checks also include the value it was compared with and, for amounts, the absolute difference as ``gap``.
    """
    raw_value = _case_when(
        "field_name",
        {field: strict_json.get_field("answer", field) for field in NUMBER_FIELDS},
    )
    raw_text = strict_json.as_string("_answered")
    json_type = F.lower(
        F.regexp_substr(
            strict_json.json_type("_answered"), F.lit("^(BOOLEAN|ARRAY|OBJECT)")
        )
    )
    found_texts = {
        "unreadable": F.coalesce(raw_text, json_type),
        "bad_date": F.col("invoice_date_text"),
        **dict.fromkeys(["bad_period", "period_year"], F.col("period")),
        **dict.fromkeys(["usd_unsupported", "usd_bad_rate"], F.col("currency")),
    }
    found_values = {
        **dict.fromkeys(
            ["negative", "below_one"],
            F.nvl(strict_json.as_number("_answered"), read_amount(raw_text)),
        ),
        "usd_bad_rate": configured_rate(),
        "tax_exceeds_total": F.col("tax_amount"),
        "energy_mismatch": energy_charge(),
    }
    compared_values = {
        "tax_exceeds_total": F.col("total_amount"),
        "energy_mismatch": net_amount(),
    }
    warnings = _explode_warnings(checked_answers).withColumn("_answered", raw_value)
    evidence = warnings.select(
        "response_id",
        F.col("warning_number").alias("position"),
        F.col("warning").alias("code"),
        _case_when("kind", found_texts).alias("found_text"),
        _case_when("kind", found_values).alias("found_value"),
        _case_when("kind", {"period_year": F.col("invoice_date_text")}).alias(
            "compared_text"
        ),
        _case_when("kind", compared_values).alias("compared_value"),
    )
    return evidence.distinct().withColumn(
        "gap", cents(F.abs(exact_add("found_value", -F.col("compared_value"))))
    )
