"""Parse raw model responses into typed invoice fields and validation warnings.

Parsing uses only projections, so there is no shuffle and Spark prunes any columns the caller doesn't use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import strict_json
from wattledger.functions.amounts import is_finite, null_if_implausible, read_amount
from wattledger.functions.columns import (
    built_once,
    evaluate_once,
    is_true,
    labels_where,
)
from wattledger.functions.dates import read_date, read_period, parse_iso_date
from wattledger.functions.keys import source_file
from wattledger.functions.text import clean, strip
from wattledger.operators.ordering import latest_per_key
from wattledger.schemas import (
    EXTRACTED_FIELDS,
    NUMBER_FIELDS,
    PUE_FIELDS,
    REQUIRED_FIELDS,
)

# Sort columns used to select the latest answer.
ANSWER_ORDER = ("responded_at", "response_id")

# The model may return its own USD conversion, which is used only when no rate is configured.
EXPECTED_KEYS = (*EXTRACTED_FIELDS, "usd_rate", "total_amount_usd")

CODE_FENCE = r"(?s)```(?:json)?(.*?)```"


def extract_json_candidate(text: Column) -> Column:
    """Extract candidate JSON from the first code fence, falling back to the outermost braces, then the full text."""
    first_brace = F.instr(text, "{")
    last_brace = F.length(text) - F.length(F.substring_index(text, "}", -1))
    return (
        F.when(
            text.contains("```") & text.rlike(CODE_FENCE),
            strip(F.regexp_extract(text, CODE_FENCE, 1)),
        )
        .when(
            first_brace.between(1, last_brace),
            text.substr(first_brace, last_brace - first_brace + 1),
        )
        .otherwise(strip(text))
    )


def parse_response_json(responses: DataFrame) -> DataFrame:
    """Add ``json_text``, the parsed ``answer`` and a ``status``: no_response, invalid_json, not_object or ok."""
    candidates = responses.withColumn(
        "json_text", extract_json_candidate(F.col("raw_response"))
    )
    status = (
        F.when(F.isnull("json_text"), "no_response")
        .when(F.isnull("answer"), "invalid_json")
        .when(strict_json.is_object("answer"), "ok")
        .otherwise("not_object")
    )
    text_fields = [field for field in EXTRACTED_FIELDS if field not in NUMBER_FIELDS]
    candidates = candidates.withColumn(
        "_json", strict_json.quote_long_integers("json_text", text_fields)
    )
    return (
        strict_json.with_parsed_json(candidates, "answer", "_json")
        .withColumn("status", status)
        .drop("_json")
    )


def audit_keys(responses: DataFrame) -> DataFrame:
    """Report the missing, null and unexpected keys of each response that parses as a JSON object."""
    expected = F.lit(list(EXPECTED_KEYS))
    keys = F.map_keys("members")
    null_keys = F.map_keys(
        F.map_filter("members", lambda _, value: ~strict_json.has_value(value))
    )
    return (
        parse_response_json(responses)
        .filter("status = 'ok'")
        .withColumn("members", strict_json.as_map("answer"))
        .select(
            "response_id",
            F.sort_array(F.array_except(expected, keys)).alias("absent_keys"),
            F.sort_array(F.array_intersect(expected, null_keys)).alias("null_keys"),
            F.sort_array(F.array_except(keys, expected)).alias("extra_keys"),
        )
        .distinct()
    )


def parse_answers(responses: DataFrame) -> DataFrame:
    """Add normalised fields and validation results to every response, without deduplicating.

    The output has the columns from :func:`parse_response_json`, one column per extracted field, and:

    - ``invoice_date_text``: the date as yyyy-MM-dd; like ``period``, it keeps the original text if parsing fails;
    - ``number_warnings``, ``bad_date`` and ``bad_period``: which values failed to parse or were discarded as invalid;
    - ``reason`` and ``missing_fields``: the rejection reason (null if accepted) and any missing required fields.
    """
    answers = parse_response_json(responses)
    # Use a separate projection per step so that values reused by the next step are computed only once.
    for step in (
        _extract_fields,
        _parse_amounts,
        _validate_values,
        _find_missing_fields,
        _derive_rejection_reason,
        _parse_dates,
        _finalize_fields,
    ):
        answers = answers.withColumns(step())
    return answers.drop(
        *[column for column in answers.columns if column.startswith("_")]
    )


@built_once
def _extract_fields() -> dict[str, Column]:
    columns = {}
    for field in EXTRACTED_FIELDS:
        value = strict_json.get_field("answer", field)
        if field in NUMBER_FIELDS:
            columns[field] = strict_json.as_number(value)
            columns[f"_printed_{field}"] = strict_json.as_string(value)
            columns[f"_given_{field}"] = strict_json.has_value(value)
        else:
            columns[field] = clean(strict_json.as_text(value))
    return columns


@built_once
def _parse_amounts() -> dict[str, Column]:
    return {
        field: F.coalesce(field, read_amount(f"_printed_{field}"))
        for field in NUMBER_FIELDS
    }


@built_once
def _validate_values() -> dict[str, Column]:
    warning_conditions = {}
    for field in NUMBER_FIELDS:
        is_valid_number = is_true(is_finite(field))
        warning_conditions[f"unreadable:{field}"] = (
            F.col(f"_given_{field}") & ~is_valid_number
        )
        warning_conditions[f"negative:{field}"] = is_valid_number & (F.col(field) < 0)
    for field in PUE_FIELDS:
        warning_conditions[f"below_one:{field}"] = (F.col(field) >= 0) & (
            F.col(field) < 1
        )
    return {field: null_if_implausible(field, field) for field in NUMBER_FIELDS} | {
        "number_warnings": labels_where(warning_conditions),
        "currency": F.upper("currency"),
        "country_code": F.substring(F.upper("country_code"), 1, 2),
    }


@built_once
def _find_missing_fields() -> dict[str, Column]:
    is_parsed = F.col("status") == "ok"
    return {
        "missing_fields": labels_where(
            {field: is_parsed & F.isnull(field) for field in REQUIRED_FIELDS}
        )
    }


@built_once
def _derive_rejection_reason() -> dict[str, Column]:
    status = F.col("status")
    reason = F.when(status != "ok", status).when(
        F.size("missing_fields") > 0, "missing_fields"
    )
    return {"reason": evaluate_once(reason)}


@built_once
def _parse_dates() -> dict[str, Column]:
    return {"_day": read_date("invoice_date"), "_month": read_period("period")}


@built_once
def _finalize_fields() -> dict[str, Column]:
    return {
        "invoice_date_text": F.coalesce("_day", "invoice_date"),
        "invoice_date": parse_iso_date("_day"),
        "bad_date": F.isnotnull("invoice_date") & F.isnull("_day"),
        "period": F.coalesce("_month", "period"),
        "bad_period": F.isnotnull("period") & F.isnull("_month"),
    }


def select_validation_results(answers: DataFrame, *columns: str) -> DataFrame:
    """Select the source metadata, validation results and any additional ``columns`` from parsed answers.

    The raw response is kept only for rejected answers, which halves the data to cache or shuffle.
    """
    metadata_columns = [
        "response_id",
        "document_id",
        "bucket_name",
        "object_key",
        "responded_at",
        "duration_ms",
    ]
    raw_text = F.when(F.isnotnull("reason"), F.col("raw_response"))
    return answers.select(
        *metadata_columns,
        "reason",
        "missing_fields",
        raw_text.alias("raw_response"),
        *columns,
    )


def filter_accepted(answers: DataFrame) -> DataFrame:
    """Return the parsed answers that passed validation."""
    return answers.filter(F.isnull("reason"))


def filter_rejected(answers: DataFrame) -> DataFrame:
    """Return the distinct answers that failed validation, with their rejection reason and raw response."""
    return (
        answers.filter(F.isnotnull("reason"))
        .select(
            "response_id",
            source_file("bucket_name", "object_key").alias("source_file"),
            "reason",
            "missing_fields",
            "document_id",
            "responded_at",
            "raw_response",
        )
        .distinct()
    )


def latest_per_document(answers: DataFrame) -> DataFrame:
    """Return the latest answer for each document."""
    return latest_per_key(answers, ["document_id"], ANSWER_ORDER)


def extra_fields(answer_column: str) -> Column:
    """Return the answer's unexpected keys and their values as a JSON object, or null if there are none."""
    extras = F.map_filter(
        strict_json.as_map(answer_column), lambda key, _: ~key.isin(*EXPECTED_KEYS)
    )
    return F.nullif(F.to_json(extras), F.lit("{}"))
