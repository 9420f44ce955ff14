"""List, parse and audit a directory containing one JSON file per invoice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import strict_json
from wattledger.functions.columns import any_of, built_once, evaluate_once, labels_where
from wattledger.functions.dates import iso_time, parse_iso_date
from wattledger.functions.keys import RECORD_SUFFIX, STORE_PREFIX
from wattledger.functions.text import empty_to_null, strip
from wattledger.operators.ordering import with_position
from wattledger.schemas import RECORD_COLUMNS, RECORD_TYPES

# JSON keys that appear only in the legacy itemized schema.
LEGACY_SCHEMA_KEYS = ("invoice_id", "vendor_name")

LISTED_COLUMNS = (
    "vendor",
    "invoice_number",
    "invoice_date",
    "period",
    "currency",
    "total_amount",
    "total_amount_usd",
)

_READERS = {
    "string": strict_json.as_string,
    "date": strict_json.as_string,
    "double": strict_json.as_quoted_number,
    "int": strict_json.as_int,
    "array<string>": strict_json.as_strings,
}


def _has_record_suffix() -> Column:
    return F.col("object_key").endswith(RECORD_SUFFIX)


def _parse_json_files(files: DataFrame) -> DataFrame:
    """Parse files under the store prefix into ``record`` and flag valid JSON objects as ``readable``."""
    parsed = strict_json.with_parsed_json(
        files.filter(F.col("object_key").startswith(STORE_PREFIX)), "record", "body"
    )
    return parsed.withColumn("readable", strict_json.is_object("record"))


def parse_record_files(files: DataFrame) -> DataFrame:
    """Parse each record file into record columns and a ``readable`` flag, leaving the date as a string.

    A JSON type mismatch nulls only the affected column.
    """
    parsed = _parse_json_files(files.filter(_has_record_suffix()))
    return parsed.select("object_key", "modified_at", "readable", *_record_columns())


@built_once
def _record_columns() -> list[Column]:
    return [
        _READERS[sql_type](strict_json.get_field("record", name)).alias(name)
        for name, sql_type in RECORD_TYPES.items()
    ]


def filter_unreadable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files from :func:`parse_record_files` whose content is not exactly one JSON object."""
    return parsed_files.filter("NOT readable").select("object_key", "modified_at")


def to_typed_records(parsed_files: DataFrame) -> DataFrame:
    """Convert readable files from :func:`parse_record_files` to typed invoice records.

    Records are keyed by file name and versioned by modification time.
    """
    key_length = F.length("object_key") - len(STORE_PREFIX) - len(RECORD_SUFFIX)
    key = F.substr("object_key", F.lit(len(STORE_PREFIX) + 1), key_length)
    records = parsed_files.filter("readable").withColumn(
        "invoice_date", parse_iso_date("invoice_date")
    )
    return records.select(
        key.alias("record_key"),
        *RECORD_COLUMNS,
        iso_time("modified_at").alias("version_time")
    )


def to_dashboard_invoices(parsed_files: DataFrame) -> DataFrame:
    """Convert readable files from :func:`parse_record_files` to dashboard invoices.

    The sort keys are normalized so that invoices rank as in :func:`build_invoice_listing`.
    """
    sort_columns = {
        "record_key": F.col("object_key"),
        "invoice_date": empty_to_null("invoice_date"),
    }
    return parsed_files.filter("readable").withColumns(sort_columns)


def build_invoice_listing(parsed_files: DataFrame) -> DataFrame:
    """Number readable files from :func:`parse_record_files` by descending period and date, and add the total count."""
    newest_first = [
        F.desc(F.coalesce(column, F.lit(""))) for column in ("period", "invoice_date")
    ]
    records = parsed_files.filter("readable").select("object_key", *LISTED_COLUMNS)
    numbered = with_position(
        records, [*newest_first, "object_key"], "list_position", total="invoice_count"
    )
    return numbered.select(
        "object_key", "list_position", "invoice_count", *LISTED_COLUMNS
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Find files that would break a SQL table over the store or be omitted from the listing, with the reasons."""

    def get_field(name: str) -> Column:
        return strict_json.get_field("record", name)

    date = get_field("invoice_date")
    numeric_fields = [
        get_field(column)
        for column, sql_type in RECORD_TYPES.items()
        if sql_type == "double"
    ]
    body = strip("body")
    problems = {
        "wrong_suffix": ~_has_record_suffix(),
        "unreadable": ~F.col("readable"),
        "multi_line": F.col("readable") & (body.contains("\n") | body.contains("\r")),
        "old_layout": any_of(F.isnotnull(get_field(key)) for key in LEGACY_SCHEMA_KEYS),
        "bad_date": strict_json.has_value(date)
        & F.isnull(parse_iso_date(strict_json.as_string(date))),
        "bad_number": any_of(
            strict_json.has_value(field) & F.isnull(strict_json.as_number(field))
            for field in numeric_fields
        ),
    }
    audited = _parse_json_files(files).withColumn(
        "problems", evaluate_once(labels_where(problems))
    )
    return audited.filter(F.size("problems") > 0).select(
        "object_key", "modified_at", "problems"
    )
