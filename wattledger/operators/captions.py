"""Rule-based extraction of invoice fields from page text, using printed captions and the letterhead."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.amounts import null_if_implausible, read_amount
from wattledger.functions.arithmetic import exact_add
from wattledger.functions.columns import (
    built_once,
    evaluate_once,
    map_lookup,
    all_not_null,
)
from wattledger.functions.dates import (
    format_year_month,
    read_date,
    read_period,
    parse_iso_date,
)
from wattledger.functions.text import (
    WHITESPACE_PATTERN,
    clean,
    strip,
    build_phrase_regex,
)
from wattledger.models import CURRENCY_SYMBOLS, CURRENCY_WORDS
from wattledger.operators.answers import filter_accepted, latest_per_document
from wattledger.operators.joins import lookup_join
from wattledger.schemas import NUMBER_FIELDS

# Matches the separator between the start and end dates of a billing period.
RANGE_SEPARATOR = " – | (?i:to) "

CAPTIONED_FIELDS = (
    "vendor",
    "invoice_number",
    "invoice_date",
    "period",
    "subtotal",
    *NUMBER_FIELDS,
)
COMPARED_TEXTS = (
    "vendor",
    "invoice_number",
    "invoice_date_text",
    "period",
    "currency",
    "country_code",
)
AGREEMENT_TOLERANCE = 0.000001


def _nonblank_line(line_number: int) -> Column:
    """Return the page's nth non-blank line (1-based), with surrounding whitespace stripped."""
    preceding_lines = rf"(?:[^\r\n]++{WHITESPACE_PATTERN}*+){{{line_number - 1}}}"
    return clean(
        F.regexp_extract(
            "page_text", rf"\A{WHITESPACE_PATTERN}*+{preceding_lines}([^\r\n]*)", 1
        )
    )


def _with_origin(documents: DataFrame, countries: DataFrame) -> DataFrame:
    country_lookup = countries.groupBy(F.lower("printed_name").alias("_printed")).agg(
        F.min_by(F.struct("country", "country_code", "currency"), "printed_name").alias(
            "_place"
        )
    )
    currency_marker = F.regexp_extract(
        "page_text",
        f"[{''.join(CURRENCY_SYMBOLS)}]|{build_phrase_regex(*CURRENCY_WORDS)}",
        0,
    )
    detected_currency = map_lookup(currency_marker, CURRENCY_SYMBOLS | CURRENCY_WORDS)
    city = F.translate(F.try_element_at("_address", F.lit(-2)), "0123456789", "")
    origin_columns = {
        "city": F.when(F.isnotnull("_place"), clean(city)),
        "country": F.col("_place.country"),
        "country_code": F.col("_place.country_code"),
        "currency": F.coalesce("_marked", "_place.currency"),
        "currency_source": F.when(F.isnotnull("_marked"), "symbol").when(
            F.isnotnull("_place"), "country"
        ),
    }
    return (
        documents.withColumns(
            {"_address": F.split(_nonblank_line(2), ","), "_marked": detected_currency}
        )
        .withColumn("_printed", F.lower(strip(F.try_element_at("_address", F.lit(-1)))))
        .transform(lookup_join, country_lookup, "_printed", "left")
        .withColumns(origin_columns)
    )


def infer_origin(documents: DataFrame, countries: DataFrame) -> DataFrame:
    """Infer each document's location (from the address below the vendor line) and currency.

    The currency comes from the first currency marker on the page, falling back to the country's currency.
    """
    enriched = _with_origin(documents, countries)
    return enriched.select(
        "document_id", "city", "country", "country_code", "currency", "currency_source"
    )


def _with_matches(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``matches``: all labelled values on the page, sorted by priority and position, without shuffling documents.

    The caption list is small and manually maintained, so it is aggregated into a single map sent to every task.
    """
    field_mappings = F.collect_list(F.struct("priority", "field_name"))
    by_caption = labels.groupBy(F.lower("caption").alias("caption")).agg(
        field_mappings.alias("meanings")
    )
    caption_map = by_caption.agg(
        F.map_from_entries(F.collect_list(F.struct("caption", "meanings")))
    ).scalar()

    def match_segment(segment: Column, position: Column) -> Column:
        caption = F.lower(
            strip(F.substring_index(F.substring_index(segment, ":", 1), "(", 1))
        )
        value = strip(F.substr(segment, F.instr(segment, ":") + 1))

        def build_match(label: Column) -> Column:
            columns = {
                "priority": label["priority"],
                "position": position,
                "field_name": label["field_name"],
            }
            return F.struct(
                *[column.alias(name) for name, column in columns.items()],
                value.alias("raw_value"),
            )

        return F.transform(
            F.coalesce(F.try_element_at("_captions", caption), F.array()), build_match
        )

    segments = F.filter(
        F.split(F.coalesce("page_text", F.lit("")), r"[\n\r|]"),
        lambda segment: segment.contains(":"),
    )
    matches = F.filter(
        F.flatten(F.transform(segments, match_segment)),
        lambda match: match["raw_value"] != "",
    )
    return documents.withColumn("_captions", caption_map).withColumn(
        "matches", evaluate_once(F.sort_array(matches))
    )


def labelled_fields(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Extract each field's raw value from its best caption match: lowest priority value, then first on the page."""
    best_matches = F.transform(F.array_distinct("matches.field_name"), _best_match)
    matched_fields = _with_matches(documents, labels).select(
        "document_id", F.inline(best_matches)
    )
    return matched_fields.select("document_id", "field_name", "raw_value", "priority")


def _best_match(field: Column) -> Column:
    return F.get(
        "matches", F.array_position("matches.field_name", field).cast("int") - 1
    )


def _extract_raw_values(
    documents: DataFrame, labels: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return one row per document with its letterhead details and a raw text column per field."""
    values = [
        _best_match(F.lit(field))["raw_value"].alias(field)
        for field in CAPTIONED_FIELDS
    ]
    pages = _with_matches(_with_origin(documents, countries), labels)
    return pages.select(
        "document_id",
        _nonblank_line(1).alias("first_line"),
        "currency",
        "country_code",
        *values,
    )


@built_once
def _parsing_steps() -> list[dict[str, Column]]:
    amount_fields = ("subtotal", *NUMBER_FIELDS)
    range_start = clean(
        F.regexp_extract("period", rf"(?s)\A(.*?)(?:{RANGE_SEPARATOR})", 1)
    )
    is_untaxed = F.col("_no_tax_line") & all_not_null("total_amount", "subtotal")
    return [
        {
            "_no_tax_line": F.isnull("tax_amount"),
            **{field: read_amount(field) for field in amount_fields},
        },
        {field: null_if_implausible(field, field) for field in amount_fields},
        {
            "invoice_date_text": F.coalesce(read_date("invoice_date"), "invoice_date"),
            "_start": range_start,
        },
        {"_start": read_date("_start")},
        {
            "period": F.coalesce(
                format_year_month(parse_iso_date("_start")),
                read_period("period"),
                "period",
            ),
            "tax_amount": F.when(is_untaxed, 0.0).otherwise(F.col("tax_amount")),
            "vendor": F.coalesce("vendor", "first_line"),
        },
    ]


def invoices_by_rules(
    documents: DataFrame, labels: DataFrame, countries: DataFrame
) -> DataFrame:
    """Extract one typed record per document, using the same value parsers as for model answers.

    The vendor defaults to the page's first line, and a date range maps to the month of its start date. Tax defaults
    to zero when the invoice has a total and a subtotal but no tax line.
    """
    records = _extract_raw_values(documents, labels, countries)
    for step in _parsing_steps():
        records = records.withColumns(step)
    is_complete = all_not_null(
        "vendor", "invoice_number", "invoice_date_text", "total_amount"
    )
    return records.select(
        "document_id", *COMPARED_TEXTS, *NUMBER_FIELDS, is_complete.alias("complete")
    )


def compare_with_model(rule_records: DataFrame, answers: DataFrame) -> DataFrame:
    """Compare each document's rule-based record with its latest accepted answer and count the outcomes per field."""
    fields = (*COMPARED_TEXTS, *NUMBER_FIELDS)
    joined = rule_records.alias("rules").join(
        latest_per_document(filter_accepted(answers)).alias("model"), "document_id"
    )
    outcomes = ("agree", "differ", "rules_only", "model_only", "neither")
    per_document = joined.select(
        *[_comparison_status(field).alias(field) for field in fields]
    )
    comparisons = per_document.unpivot([], None, "field_name", "verdict")
    # Report every field, even when there are no documents to compare.
    all_fields = rule_records.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))).alias("field_name")
    )
    return (
        comparisons.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            *[
                F.count_if(F.col("verdict") == outcome).alias(outcome)
                for outcome in outcomes
            ]
        )
    )


def _comparison_status(field: str) -> Column:
    rule_value = F.col(f"rules.{field}")
    model_value = F.col(f"model.{field}")
    is_match = rule_value == model_value
    if field in NUMBER_FIELDS:
        is_match = is_match | (
            F.abs(exact_add(rule_value, -model_value)) <= AGREEMENT_TOLERANCE
        )
    return (
        F.when(is_match, "agree")
        .when(all_not_null(rule_value, model_value), "differ")
        .when(all_not_null(rule_value), "rules_only")
        .when(all_not_null(model_value), "model_only")
        .otherwise("neither")
    )
