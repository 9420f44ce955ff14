"""Operators for invoices in the legacy schema, which has line items instead of energy figures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.amounts import null_if_implausible
from wattledger.functions.arithmetic import (
    cents,
    exact_add,
    exact_sum,
    sum_or_zero,
    to_usd,
)
from wattledger.functions.columns import all_not_null
from wattledger.functions.dates import iso_time
from wattledger.functions.keys import record_key_or_fallback
from wattledger.functions.text import (
    clean,
    empty_to_null,
    fill_unknown,
    collapse_whitespace,
    strip,
)
from wattledger.operators.configuration import configured_rate, with_settings_as_of
from wattledger.operators.ordering import latest_per_key

# Sort order that determines the latest extraction of an invoice.
EXTRACTION_ORDER = ("extracted_at", "extraction_id")

# Maximum rounding difference allowed when reconciling an invoice's amounts.
RECONCILE_TOLERANCE = 0.50


def latest_extractions(extractions: DataFrame) -> DataFrame:
    """Return the latest extraction per invoice. Rows missing a vendor or invoice id can't be matched and are kept."""
    has_invoice_key = all_not_null(
        empty_to_null("vendor_name"), empty_to_null("invoice_id")
    )
    dedup_keys = [
        "vendor_name",
        "invoice_id",
        F.when(~has_invoice_key, F.col("extraction_id")),
    ]
    return latest_per_key(extractions, dedup_keys, EXTRACTION_ORDER)


def _explode_line_items(extractions: DataFrame) -> DataFrame:
    exploded = extractions.select(
        "*", F.posexplode("line_items").alias("index", "line")
    )
    return exploded.filter(all_not_null("line")).select(
        "*", (F.col("index") + 1).alias("line_number"), "line.*"
    )


def explode_lines(extractions: DataFrame) -> DataFrame:
    """Return one row per line item as extracted, numbered by its position in the invoice."""
    return _explode_line_items(extractions).select(
        "extraction_id",
        "line_number",
        "invoice_id",
        "vendor_name",
        "currency",
        "line.*",
    )


def _impute_line_items(extractions: DataFrame) -> DataFrame:
    has_lines = F.coalesce(F.exists("line_items", F.isnotnull), F.lit(False))
    fallback_line = F.struct(
        F.col("service_description").alias("description"),
        F.lit(1.0).alias("quantity"),
        F.col("total_amount").alias("unit_price"),
        F.col("total_amount").alias("line_total"),
    )
    has_description = strip("service_description") != ""
    items = F.when(~F.col("from_total"), F.col("line_items")).when(
        has_description, F.array(fallback_line)
    )
    return (
        _explode_line_items(
            extractions.withColumn("from_total", ~has_lines).withColumn(
                "line_items", items
            )
        )
        .withColumn("quantity", F.coalesce("quantity", F.lit(1.0)))
        .withColumn(
            "unit_price",
            F.coalesce("unit_price", F.try_divide("line_total", "quantity")),
        )
    )


def impute_lines(extractions: DataFrame) -> DataFrame:
    """Return line items, defaulting a missing quantity to 1 and deriving a missing unit price.

    An invoice with a service description but no line items gets a single line for its total, flagged ``from_total``.
    """
    return _impute_line_items(extractions).select(
        "extraction_id",
        "line_number",
        "description",
        "quantity",
        "unit_price",
        "line_total",
        "from_total",
    )


def reconcile(
    extractions: DataFrame, tolerance: float = RECONCILE_TOLERANCE
) -> DataFrame:
    """Check that line items sum to the subtotal and that subtotal plus tax equals the total.

    ``status`` is ok, mismatch or unchecked. An invoice with a total but no tax is treated as untaxed, and its subtotal
    defaults to the total.
    """
    is_untaxed = F.isnotnull("total_amount") & F.isnull("tax_amount")
    line_sum = F.aggregate(
        "line_items.line_total",
        F.lit(None).cast("double"),
        lambda acc, amount: F.coalesce(exact_add(acc, amount), acc, amount),
    )
    amount_cols = {
        "subtotal": F.coalesce("subtotal", F.when(is_untaxed, F.col("total_amount"))),
        "tax_amount": F.when(is_untaxed, 0.0).otherwise(F.col("tax_amount")),
        "line_sum": line_sum,
    }
    gap_cols = {
        "total_gap": exact_add("subtotal", "tax_amount", -F.col("total_amount")),
        "line_gap": exact_add("line_sum", -F.col("subtotal")),
    }
    max_gap = F.greatest(F.abs("total_gap"), F.abs("line_gap"))
    status = (
        F.when(F.isnull(max_gap), "unchecked")
        .when(max_gap > tolerance, "mismatch")
        .otherwise("ok")
    )
    return (
        extractions.withColumns(amount_cols)
        .withColumns(gap_cols)
        .withColumns({name: cents(name) for name in ("line_sum", *gap_cols)})
        .select(
            "extraction_id",
            "subtotal",
            "tax_amount",
            "total_amount",
            "line_sum",
            *gap_cols,
            status.alias("status"),
        )
    )


def spend_by_service(extractions: DataFrame) -> DataFrame:
    """Aggregate spend, quantity and unit price range by service and currency over deduplicated invoices."""
    service = fill_unknown(F.lower(collapse_whitespace(strip("description"))))
    currency = fill_unknown(F.upper(strip("currency")))
    return (
        _impute_line_items(latest_extractions(extractions))
        .withColumns({"service": service, "currency": currency})
        .groupBy("service", "currency")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("extraction_id").alias("invoice_count"),
            exact_sum("quantity").alias("total_quantity"),
            cents(sum_or_zero("line_total")).alias("total_spend"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
        )
    )


def migrate(extractions: DataFrame, configs: DataFrame) -> DataFrame:
    """Migrate the latest extraction per record key to the current schema, using exchange rates as of extraction time.

    Only columns that can be populated from the legacy schema are returned; the store fills the rest with null.
    """
    records = extractions.select(
        F.col("extraction_id").alias("write_id"),
        "extracted_at",
        clean("vendor_name").alias("vendor"),
        clean("invoice_id").alias("invoice_number"),
        "invoice_date",
        F.upper(clean("currency")).alias("currency"),
        *[
            null_if_implausible(amount, amount).alias(amount)
            for amount in ("total_amount", "tax_amount")
        ],
    ).withColumn("record_key", record_key_or_fallback("invoice_number", "extracted_at"))
    latest_records = latest_per_key(
        records, ["record_key"], ["extracted_at", "write_id"]
    )
    rate = configured_rate()
    return (
        with_settings_as_of(latest_records, configs, "extracted_at")
        .select(
            *records.columns,
            F.when(all_not_null("total_amount") & (rate > 0), rate).alias("usd_rate"),
        )
        .withColumns(
            {
                "total_amount_usd": to_usd("total_amount", "usd_rate"),
                "processed_at": iso_time("extracted_at"),
            }
        )
        .drop("extracted_at")
    )
