"""Checks that flag invoices for manual review, and data quality metrics for the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.arithmetic import safe_divide, sum_or_zero
from wattledger.functions.columns import is_true, all_not_null
from wattledger.functions.text import fill_unknown
from wattledger.operators.configuration import UNKNOWN_MODEL
from wattledger.operators.joins import lookup_join
from wattledger.operators.medians import exact_medians
from wattledger.schemas import PIPELINE_VERSION, REQUIRED_FIELDS

# Business thresholds: invoices at or above this USD amount, or above this PUE, are flagged for review.
HIGH_VALUE_USD = 50000
PUE_WARNING_THRESHOLD = 1.5

# Invoices that match on all of these columns represent the same charge.
CHARGE_KEYS = ["vendor", "period", "currency", "total_amount"]


def threshold_flag_columns(
    high_value_usd: Column | float, pue_threshold: Column | float
) -> dict[str, Column]:
    """Build the ``high_value`` and ``pue_warning`` flags. A flag is false if its value or threshold is null."""
    return {
        "high_value": is_true(F.col("total_amount_usd") >= high_value_usd),
        "pue_warning": is_true(F.col("current_pue") > pue_threshold),
    }


def threshold_flags(
    invoices: DataFrame,
    high_value_usd: float = HIGH_VALUE_USD,
    pue_threshold: float = PUE_WARNING_THRESHOLD,
) -> DataFrame:
    """Return high-value or high-PUE invoices, with a flag for each condition."""
    projected = invoices.select(
        "record_key", "vendor", "invoice_number", "total_amount_usd", "current_pue"
    )
    return projected.withColumns(
        threshold_flag_columns(high_value_usd, pue_threshold)
    ).filter("high_value OR pue_warning")


def warning_counts(invoices: DataFrame) -> DataFrame:
    """Count warnings and affected invoices by vendor and code, with the share of the vendor's invoices affected."""
    codes = F.transform(
        F.array_compact("data_quality_warnings"),
        lambda warning: F.substring_index(warning, " ", 1),
    )
    invoice_codes = invoices.select(
        fill_unknown("vendor").alias("vendor"), codes.alias("codes")
    )
    vendor_counts = invoice_codes.groupBy("vendor").agg(
        F.count("*").alias("vendor_invoices")
    )
    # Count only a code's first occurrence per invoice to avoid the extra shuffle of a distinct count.
    is_first_occurrence = F.array_position("codes", F.col("code")) == F.col("index") + 1
    code_counts = (
        invoice_codes.select("*", F.posexplode("codes").alias("index", "code"))
        .groupBy("vendor", "code")
        .agg(
            F.count("*").alias("warning_count"),
            F.count_if(is_first_occurrence).alias("invoice_count"),
        )
    )
    share = F.col("invoice_count") / F.col("vendor_invoices")
    return lookup_join(code_counts, vendor_counts, "vendor").select(
        *code_counts.columns, share.alias("invoice_share")
    )


def filter_by_version(
    invoices: DataFrame, version: str = PIPELINE_VERSION
) -> DataFrame:
    """Return the records written with the given pipeline version."""
    return invoices.filter(F.col("pipeline_version") == version)


def records_by_version(invoices: DataFrame) -> DataFrame:
    """Summarize record counts, completeness and USD totals by pipeline version and model."""
    versions = invoices.withColumns(
        {
            "record_version": F.coalesce("pipeline_version", F.lit("unknown")),
            "model_id": F.coalesce("bedrock_model_used", F.lit(UNKNOWN_MODEL)),
        }
    )
    return versions.groupBy("record_version", "model_id").agg(
        (F.col("record_version") == PIPELINE_VERSION).alias("is_current"),
        F.count("*").alias("invoice_count"),
        F.count_if(all_not_null(*REQUIRED_FIELDS)).alias("complete_count"),
        F.count_if(F.size("data_quality_warnings") > 0).alias("warned_count"),
        sum_or_zero("total_amount_usd").alias("total_usd"),
    )


def _billing_order() -> Column:
    """Build a sort key on invoice date and processing time (nulls last), with invoice number as the tiebreaker."""
    sort_fields = [
        field
        for column in ("invoice_date", "processed_at")
        for field in (F.isnull(column), column)
    ]
    return F.struct(*sort_fields, "invoice_number")


def _duplicate_charge_invoice_numbers(invoices: DataFrame) -> DataFrame:
    """Return one row per duplicate charge and invoice number, with its minimum record key.

    A cheap count first narrows the input to the few charges that occur more than once.
    """
    eligible = invoices.filter(
        all_not_null(*CHARGE_KEYS, "invoice_number") & (F.col("total_amount") > 0)
    )
    duplicates = eligible.groupBy(*CHARGE_KEYS).count().filter("count > 1")
    by_number = lookup_join(eligible, duplicates, CHARGE_KEYS, "left_semi").groupBy(
        *CHARGE_KEYS, "invoice_number"
    )
    return by_number.agg(
        F.min("record_key").alias("record_key"), F.min(_billing_order()).alias("billed")
    )


def find_double_billing(invoices: DataFrame) -> DataFrame:
    """Find charges that a vendor billed under multiple invoice numbers and compute the overbilled amount.

    All distinct invoice numbers of a charge are collected into one row. If a single charge could have millions, use
    :func:`rebilled_invoices` instead.
    """
    charges = _duplicate_charge_invoice_numbers(invoices).groupBy(*CHARGE_KEYS)
    charges = charges.agg(
        F.min("record_key").alias("first_record_key"),
        F.sort_array(F.collect_list("invoice_number")).alias("invoice_numbers"),
        F.count("*").alias("number_count"),
    )
    excess = F.col("total_amount") * (F.col("number_count") - 1)
    return charges.filter("number_count > 1").select(
        "first_record_key",
        *CHARGE_KEYS,
        "invoice_numbers",
        "number_count",
        excess.alias("excess_amount"),
    )


def rebilled_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices to put on payment hold: all but the earliest invoice number of each double-billed charge."""
    duplicates = _duplicate_charge_invoice_numbers(invoices)
    originals = duplicates.groupBy(*CHARGE_KEYS).agg(F.min("billed").alias("original"))
    rebilled = lookup_join(duplicates, originals, CHARGE_KEYS).filter(
        "invoice_number <> original.invoice_number"
    )
    return rebilled.select(
        "record_key",
        "invoice_number",
        F.col("original.invoice_number").alias("original_number"),
        *CHARGE_KEYS,
        "billed.invoice_date",
        F.col("original.invoice_date").alias("original_date"),
    )


def cost_outliers(
    invoices: DataFrame, factor: float = 3, min_invoices: int = 5
) -> DataFrame:
    """Find invoices whose USD per kWh is more than ``factor`` times above or below their vendor's exact median."""
    unit_costs = invoices.filter(
        "vendor IS NOT NULL AND total_amount_usd > 0 AND total_volume_kwh > 0"
    ).select(
        "record_key",
        "vendor",
        "period",
        safe_divide("total_amount_usd", "total_volume_kwh").alias("usd_per_kwh"),
    )
    medians = exact_medians(unit_costs, "vendor", "usd_per_kwh").filter(
        F.col("count") >= min_invoices
    )
    cost = F.col("usd_per_kwh")
    median = F.col("median")
    side = F.when(cost > median * factor, "high").when(cost < median / factor, "low")
    joined = lookup_join(unit_costs, medians, "vendor")
    return joined.select(
        *unit_costs.columns, median.alias("vendor_median"), side.alias("side")
    ).filter(all_not_null("side"))
