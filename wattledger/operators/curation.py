"""Build invoice records from accepted answers: USD conversion, cross-field validation and provenance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import strict_json
from wattledger.functions.arithmetic import cents, exact_add, to_usd
from wattledger.functions.columns import built_once, labels_where
from wattledger.functions.dates import iso_time, format_year_month
from wattledger.functions.keys import record_key, source_file
from wattledger.operators.answers import (
    filter_accepted,
    extra_fields,
    parse_answers,
    select_validation_results,
)
from wattledger.operators.configuration import (
    UNKNOWN_MODEL,
    configured_rate,
    latest_rates,
    with_settings_by_id,
    with_settings_as_of,
)
from wattledger.operators.ordering import latest_per_key
from wattledger.schemas import INVOICE_TIME, PIPELINE_VERSION, RECORD_COLUMNS

# Invoices include other fees, so the energy charge may differ from the net amount by the larger of these tolerances.
ENERGY_TOLERANCE = 0.50
ENERGY_TOLERANCE_PERCENT = 5


def convert_to_usd(answers: DataFrame, configs: DataFrame) -> DataFrame:
    """Add ``usd_rate``, ``total_amount_usd`` and ``usd_status`` based on the configuration used for the model call.

    The configuration is looked up by ``config_id`` or, if that column is absent, as of the batch start time. When
    conversion is not possible, ``usd_status`` gives the reason and any values returned by the model are kept.
    """
    has_config_id = "config_id" in answers.columns
    enriched = (
        with_settings_by_id(answers, configs)
        if has_config_id
        else with_settings_as_of(answers, configs, "started_at")
    )
    return (
        enriched.withColumn("_rate", configured_rate())
        .withColumns(_usd_conversion_columns())
        .drop("_rate")
    )


@built_once
def _usd_conversion_columns() -> dict[str, Column]:
    rate = F.col("_rate")
    status = (
        F.when(F.isnull("currency"), "usd_no_currency")
        .when(F.isnull("rates") | (F.size("rates") == 0), "usd_no_rates")
        .when(F.isnull(rate), "usd_unsupported")
        .when(rate <= 0, "usd_bad_rate")
        .otherwise("converted")
    )
    columns = {"usd_status": status}
    for name, converted in {
        "usd_rate": rate,
        "total_amount_usd": to_usd("total_amount", rate),
    }.items():
        columns[name] = F.when(rate > 0, converted).otherwise(
            strict_json.as_number(strict_json.get_field("answer", name))
        )
    return columns


def energy_charge() -> Column:
    """Compute the expected energy charge: kWh × rate × PUE."""
    return cents(F.col("total_volume_kwh") * F.col("base_rate") * F.col("current_pue"))


def net_amount() -> Column:
    """Compute the total amount excluding tax."""
    return exact_add("total_amount", -F.col("tax_amount"))


def energy_mismatch() -> Column:
    """Check if the energy charge and net amount differ by more than the tolerance; null if any input is missing."""
    charge, net = energy_charge(), net_amount()
    tolerance = F.greatest(
        F.lit(ENERGY_TOLERANCE), net * ENERGY_TOLERANCE_PERCENT / 100
    )
    # The epsilon (far below a cent) stops floating-point error from flagging a difference equal to the tolerance.
    return F.abs(charge - net) > tolerance * (1 + 1e-13)


def collect_warnings(records: DataFrame) -> DataFrame:
    """Add ``data_quality_warnings``: parsing, conversion and cross-field validation warnings, in that order."""
    return records.withColumn("data_quality_warnings", _build_warnings())


@built_once
def _build_warnings() -> Column:
    parse_warnings = labels_where(
        {"bad_date": F.col("bad_date"), "bad_period": F.col("bad_period")}
    )
    conversion_warnings = F.array_remove(F.array("usd_status"), "converted")
    cross_field_warnings = labels_where(
        {
            "tax_exceeds_total": F.col("tax_amount") > F.col("total_amount"),
            "energy_mismatch": energy_mismatch(),
            "period_year": ~F.startswith(
                "period", F.substring("invoice_date_text", 1, 4)
            ),
        }
    )
    return F.concat(
        "number_warnings", parse_warnings, conversion_warnings, cross_field_warnings
    )


def with_provenance(records: DataFrame) -> DataFrame:
    """Add the record key and provenance columns. They are derived from the response, so reruns are deterministic.

    If present, the document's ``uploaded_at`` is used as ``version_time``, so the latest upload takes precedence for
    each key even when model responses arrive out of order.
    """
    version_time = (
        iso_time("uploaded_at")
        if "uploaded_at" in records.columns
        else F.lit(None).cast("string")
    )
    return records.withColumns(_provenance_columns() | {"version_time": version_time})


@built_once
def _provenance_columns() -> dict[str, Column]:
    return {
        "record_key": record_key("invoice_number"),
        "write_id": F.col("response_id"),
        "processed_at": iso_time("responded_at"),
        "source_file": source_file("bucket_name", "object_key"),
        "pipeline_version": F.lit(PIPELINE_VERSION),
        "processing_duration_ms": F.col("duration_ms"),
        "bedrock_model_used": F.coalesce("model_id", F.lit(UNKNOWN_MODEL)),
        "extra_fields": extra_fields("answer"),
    }


def curate_responses(
    responses: DataFrame, configs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per response with its invoice record, rejection ``reason`` (if any) and ``extra_columns``."""
    records = with_provenance(
        collect_warnings(convert_to_usd(parse_answers(responses), configs))
    )
    metadata_columns = (
        "invoice_date_text",
        "extra_fields",
        "config_id",
        "version_time",
    )
    return select_validation_results(
        records,
        "record_key",
        "write_id",
        *RECORD_COLUMNS,
        *metadata_columns,
        *extra_columns,
    )


def current_records(curated: DataFrame) -> DataFrame:
    """Return the latest accepted record for each key. Rejected answers never overwrite accepted records."""
    return latest_per_key(
        filter_accepted(curated), ["record_key"], [F.expr(INVOICE_TIME), "write_id"]
    )


def quality_by_model(curated: DataFrame) -> DataFrame:
    """Compute rejected, warned and clean answer counts, rejection rate and average duration per model and month."""
    quality_status = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(F.size("data_quality_warnings") > 0, "warned")
        .otherwise("clean")
    )
    classified = curated.select(
        "response_id",
        F.col("bedrock_model_used").alias("model_id"),
        format_year_month("responded_at").alias("response_month"),
        quality_status.alias("verdict"),
        "processing_duration_ms",
    ).distinct()
    counts = {
        name: F.count_if(F.col("verdict") == name)
        for name in ("rejected", "warned", "clean")
    }
    return classified.groupBy("model_id", "response_month").agg(
        F.count("*").alias("answers"),
        *[count.alias(name) for name, count in counts.items()],
        (counts["rejected"] / F.count("*")).alias("reject_rate"),
        F.avg("processing_duration_ms").alias("avg_duration_ms"),
    )


def revalue(invoices: DataFrame, configs: DataFrame) -> DataFrame:
    """Revalue invoices at the latest rates, adding ``old_amount_usd`` and a ``status``: filled, revalued or kept."""
    rates = latest_rates(configs).withColumnRenamed("usd_rate", "_rate")
    can_convert = F.isnotnull("_rate") & F.isnotnull("total_amount")
    revalued_columns = {
        "old_amount_usd": F.col("total_amount_usd"),
        "usd_rate": F.when(can_convert, F.col("_rate")).otherwise(F.col("usd_rate")),
        "total_amount_usd": F.when(
            can_convert, to_usd("total_amount", "_rate")
        ).otherwise(F.col("total_amount_usd")),
        "status": F.when(~can_convert, "kept")
        .when(F.isnull("total_amount_usd"), "filled")
        .otherwise("revalued"),
    }
    return (
        invoices.join(rates, "currency", "left")
        .withColumns(revalued_columns)
        .drop("_rate")
    )
