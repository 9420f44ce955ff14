"""Parse settings and exchange rates from deployed runtime configurations, with point-in-time lookups."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import strict_json
from wattledger.functions.columns import built_once

# Default model parameters, used when the configured value is missing or invalid.
DEFAULT_TEMPERATURE = 0.1
DEFAULT_MAX_TOKENS = 2000
DEFAULT_PROMPT_VERSION = "v1"
PROMPT_VERSIONS = ("v1", "v2", "v3")

UNKNOWN_MODEL = "unknown"

_FIRST_DAY = datetime.date(2000, 1, 1)


def deployment_timeline(configs: DataFrame) -> DataFrame:
    """Return each deployment's validity interval. ``valid_to`` is null for the latest deployment.

    An interval ends at the next deployment, even if that one cannot be parsed. The unpartitioned window covers only
    deployment IDs and timestamps, so it does not grow with invoice volume.
    """
    next_deployed_at = F.lead("deployed_at").over(
        Window.orderBy("deployed_at", "config_id")
    )
    return configs.select(
        "config_id",
        F.col("deployed_at").alias("valid_from"),
        next_deployed_at.alias("valid_to"),
    )


def read_settings(configs: DataFrame) -> DataFrame:
    """Parse each deployment's model settings, thresholds and ``rates`` (a map from currency to units per USD).

    If the document is not a single strict JSON object, it is not marked ``readable`` and has no model or rates.
    """
    return strict_json.with_parsed_json(configs, "document", "content").select(
        "config_id", *_setting_columns()
    )


@built_once
def _setting_columns() -> list[Column]:
    def get_setting(name: str) -> Column:
        return strict_json.get_field("document", name)

    prompt = strict_json.as_string(get_setting("prompt_version"))
    raw_rates = strict_json.as_map(get_setting("usd_exchange_rates"))
    rates = F.transform_values(
        raw_rates, lambda _, value: strict_json.as_quoted_number(value)
    )
    return [
        strict_json.is_object("document").alias("readable"),
        strict_json.as_string(get_setting("bedrock_model_id")).alias("model_id"),
        F.coalesce(
            strict_json.as_number(get_setting("temperature")),
            F.lit(DEFAULT_TEMPERATURE),
        ).alias("temperature"),
        F.coalesce(
            strict_json.as_int(get_setting("max_tokens")), F.lit(DEFAULT_MAX_TOKENS)
        ).alias("max_tokens"),
        F.when(prompt.isin(*PROMPT_VERSIONS), prompt)
        .otherwise(DEFAULT_PROMPT_VERSION)
        .alias("prompt_version"),
        F.map_filter(rates, lambda _, rate: F.isnotnull(rate)).alias("rates"),
        strict_json.as_number(
            get_setting("business_thresholds.high_value_invoice_usd")
        ).alias("high_value_usd"),
        strict_json.as_number(
            get_setting("business_thresholds.pue_warning_threshold")
        ).alias("pue_threshold"),
    ]


def _parse_rates(configs: DataFrame) -> DataFrame:
    rates = read_settings(configs).select(
        "config_id", F.explode("rates").alias("currency", "usd_rate")
    )
    return rates.withColumn("usable", F.col("usd_rate") > 0)


def exchange_rates(configs: DataFrame) -> DataFrame:
    """Return one row per deployment and rate, skipping non-numeric entries. Only positive rates are ``usable``."""
    return _parse_rates(configs).join(deployment_timeline(configs), "config_id")


def latest_rates(configs: DataFrame) -> DataFrame:
    """Return the latest deployment's usable rates. The result is bounded by the size of one config document."""
    return (
        _parse_rates(_latest_deployment(configs))
        .filter("usable")
        .select("currency", "usd_rate")
    )


def latest_thresholds(configs: DataFrame) -> dict[str, float]:
    """Return the latest deployment's ``high_value_usd`` and ``pue_threshold``, omitting missing or non-numeric ones."""
    rows = (
        read_settings(_latest_deployment(configs))
        .select("high_value_usd", "pue_threshold")
        .collect()
    )
    return {
        name: value
        for row in rows
        for name, value in row.asDict().items()
        if value is not None
    }


def _latest_deployment(configs: DataFrame) -> DataFrame:
    return configs.orderBy(F.desc("deployed_at"), F.desc("config_id")).limit(1)


def with_settings_as_of(
    df: DataFrame, configs: DataFrame, timestamp_column: str
) -> DataFrame:
    """Add the :func:`read_settings` columns of the deployment active at ``timestamp_column``, or nulls if none was.

    Each deployment is exploded to one row per active day, which turns the range join into an equi-join on the day.
    The resulting calendar has at most one narrow row per day since 2000 plus one per deployment. Spark broadcasts
    the calendar and the settings as long as they are below the broadcast threshold, so ``df`` is not shuffled.
    """
    today = datetime.date.today()

    def clamp_date(column: str) -> Column:
        # Clamp to the calendar range. Null (the latest deployment's open-ended valid_to) maps to the last day.
        return F.greatest(
            F.least(F.col(column).cast("date"), F.lit(today)), F.lit(_FIRST_DAY)
        )

    calendar = deployment_timeline(configs).withColumn(
        "_day", F.explode(F.sequence(clamp_date("valid_from"), clamp_date("valid_to")))
    )
    join_condition = (
        (clamp_date(timestamp_column) == F.col("_day"))
        & (F.col(timestamp_column) >= F.col("valid_from"))
        & (F.isnull("valid_to") | (F.col(timestamp_column) < F.col("valid_to")))
    )
    settings = read_settings(configs)
    joined = (
        df.drop(*settings.columns)
        .join(calendar, join_condition, "left")
        .drop("_day", "valid_from", "valid_to")
    )
    return joined.join(settings, "config_id", "left")


def with_settings_by_id(df: DataFrame, configs: DataFrame) -> DataFrame:
    """Add the :func:`read_settings` columns with a left join on ``config_id``.

    Settings already present in ``df``, such as the model that was called, are not overwritten.
    """
    existing_columns = [name for name in df.columns if name != "config_id"]
    return df.join(read_settings(configs).drop(*existing_columns), "config_id", "left")


def configured_rate(currency_column: str = "currency") -> Column:
    """Return the rate for an exact currency match, or null. Requires ``rates``, e.g. from :func:`with_settings_as_of`."""
    return F.try_element_at("rates", currency_column)
