"""Impute kWh values that extraction missed from an invoice's other fields.

An invoice's net amount is roughly kWh × price × PUE plus fees, which can be solved for kWh. Training builds a
per-site profile with the median of each factor, including the fee share. Estimates use the invoice's own values where
present, then its site profile, then the global profile for unseen sites. Medians are robust to extraction errors.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.amounts import is_finite
from wattledger.functions.arithmetic import safe_divide
from wattledger.functions.columns import is_true
from wattledger.operators.joins import lookup_join
from wattledger.operators.medians import binned_median
from wattledger.operators.spend import SITE_KEYS

# Relative precision of the profile medians.
QUANTILE_PRECISION = 0.001

# An estimate this many times above or below the site's median consumption indicates an incorrectly extracted amount.
IMPLAUSIBLE_FACTOR = 30

_PROFILE_COLUMNS = (
    "net_share",
    "usd_price",
    "pue",
    "energy_share",
    "kwh",
    "kwh_per_usd",
)


def _positive_or_null(value: Column) -> Column:
    return F.when((value > 0) & is_finite(value), value)


def _with_factors(invoices: DataFrame) -> DataFrame:
    return invoices.withColumns(
        {
            "net_share": _positive_or_null(
                1 - safe_divide("tax_amount", "total_amount")
            ),
            "usd_price": _positive_or_null(
                F.col("base_rate") * safe_divide("total_amount_usd", "total_amount")
            ),
            "pue": F.when(F.col("current_pue") >= 1, F.col("current_pue")),
        }
    )


def _estimate_kwh_without_fees(
    net_share: Column, usd_price: Column, pue: Column
) -> Column:
    return F.try_divide(F.col("total_amount_usd") * net_share, usd_price * pue)


def _build_profiles(train_df: DataFrame, group_keys: list[str]) -> DataFrame:
    kwh = F.col("total_volume_kwh")
    implied_kwh = _estimate_kwh_without_fees(
        F.col("net_share"), F.col("usd_price"), F.col("pue")
    )
    observed = _with_factors(train_df).withColumns(
        {
            "energy_share": F.try_divide(kwh, implied_kwh),
            "kwh": kwh,
            "kwh_per_usd": safe_divide(kwh, "total_amount_usd"),
        }
    )
    medians = [
        F.exp(binned_median(F.log(name), QUANTILE_PRECISION)).alias(name)
        for name in _PROFILE_COLUMNS
    ]
    return observed.groupBy(*group_keys).agg(F.struct(*medians).alias("profile"))


def estimate_kwh(train_df: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add a positive ``estimated_kwh`` to invoices with a positive USD amount, ignoring their actual kWh."""
    global_profile = _build_profiles(train_df, []).first().profile

    def get_profile_value(name: str) -> Column:
        return F.coalesce(f"profile.{name}", F.lit(global_profile[name]))

    factors = [
        F.coalesce(name, get_profile_value(name))
        for name in ("net_share", "usd_price", "pue")
    ]
    kwh_from_price = _positive_or_null(
        _estimate_kwh_without_fees(*factors) * get_profile_value("energy_share")
    )
    kwh_from_amount = _positive_or_null(
        F.col("total_amount_usd") * get_profile_value("kwh_per_usd")
    )
    is_outlier = ~safe_divide("estimated_kwh", "profile.kwh").between(
        1 / IMPLAUSIBLE_FACTOR, IMPLAUSIBLE_FACTOR
    )
    return (
        lookup_join(
            _with_factors(invoices),
            _build_profiles(train_df, SITE_KEYS),
            SITE_KEYS,
            "left",
        )
        .withColumn(
            "estimated_kwh",
            F.coalesce(kwh_from_price, kwh_from_amount, "total_amount_usd"),
        )
        .withColumn(
            "estimated_kwh",
            F.when(is_outlier, F.col("profile.kwh")).otherwise(F.col("estimated_kwh")),
        )
        .select(*invoices.columns, "estimated_kwh")
    )


def estimate_missing_kwh(invoices: DataFrame, train_before: datetime.date) -> DataFrame:
    """Train on invoices dated before the cutoff and estimate the rest, as ``test`` if kWh is known, else ``fill``."""
    priced = invoices.filter("total_amount_usd > 0")
    has_kwh = F.col("total_volume_kwh") > 0
    is_training = has_kwh & (F.col("invoice_date") < train_before)
    return estimate_kwh(
        priced.filter(is_training), priced.filter(~is_true(is_training))
    ).select(
        "record_key",
        F.when(has_kwh, "test").otherwise("fill").alias("role"),
        F.col("total_volume_kwh").alias("actual_kwh"),
        "estimated_kwh",
    )
