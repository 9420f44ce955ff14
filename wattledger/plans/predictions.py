"""Plans that train ML models on rows before a cutoff and score the remaining rows."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.learning import consumption, forecast, payment_status, totals
from wattledger.operators.answers import parse_answers
from wattledger.sources.tables import load

SECOND_HALF_START = datetime.date(2025, 7, 1)
LAST_QUARTER_START = datetime.date(2025, 10, 1)


def estimate_missing_kwh(
    spark: SparkSession, data_dir: str, train_before: datetime.date = SECOND_HALF_START
) -> DataFrame:
    """Estimate each invoice's kWh from its amounts, for imputation or evaluation."""
    return consumption.estimate_missing_kwh(
        load(spark, data_dir, "invoices"), train_before
    )


def forecast_vendor_spend(
    spark: SparkSession, data_dir: str, last_period: str = "2025-09"
) -> DataFrame:
    """Forecast the next three months of spend for each vendor with enough history, alongside actuals."""
    return forecast.forecast_spend(load(spark, data_dir, "invoices"), last_period)


def classify_payment_status(
    spark: SparkSession, data_dir: str, train_before: datetime.date = SECOND_HALF_START
) -> DataFrame:
    """Predict each invoice's payment status from its payment note, for imputation or evaluation."""
    return payment_status.classify_payment_status(
        load(spark, data_dir, "itemized_invoices"), train_before
    )


def learn_total_extractor(
    spark: SparkSession, data_dir: str, train_before: datetime.date = LAST_QUARTER_START
) -> DataFrame:
    """Train a total extractor and return its prediction for each recent page alongside the extraction model's total."""
    responses_df = parse_answers(load(spark, data_dir, "model_responses"))
    return totals.learn_total_extractor(
        load(spark, data_dir, "raw_documents"), responses_df, train_before
    )
