"""Test the ML models for held-out accuracy, absence of data leakage and valid predictions on every dataset."""

import datetime
import math
from collections import Counter
from statistics import mean, median

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.brute_force.values import group_by
from tests.support import assert_same_rows, create_df, collect_rows, table_rows
from wattledger.learning import consumption, forecast, payment_status, totals
from wattledger.operators.payments import STATUSES
from wattledger.operators.spend import monthly_vendor_spend
from wattledger.plans import predictions
from wattledger.sources.tables import load

TRAIN_CUTOFF = predictions.SECOND_HALF_START


def is_kwh_training_row(invoice: dict) -> bool:
    return (invoice["total_volume_kwh"] or 0) > 0 and (
        invoice["invoice_date"] or datetime.date.max
    ) < TRAIN_CUTOFF


def load_priced_invoices(data_dir: str) -> list[dict]:
    return [
        invoice
        for invoice in table_rows(data_dir, "invoices")
        if (invoice["total_amount_usd"] or 0) > 0
    ]


def test_every_held_out_invoice_gets_a_positive_kwh_estimate(spark, data_dir):
    results = collect_rows(predictions.estimate_missing_kwh(spark, data_dir))
    held_out_keys = [
        invoice["record_key"]
        for invoice in load_priced_invoices(data_dir)
        if not is_kwh_training_row(invoice)
    ]
    assert sorted(row["record_key"] for row in results) == sorted(held_out_keys)
    assert all(0 < row["estimated_kwh"] < math.inf for row in results)


def test_kwh_estimates_outperform_flat_rate_baseline(spark, sample_dir):
    invoices = load_priced_invoices(sample_dir)
    usd_by_key = {
        invoice["record_key"]: invoice["total_amount_usd"] for invoice in invoices
    }
    kwh_per_usd = median(
        row["total_volume_kwh"] / row["total_amount_usd"]
        for row in filter(is_kwh_training_row, invoices)
    )
    test_rows = collect_rows(
        predictions.estimate_missing_kwh(spark, sample_dir).filter("role = 'test'")
    )
    error = median(
        abs(row["estimated_kwh"] / row["actual_kwh"] - 1) for row in test_rows
    )
    baseline_error = median(
        abs(usd_by_key[row["record_key"]] * kwh_per_usd / row["actual_kwh"] - 1)
        for row in test_rows
    )
    assert error < baseline_error / 10


def test_kwh_estimates_have_no_target_leakage(spark, awkward_dir):
    invoices_df = load(spark, awkward_dir, "invoices")
    masked_df = invoices_df.withColumn(
        "total_volume_kwh",
        F.when(F.col("invoice_date") < TRAIN_CUTOFF, F.col("total_volume_kwh")),
    )
    full_estimates_df, masked_estimates_df = (
        consumption.estimate_missing_kwh(df, TRAIN_CUTOFF).drop("role", "actual_kwh")
        for df in (invoices_df, masked_df)
    )
    assert_same_rows(full_estimates_df, collect_rows(masked_estimates_df))


def test_kwh_is_estimated_without_training_data(spark):
    invoices_df = create_df(
        spark, "invoices", [{"record_key": "A", "total_amount_usd": 5.0}]
    )
    assert (
        consumption.estimate_missing_kwh(invoices_df, TRAIN_CUTOFF)
        .first()
        .estimated_kwh
        > 0
    )


def test_forecasts_outperform_vendor_mean_baseline(spark, sample_dir):
    monthly_spend = collect_rows(
        monthly_vendor_spend(load(spark, sample_dir, "invoices"))
    )
    actual_spend = {
        (row["vendor"], row["period"]): row["total_usd"] for row in monthly_spend
    }
    training_rows = [row for row in monthly_spend if row["period"] <= "2025-09"]
    history = {
        vendor: rows for (vendor,), rows in group_by(training_rows, "vendor").items()
    }
    results = collect_rows(predictions.forecast_vendor_spend(spark, sample_dir))
    assert sorted(tuple(row.values())[:4] for row in results) == sorted(
        (vendor, period, len(rows), actual_spend.get((vendor, period), 0))
        for vendor, rows in history.items()
        for period in ("2025-10", "2025-11", "2025-12")
        if len(rows) >= 12
    )
    vendor_means = {
        vendor: mean(row["total_usd"] for row in rows)
        for vendor, rows in history.items()
    }
    error = median(abs(row["forecast_usd"] - row["actual_usd"]) for row in results)
    assert error < 0.6 * median(
        abs(vendor_means[row["vendor"]] - row["actual_usd"]) for row in results
    )


def test_forecasts_ignore_future_data_and_are_non_negative(spark, awkward_dir):
    invoices_df = load(spark, awkward_dir, "invoices")
    full_data_forecasts, history_only_forecasts = (
        collect_rows(
            forecast.forecast_spend(df, "2024-12", min_history=1).drop("actual_usd")
        )
        for df in (invoices_df, invoices_df.filter("period <= '2024-12'"))
    )
    assert_same_rows(full_data_forecasts, history_only_forecasts)
    assert full_data_forecasts and all(
        0 <= row["forecast_usd"] < math.inf for row in full_data_forecasts
    )


def test_forecast_is_empty_without_invoices(spark, empty_dir):
    assert predictions.forecast_vendor_spend(spark, empty_dir).collect() == []


def test_identical_payment_notes_get_the_same_valid_status(spark, data_dir):
    notes = {
        row["extraction_id"]: row["payment_note"]
        for row in table_rows(data_dir, "itemized_invoices")
    }
    results = collect_rows(predictions.classify_payment_status(spark, data_dir))
    note_status_pairs = {
        (notes[row["extraction_id"]], row["predicted_status"]) for row in results
    }
    assert len(note_status_pairs) == len(dict(note_status_pairs))
    assert all(
        note is not None and status in STATUSES for note, status in note_status_pairs
    )


def test_status_classifier_outperforms_majority_class_baseline(spark, sample_dir):
    test_rows = collect_rows(
        predictions.classify_payment_status(spark, sample_dir).filter("role = 'test'")
    )
    [(_, majority_count)] = Counter(
        row["stated_status"] for row in test_rows
    ).most_common(1)
    assert (
        sum(row["stated_status"] != row["predicted_status"] for row in test_rows)
        < (len(test_rows) - majority_count) / 3
    )


def test_classifier_trained_on_one_class_always_predicts_it(spark):
    notes_df = create_df(
        spark, "payment_note string", [{"payment_note": "Danke"}, {"payment_note": ""}]
    )
    for status in STATUSES:
        predictions_df = payment_status.predict(
            notes_df.withColumn("stated_status", F.lit(status)), notes_df
        )
        assert {row.predicted_status for row in predictions_df.collect()} == {status}


def test_binary_classification_works_in_session_with_observed_metrics(spark):
    # A session that has used an Observation is not serializable, and Spark's binary classifiers reference their session.
    spark.range(1).observe(Observation(), F.max("id")).collect()
    notes_df = spark.sql("VALUES ('Danke', 'PAID'), ('Mahnung', 'OVERDUE')").toDF(
        "payment_note", "stated_status"
    )
    assert all(
        row.predicted_status == row.stated_status
        for row in payment_status.predict(notes_df, notes_df).collect()
    )


def test_total_extractor_returns_one_row_per_recent_document_with_digits(
    spark, data_dir
):
    expected_ids = [
        document["document_id"]
        for document in table_rows(data_dir, "raw_documents")
        if document["uploaded_at"].date() >= predictions.LAST_QUARTER_START
        and set(document["page_text"] or "") & set("0123456789")
    ]
    results = predictions.learn_total_extractor(spark, data_dir).collect()
    assert sorted(row.document_id for row in results) == sorted(expected_ids)


def test_predicted_totals_agree_with_model_labels(spark, sample_dir):
    labelled_rows = collect_rows(
        predictions.learn_total_extractor(spark, sample_dir).filter(
            "model_total IS NOT NULL"
        )
    )
    assert (
        mean(
            abs((row["predicted_total"] or -1) - row["model_total"]) <= 0.01
            for row in labelled_rows
        )
        > 0.9
    )


def test_total_extractor_generalizes_to_unseen_caption_and_number_formats(spark):
    # The page text is synthetic test data.
    def make_page_text(caption: str, total: str) -> str:
        return f"Deposit: 9,999.00\nNet: 1,000.00\nVAT (25%): 250.50\n{caption}: {total}\nPage 1"

    training_rows = [
        {"page_text": make_page_text("Total", "1,250.50"), "model_total": 1250.5}
    ] * 5
    counts = totals.fit(
        create_df(spark, "page_text string, model_total double", training_rows)
    )
    formatted_totals = [
        "1.250,50 €",
        "CHF 1'250.50",
        "1\N{NARROW NO-BREAK SPACE}250,50",
        "$1,250.50",
    ]
    pages = [
        {"document_id": document_id, "page_text": make_page_text("Att betala", total)}
        for document_id, total in enumerate(formatted_totals)
    ]
    predictions_df = totals.predict(
        counts, create_df(spark, "document_id bigint, page_text string", pages)
    )
    assert [row.predicted_total for row in predictions_df.collect()] == [1250.5] * len(
        formatted_totals
    )
