"""Test that approximate distinct counts and percentiles stay within their error bounds of the exact values."""

import math
import re
from collections import defaultdict

from tests.support import collect_rows, table_rows
from wattledger.operators import estimates
from wattledger.plans import analysis

RANK_ERROR = 0.005


def assert_near_rank(estimate: float, values: list[float], quantile: float) -> None:
    values, count = sorted(values), len(values)
    min_rank = math.floor((quantile - RANK_ERROR) * count)
    max_rank = math.ceil((quantile + RANK_ERROR) * count + 1)
    assert values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, count) - 1]


def test_distinct_counts(spark, data_dir):
    groups = defaultdict(list, {("total", "ALL"): table_rows(data_dir, "invoices")})
    for invoice in table_rows(data_dir, "invoices"):
        groups["period", invoice["period"] or "Unknown"].append(invoice)
    results = collect_rows(analysis.approx_distinct_vendors(spark, data_dir))
    assert sorted((row["scope"], row["period"]) for row in results) == sorted(groups)
    for row in results:
        invoices = groups[row["scope"], row["period"]]
        assert row["invoice_count"] == len(invoices)
        for column in ("vendor", "source_file"):
            exact_count = len({invoice[column] for invoice in invoices} - {None})
            assert abs(row[f"approx_{column}s"] - exact_count) <= 0.05 * exact_count


def test_distinct_counts_with_high_cardinality(spark):
    columns = [
        "string(id % 2) AS period",
        "string(id % 99999) AS vendor",
        "string(id) AS source_file",
    ]
    invoices = spark.range(400_000).selectExpr(*columns)
    total = estimates.distinct_counts(invoices).filter("scope = 'total'").first()
    assert (
        abs(total.approx_vendors / 99_999 - 1) < 0.03
        and abs(total.approx_source_files / 400_000 - 1) < 0.03
    )


def test_duration_percentiles(spark, data_dir):
    groups = defaultdict(list)
    for invoice in table_rows(data_dir, "invoices"):
        if invoice["processing_duration_ms"] is not None:
            model_id = invoice["bedrock_model_used"]
            groups["unknown" if model_id is None else model_id].append(
                invoice["processing_duration_ms"]
            )
    results = collect_rows(analysis.approx_duration_percentiles(spark, data_dir))
    assert sorted(row["model_id"] for row in results) == sorted(groups)
    for row in results:
        durations = groups[row["model_id"]]
        assert (row["invoice_count"], row["max_ms"]) == (len(durations), max(durations))
        for percentile in (50, 95, 99):
            assert_near_rank(row[f"p{percentile}_ms"], durations, percentile / 100)


def test_cost_benchmarks(spark, data_dir):
    groups = defaultdict(list)
    for invoice in table_rows(data_dir, "invoices"):
        usd = invoice["total_amount_usd"] or 0
        kwh = invoice["total_volume_kwh"] or 0
        period_match = re.fullmatch(
            "([0-9]{4})-(0[1-9]|1[0-2])", invoice["period"] or ""
        )
        if period_match and usd > 0 and kwh > 0 and invoice["country_code"] is not None:
            groups[invoice["country_code"], int(period_match[1])].append(usd / kwh)
    results = collect_rows(analysis.approx_cost_benchmarks(spark, data_dir))
    assert sorted(
        (row["country_code"], row["billing_year"]) for row in results
    ) == sorted(groups)
    for row in results:
        costs = groups[row["country_code"], row["billing_year"]]
        assert row["invoice_count"] == len(costs)
        for percentile in (10, 50, 90):
            assert_near_rank(row[f"p{percentile}_usd_per_kwh"], costs, percentile / 100)
