"""Test result ordering and the physical plan properties that affect performance on a cluster."""

import re

import pytest

from tests.support import get_physical_plan, collect_rows
from wattledger.operators import answers, browsing, captions, curation, model_calls
from wattledger.plans.catalog import discover_queries
from wattledger.sources.tables import load

QUERIES = discover_queries()

# Query name -> (sort columns, descending). Nulls sort last.
SORT_ORDERS = {
    "invoice_overview": (["invoice_date"], True),
    "spend_by_vendor": (["total_spend_usd"], True),
    "monthly_trend": (["period"], False),
    "spend_by_currency": (["total_usd"], True),
    "pue_analysis": (["pue_over_cap"], True),
    "cost_per_kwh": (["period"], True),
    "vendor_pue_trend": (["vendor", "period"], False),
    "top_invoices": (["total_amount_usd"], True),
    "period_over_period": (["period"], False),
    "stats_by_vendor": (["total_usd"], True),
    "stats_by_period": (["period"], False),
    "stats_by_currency": (["total_usd"], True),
    "currency_share": (["total_usd"], True),
    "filter_choices": (["position"], False),
}


def get_shuffle_keys(df) -> list[str]:
    return re.findall(r"hashpartitioning\((\w+)", get_physical_plan(df))


@pytest.mark.parametrize("name", SORT_ORDERS)
def test_result_is_sorted(spark, awkward_dir, name):
    columns, descending = SORT_ORDERS[name]
    keys = [
        [row[column] for column in columns]
        for row in collect_rows(QUERIES[name](spark, awkward_dir))
    ]
    sorted_non_null_keys = sorted(
        (key for key in keys if None not in key), reverse=descending
    )
    assert keys[: len(sorted_non_null_keys)] == sorted_non_null_keys


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(QUERIES["period_over_period"](spark, sample_dir))
    assert "ReadSchema: struct<period:string,total_amount_usd:double>" in plan
    assert "PushedFilters: [IsNotNull(period), IsNotNull(total_amount_usd)]" in plan


def test_top_invoices_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(
        QUERIES["top_invoices"](spark, sample_dir)
    )


def test_small_lookup_joins_do_not_shuffle_large_tables(spark, sample_dir):
    table_names = (
        "raw_documents",
        "invoices",
        "config_versions",
        "field_labels",
        "country_names",
    )
    documents_df, invoices_df, configs_df, labels_df, countries_df = (
        load(spark, sample_dir, name) for name in table_names
    )
    assert get_shuffle_keys(curation.revalue(invoices_df, configs_df)) == []
    assert get_shuffle_keys(model_calls.build_requests(documents_df, configs_df)) == []
    # The remaining shuffles only group captions and country names by their lowercase form.
    assert set(get_shuffle_keys(captions.labelled_fields(documents_df, labels_df))) == {
        "_groupingexpression"
    }
    assert set(
        get_shuffle_keys(
            captions.invoices_by_rules(documents_df, labels_df, countries_df)
        )
    ) == {"_groupingexpression"}


def test_key_lookup_is_pushed_down_to_scan(spark, awkward_dir):
    invoice_df = browsing.get_invoice(load(spark, awkward_dir, "invoices"), "N-A")
    assert "EqualTo(record_key,N-A)" in get_physical_plan(invoice_df)
    assert invoice_df.count() == 1


def test_responses_are_parsed_once_and_shuffled_once(spark, sample_dir):
    responses_df = load(spark, sample_dir, "model_responses")
    assert (
        get_physical_plan(
            answers.filter_accepted(answers.parse_answers(responses_df))
        ).count("parseJson")
        == 1
    )
    records_df = curation.current_records(
        curation.curate_responses(
            responses_df, load(spark, sample_dir, "config_versions")
        )
    )
    assert get_shuffle_keys(records_df) == ["record_key"]
    assert not re.search("NestedLoop|Cartesian|Python", get_physical_plan(records_df))


@pytest.mark.parametrize(
    "order",
    [browsing.SortOrder("currency", True), browsing.SortOrder("current_pue", False)],
)
def test_pagination_matches_sort_position_range(spark, awkward_dir, order):
    invoices_df = load(spark, awkward_dir, "invoices")
    expected_df = (
        browsing.compute_sort_positions(invoices_df, {"position": order})
        .filter("position BETWEEN 51 AND 75")
        .orderBy("position")
    )
    page_df = browsing.page(invoices_df, 3, 25, order)
    assert [row.record_key for row in page_df.collect()] == [
        row.record_key for row in expected_df.collect()
    ]


def test_sort_order_rejects_unsupported_column():
    with pytest.raises(ValueError, match="Cannot sort by 'city'"):
        browsing.SortOrder("city").expression()
