"""List, search, sort and look up invoices."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.amounts import plain_decimal
from wattledger.functions.columns import any_of, is_true
from wattledger.functions.text import empty_to_null, reverse_order
from wattledger.operators.ordering import with_position

LOOKUP_PATH = "/invoices/"

TEXT_SORT_COLUMNS = ("vendor", "invoice_number", "period", "currency")
NUMBER_SORT_COLUMNS = (
    "total_amount",
    "total_amount_usd",
    "total_volume_kwh",
    "current_pue",
)
SORT_COLUMNS = (*TEXT_SORT_COLUMNS, *NUMBER_SORT_COLUMNS)


class SortOrder(NamedTuple):
    """Sort column and direction for the table view."""

    column: str
    descending: bool = True

    def expression(self) -> Column:
        """Build the sort expression: text by code point with null as empty, numbers by value with nulls always last."""
        if self.column not in SORT_COLUMNS:
            raise ValueError(
                f"Cannot sort by {self.column!r}; choose one of {', '.join(SORT_COLUMNS)}."
            )
        sort_key = (
            _null_to_empty(self.column)
            if self.column in TEXT_SORT_COLUMNS
            else F.col(self.column)
        )
        return (
            F.desc_nulls_last(sort_key)
            if self.descending
            else F.asc_nulls_last(sort_key)
        )


def _null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def listing_order() -> list[Column]:
    """Return the default sort order: period descending, invoice date descending, then record key ascending."""
    return [
        F.desc(_null_to_empty("period")),
        F.desc_nulls_last("invoice_date"),
        F.asc("record_key"),
    ]


def listing_rank() -> Column:
    """Build a sort key for use in aggregates; larger values come first in :func:`listing_order`."""
    return F.struct(
        _null_to_empty("period").alias("period"),
        "invoice_date",
        reverse_order("record_key").alias("key"),
    )


def list_invoices(invoices: DataFrame, order: SortOrder | None = None) -> DataFrame:
    """Sort invoices by ``order``, if given, then by :func:`listing_order`."""
    return invoices.orderBy(*([order.expression()] if order else []), *listing_order())


def page(
    invoices: DataFrame,
    page_number: int,
    page_size: int,
    order: SortOrder | None = None,
) -> DataFrame:
    """Return a page (1-based) of :func:`list_invoices`. For deep pagination, filter :func:`compute_sort_positions`."""
    return (
        list_invoices(invoices, order)
        .offset((page_number - 1) * page_size)
        .limit(page_size)
    )


def compute_sort_positions(
    invoices: DataFrame, orders: Mapping[str, SortOrder]
) -> DataFrame:
    """Compute each invoice's row number in listing order (``period_position``) and in each of the named ``orders``."""
    expressions = {name: order.expression() for name, order in orders.items()}
    required_columns = dict.fromkeys(
        [
            "record_key",
            "period",
            "invoice_date",
            *[order.column for order in orders.values()],
        ]
    )
    ranked = with_position(
        invoices.select(*required_columns), listing_order(), "period_position"
    )
    for name, expression in expressions.items():
        ranked = with_position(ranked, [expression, "period_position"], name)
    return ranked.select("record_key", "period_position", *orders)


def matches_search_term(term: str) -> Column:
    """Check if vendor, invoice number, period or currency contains ``term``, ignoring case. Empty terms match all rows."""
    if not term:
        return F.lit(True)
    lower = F.lower(F.lit(term))
    upper = F.upper(F.lit(term))
    search_pairs = [
        (F.lower("vendor"), lower),
        (F.lower("invoice_number"), lower),
        ("period", lower),
        ("currency", upper),
    ]
    return any_of(F.contains(column, substring) for column, substring in search_pairs)


def search(invoices: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return one row per (term, invoice) pair that satisfies :func:`matches_search_term`, using a single scan."""
    matched_terms = F.array_compact(
        F.array(
            *[F.when(matches_search_term(term), term) for term in dict.fromkeys(terms)]
        )
    )
    return invoices.select(
        F.explode(matched_terms).alias("term"),
        "record_key",
        "vendor",
        "invoice_number",
        "period",
        "currency",
        "total_amount_usd",
    )


def get_invoice(invoices: DataFrame, key: str) -> DataFrame:
    """Return the record that exactly matches ``key``, if any. The filter is pushed down to the Parquet scan."""
    return invoices.filter(F.col("record_key") == key)


def resolve_lookups(requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Resolve each logged invoice lookup to status 200 with the matching record, or 404 if there is none.

    Both join inputs come directly from a shuffle, so Spark can split partitions skewed by a hot key.
    """
    lookups = requests.filter(
        (F.col("http_method") == "GET") & F.col("url_path").startswith(LOOKUP_PATH)
    ).select(
        "request_id",
        F.substr("url_path", F.lit(len(LOOKUP_PATH) + 1)).alias("requested_key"),
    )
    return lookups.join(
        invoices, F.col("requested_key") == F.col("record_key"), "left"
    ).select(
        "request_id",
        "requested_key",
        F.when(F.isnull("record_key"), 404).otherwise(200).alias("status_code"),
        "vendor",
        "invoice_number",
        "period",
        "currency",
        "total_amount",
        "total_amount_usd",
    )


def build_detail_view(invoices: DataFrame) -> DataFrame:
    """Derive the detail view fields: location, formatted exchange rate, PUE status and warnings."""
    rate_text = F.concat(
        F.lit("1 USD = "),
        plain_decimal("usd_rate"),
        F.lit(" "),
        empty_to_null("currency"),
    )
    exceeds_cap = F.col("current_pue") > F.col("pue_cap")
    has_pue_and_cap = (F.col("current_pue") != 0) & (F.col("pue_cap") != 0)
    return invoices.select(
        "record_key",
        "vendor",
        "invoice_number",
        F.concat(empty_to_null("city"), F.lit(", "), empty_to_null("country")).alias(
            "location"
        ),
        F.when(F.col("usd_rate") != 0, rate_text).alias("rate_text"),
        F.when(F.isnotnull("current_pue"), is_true(exceeds_cap)).alias("pue_exceeded"),
        F.when(
            has_pue_and_cap, F.when(exceeds_cap, "Exceeds Cap").otherwise("Within Cap")
        ).alias("pue_status"),
        F.coalesce("data_quality_warnings", F.array()).alias("warnings"),
    )
