"""Streaming jobs that consume the invoice write log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.arithmetic import cents, sum_or_zero
from wattledger.operators import dashboard, versions
from wattledger.operators.ordering import latest_struct
from wattledger.operators.spend import ALL
from wattledger.scratch import cached
from wattledger.sources.store import open_output_table
from wattledger.streaming.replacements import build_upsert_changelog
from wattledger.streaming.runner import (
    MicroBatch,
    TriggerConfig,
    deduplicate_stream,
    open_stream,
    start,
)

TOTAL = "total"

_CONTRIBUTION_COLUMNS = (*dashboard.DIMENSIONS, "total_amount_usd", "total_volume_kwh")


def upsert(
    spark: SparkSession, writes: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Upsert incoming records into ``invoices``.

    The table orders each key's records by their own timestamps, so replays and late writes are safe without state.
    """
    invoices_table = open_output_table(spark, output, "invoices")
    stream = open_stream(spark, writes, "invoice_writes", output, pace)

    def process_batch(batch: MicroBatch) -> None:
        invoices_table.add(versions.latest_per_record_key(batch.rows), batch.label)

    return start(stream, process_batch, "upsert", output, pace)


def alert_on_pue(
    spark: SparkSession, writes: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Open an alert in ``pue_alerts`` when an invoice exceeds its PUE cap; clear it when its latest write does not."""
    reading_columns = ["write_id", "current_pue", "pue_cap"]
    exceeds_cap = F.col("current_pue") > F.col("pue_cap")
    stream = open_stream(spark, writes, "invoice_writes", output, pace)
    alerts_df = (
        deduplicate_stream(
            stream.select(
                *reading_columns, *versions.INVOICE_KEY_COLUMNS, "processed_at"
            ),
            "write_id",
        )
        .groupBy(*versions.INVOICE_KEY_COLUMNS)
        .agg(
            F.count_if(exceeds_cap).alias("breach_writes"),
            F.min(F.when(exceeds_cap, F.col("processed_at"))).alias("first_breach_at"),
            latest_struct(reading_columns, versions.WRITE_ORDER).alias("last"),
        )
        .filter("breach_writes > 0")
        .select("*", "last.*")
        .withColumn("alert_state", F.when(exceeds_cap, "open").otherwise("cleared"))
    )
    alerts_table = open_output_table(spark, output, "pue_alerts")
    return start(
        alerts_df,
        lambda batch: alerts_table.add(batch.rows),
        "pue",
        output,
        pace,
        mode="update",
    )


def keep_figures(
    spark: SparkSession, writes: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Incrementally maintain the dashboard totals in ``figures`` as records are upserted.

    A streaming aggregation cannot retract an overwritten record's contribution. Keyed state therefore tracks each
    key's contribution, and a batch writes only the deltas for the affected groups without reading any table.
    """
    figures_table = open_output_table(spark, output, "figures")
    records_df = dashboard.fill_unknown_dimensions(
        versions.with_record_key(
            open_stream(spark, writes, "invoice_writes", output, pace)
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        # Force evaluation so that state advances: a replay whose label is already stored would not read the batch.
        with cached(_compute_group_deltas(batch.rows)) as deltas_df:
            if deltas_df.count():
                figures_table.add(deltas_df, batch.label)

    changelog_df = build_upsert_changelog(
        records_df, "record_key", *versions.WRITE_ORDER, _CONTRIBUTION_COLUMNS
    )
    return start(changelog_df, process_batch, "figures", output, pace)


def _compute_group_deltas(changelog_df: DataFrame) -> DataFrame:
    """Aggregate additions and retractions into net deltas per group. Each record contributes to four groups."""
    groups = F.map_from_arrays(
        F.lit([*dashboard.DIMENSIONS, TOTAL]),
        F.array(*dashboard.DIMENSIONS, F.lit(ALL)),
    )
    return (
        changelog_df.select("*", F.explode(groups).alias("dimension", "group_value"))
        .groupBy("dimension", "group_value")
        .agg(
            F.sum("sign").alias("invoice_count"),
            sum_or_zero(F.col("sign") * F.col("total_amount_usd")).alias("total_usd"),
            sum_or_zero(F.col("sign") * F.col("total_volume_kwh")).alias("total_kwh"),
        )
    )


def read_figures(spark: SparkSession, output: str) -> DataFrame:
    """Read the grand total and non-empty group totals written by :func:`keep_figures`, rounded to two decimals."""
    figures_df = open_output_table(spark, output, "figures").read()
    amount_columns = ("total_usd", "total_kwh")
    is_total = F.col("dimension") == TOTAL
    grand_total_df = figures_df.filter(is_total).agg(
        F.lit(TOTAL).alias("dimension"),
        F.lit(ALL).alias("group_value"),
        F.coalesce(F.sum("invoice_count"), F.lit(0)).alias("invoice_count"),
        *[sum_or_zero(column).alias(column) for column in amount_columns],
    )
    totals_df = figures_df.filter(~is_total & (F.col("invoice_count") > 0)).unionByName(
        grand_total_df
    )
    return totals_df.withColumns({column: cents(column) for column in amount_columns})
