"""Write log operations: last-write-wins deduplication, upsert planning, key collisions and version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import labels_where, all_not_null
from wattledger.functions.keys import record_key
from wattledger.operators.components import connected_components, star_edges
from wattledger.operators.joins import lookup_join
from wattledger.operators.ordering import latest_struct, latest_per_key, with_lag_lead
from wattledger.operators.review import CHARGE_KEYS
from wattledger.scratch import materialize

# Ordering columns that determine the latest write.
WRITE_ORDER = ("processed_at", "write_id")

# The natural key of an invoice. The store's record key is derived from the invoice number only.
INVOICE_KEY_COLUMNS = ["vendor", "invoice_number"]

# Business fields tracked for changes, in reporting order.
TRACKED_FIELDS = (
    "vendor",
    "invoice_date",
    "period",
    "currency",
    "total_amount",
    "tax_amount",
    "total_volume_kwh",
    "base_rate",
    "current_pue",
    "pue_cap",
)


def write_version() -> Column:
    """Build a version struct for comparing writes to the same key."""
    return F.struct(*WRITE_ORDER)


def with_record_key(writes: DataFrame) -> DataFrame:
    """Add the ``record_key`` under which each write is stored."""
    return writes.withColumn("record_key", record_key("invoice_number"))


def latest_per_record_key(writes: DataFrame) -> DataFrame:
    """Return the latest write for each record key."""
    return latest_per_key(with_record_key(writes), ["record_key"], WRITE_ORDER)


def plan_merge(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the latest write per key with its ``merge_action``: inserted, replaced or stale.

    A write is stale if the stored version is newer. Only the key and version of the ``stored`` records are read.
    """
    stored_versions = stored.select("record_key", write_version().alias("_stored"))
    is_stale = F.col("_stored") > write_version()
    action = (
        F.when(F.isnull("_stored"), "inserted")
        .when(is_stale, "stale")
        .otherwise("replaced")
    )
    candidates = latest_per_record_key(writes).join(
        stored_versions, "record_key", "left"
    )
    return candidates.withColumn("merge_action", action).drop("_stored")


def latest_per_vendor_invoice(writes: DataFrame) -> DataFrame:
    """Return the latest write per vendor and invoice number, so vendors sharing a number don't overwrite each other."""
    value_columns = [
        "write_id",
        "period",
        "currency",
        "total_amount",
        "total_amount_usd",
        "processed_at",
    ]
    return (
        writes.select(*INVOICE_KEY_COLUMNS, *value_columns)
        .distinct()
        .groupBy(*INVOICE_KEY_COLUMNS)
        .agg(
            latest_struct(value_columns, WRITE_ORDER).alias("last"),
            F.count("*").alias("version_count"),
        )
        .select(*INVOICE_KEY_COLUMNS, "last.*", "version_count")
    )


def find_key_collisions(writes: DataFrame) -> DataFrame:
    """Find invoices overwritten by a different invoice with the same record key."""
    invoices = with_record_key(latest_per_key(writes, INVOICE_KEY_COLUMNS, WRITE_ORDER))
    # Use the same columns on both sides of the join so Spark scans and shuffles the log only once.
    shared_columns = ["write_id", *INVOICE_KEY_COLUMNS, "total_amount_usd"]
    colliding_keys = (
        invoices.groupBy("record_key")
        .agg(
            latest_struct(shared_columns, WRITE_ORDER).alias("kept"),
            F.count("*").alias("invoices_on_key"),
        )
        .filter("invoices_on_key > 1")
    )
    return (
        lookup_join(invoices, colliding_keys, "record_key")
        .filter("write_id <> kept.write_id")
        .select(
            *INVOICE_KEY_COLUMNS,
            "record_key",
            "write_id",
            "total_amount_usd",
            *[
                F.col(f"kept.{column}").alias(f"kept_{column}")
                for column in ("write_id", *INVOICE_KEY_COLUMNS)
            ],
            "invoices_on_key",
        )
    )


def build_version_history(writes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per record key, with version numbers, validity intervals and changed fields."""
    versions = (
        with_record_key(writes)
        .select("record_key", *WRITE_ORDER, *TRACKED_FIELDS)
        .distinct()
    )
    is_update = F.isnotnull("previous")
    changes = {
        field: is_update & ~F.equal_null(field, f"previous.{field}")
        for field in TRACKED_FIELDS
    }
    return with_lag_lead(
        versions, "record_key", WRITE_ORDER, ["processed_at", *TRACKED_FIELDS]
    ).select(
        "write_id",
        "record_key",
        F.col("place").alias("version_number"),
        F.col("processed_at").alias("valid_from"),
        F.col("following.processed_at").alias("valid_to"),
        F.isnull("following").alias("is_current"),
        labels_where(changes).alias("changed_fields"),
    )


def build_reissue_chains(writes: DataFrame) -> DataFrame:
    """Group a vendor's writes into chains by shared invoice number or charge, and flag the latest write in each.

    Each vendor and invoice number pair is one node, so corrections need no edge. Only charges billed under multiple
    invoice numbers add edges to the graph.
    """
    nodes = writes.withColumn("node", F.struct(*INVOICE_KEY_COLUMNS))
    charges = nodes.filter(
        all_not_null(*CHARGE_KEYS) & (F.col("total_amount") > 0)
    ).select(*CHARGE_KEYS, "node")
    components = connected_components(star_edges(charges, CHARGE_KEYS))
    labelled = lookup_join(
        nodes.select("node", *WRITE_ORDER).distinct(), components, "node", "left"
    )
    members = materialize(
        labelled.select(
            F.coalesce("component", "node").alias("chain"),
            "node.invoice_number",
            *WRITE_ORDER,
        ),
        "chains",
    )
    chains = members.groupBy("chain").agg(
        F.min("write_id").alias("chain_id"),
        F.count("*").alias("chain_writes"),
        F.count_distinct("invoice_number").alias("chain_numbers"),
        F.max(write_version())["write_id"].alias("latest_id"),
    )
    is_latest = F.col("write_id") == F.col("latest_id")
    return lookup_join(members, chains, "chain").select(
        "write_id",
        "chain_id",
        "chain_writes",
        "chain_numbers",
        is_latest.alias("is_latest"),
    )
