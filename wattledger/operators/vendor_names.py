"""Fuzzy matching of extracted vendor names to group spelling variants of the same vendor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.arithmetic import sum_or_zero
from wattledger.functions.columns import all_not_null
from wattledger.functions.text import WHITESPACE_PATTERN
from wattledger.operators.components import connected_components, star_edges
from wattledger.operators.joins import lookup_join
from wattledger.scratch import materialize

# Legal forms are ignored when matching because they don't identify a company.
LEGAL_FORMS = (
    "gmbh",
    "ltd",
    "inc",
    "sas",
    "bv",
    "ag",
    "corp",
    "pty",
    "pte",
    "ab",
    "as",
    "sa",
    "ltda",
)

# Shorter names that differ by one character are more likely to be different companies than a typo.
MIN_LENGTH_FOR_TYPOS = 8

_BLOCK_LENGTH = 128


def normalize_vendor_name(name: Column) -> Column:
    """Lowercase a name, keep only letters and digits, and remove legal forms."""
    words = F.split(
        F.regexp_replace(
            F.lower(name), rf"[^\p{{L}}\p{{Nd}}{WHITESPACE_PATTERN}]+", ""
        ),
        f"{WHITESPACE_PATTERN}+",
    )
    return F.array_join(F.filter(words, lambda word: ~word.isin(*LEGAL_FORMS)), "")


def _split_into_blocks(text: Column) -> Column:
    """Split text into fixed-size blocks, each paired with a hash of all preceding text."""
    return F.transform(
        F.sequence(F.lit(0), F.length(text), F.lit(_BLOCK_LENGTH)),
        lambda start: F.struct(
            F.xxhash64(F.left(text, start)).alias("before"),
            F.substring(text, start + 1, _BLOCK_LENGTH).alias("text"),
        ),
    )


def _prefix_fingerprint(blocks_column: str, length: Column) -> list[Column]:
    """Return a compact two-part fingerprint of the first ``length`` characters in :func:`_split_into_blocks` output."""
    block = F.get(blocks_column, (length / _BLOCK_LENGTH).cast("int"))
    return [block["before"], F.left(block["text"], length % _BLOCK_LENGTH)]


def _build_typo_edges(normalized_names: DataFrame) -> DataFrame:
    """Build edges connecting names at edit distance 1 (one insertion, deletion or substitution).

    Each name generates patterns with a single wildcard that either replaces a character or is inserted. Two names
    share a pattern if and only if they are one edit apart, which avoids pairwise comparison. Building the pattern
    strings would be quadratic in name length, so each is a 128-bit hash of the prefix and suffix around the wildcard.
    """
    text, position = F.col("text"), F.col("spot")
    remaining_length = F.col("length") - F.col("replaced")
    patterns = (
        normalized_names.filter(F.length(text) >= MIN_LENGTH_FOR_TYPOS)
        .withColumns(
            {
                "length": F.length(text),
                "forwards": _split_into_blocks(text),
                "backwards": _split_into_blocks(F.reverse(text)),
            }
        )
        .withColumn("replaced", F.explode(F.lit([0, 1])))
        .withColumn("spot", F.explode(F.sequence(F.lit(0), remaining_length)))
    )
    prefix = _prefix_fingerprint("forwards", position)
    suffix = _prefix_fingerprint("backwards", remaining_length - position)
    hashes = patterns.select(
        "node",
        F.xxhash64(*prefix, *suffix).alias("low"),
        F.xxhash64(*suffix, *prefix).alias("high"),
    )
    return star_edges(hashes, ["low", "high"])


def group_vendor_names(invoices: DataFrame) -> DataFrame:
    """Map each vendor name variant to the most frequent one in its group, with the group's size and total spend.

    Variants match if their :func:`normalize_vendor_name` values are equal or, for longer names, one edit apart.
    Groups are the connected components of these matches.
    """
    variants = (
        invoices.filter(all_not_null("vendor"))
        .groupBy("vendor")
        .agg(
            F.count("*").alias("invoice_count"),
            sum_or_zero("total_amount_usd").alias("total_usd"),
        )
        .withColumns(
            {
                "text": normalize_vendor_name(F.col("vendor")),
                "node": F.monotonically_increasing_id(),
            }
        )
    )
    variants = materialize(variants, "spellings")
    normalized_names = (
        variants.filter("text <> ''").groupBy("text").agg(F.min("node").alias("node"))
    )
    name_components = normalized_names.join(
        connected_components(_build_typo_edges(normalized_names)), "node", "left"
    )
    labels = name_components.select(
        "text", F.coalesce("component", "node").alias("group")
    )
    members = lookup_join(variants, labels, "text", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    members = materialize(members.drop("text", "node"), "vendor-groups")
    groups = members.groupBy("group").agg(
        F.min_by("vendor", F.struct(-F.col("invoice_count"), "vendor")).alias(
            "group_vendor"
        ),
        F.count("*").alias("group_size"),
        sum_or_zero("total_usd").alias("group_usd"),
    )
    return lookup_join(members, groups, "group").select(
        "vendor", "invoice_count", *groups.columns[1:]
    )
