"""Predict which amount on a page is the invoice total, using model-extracted totals from earlier invoices as labels.

Every number on a page is a candidate. Training counts how often a candidate was the total, grouped by its preceding
caption and its features (``traits``): number format, and whether it is the maximum or the sum of two adjacent numbers.
A frequent caption dominates the score; rare, garbled or unseen captions fall back to a prior based on the traits.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import is_true, all_not_null
from wattledger.operators.answers import filter_accepted, latest_per_document
from wattledger.operators.joins import lookup_join
from wattledger.scratch import materialize

_SPACE_CHARS = " \N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}"

# Matches a number with spaces as thousands separators, or with any mix of dots, commas and apostrophes.
AMOUNT_PATTERN = (
    "[0-9]{1,3}(?:["
    + _SPACE_CHARS
    + "][0-9]{3}(?![0-9]))++(?:[.,][0-9]++)?|[0-9]++(?:[.,'’][0-9]++)*+"
)

# Captures a prefix (the text since the segment start or the previous number) and the amount that follows it.
CANDIDATE_PATTERN = rf"(?<![^\r\n|0-9])([^\r\n|0-9]*+)({AMOUNT_PATTERN})"

# Percentages such as "19%" are masked because they would separate a caption from its amount.
PERCENTAGE_PATTERN = r"[0-9](?<![0-9.,].)[0-9.,]*+ ?%"

# In semicolon-delimited amounts, a dot or comma is the decimal separator if it starts a final group that isn't three
# digits long, if only a zero precedes it, or if a different character was already used as the thousands separator.
DECIMAL_SEPARATOR_PATTERN = r"[.,](?:(?![0-9]{3};)(?=[0-9]+;)|(?<=;0.)|(?<=[^0-9.;][0-9]{3}\.)|(?<=[^0-9,;][0-9]{3},))"

# Smoothing weight of the trait prior, as a pseudocount of caption observations.
TRAIT_WEIGHT = 2.0

# The predicted total is null if no candidate on the page reaches this score.
MIN_SCORE = 0.05

MATCH_TOLERANCE = 0.005


def parse_amounts(amounts: str) -> Column:
    """Parse an array of formatted amounts into doubles, normalizing them together as one delimited string."""
    marked = F.regexp_replace(
        F.concat(F.lit(";"), F.array_join(amounts, ";"), F.lit(";")),
        DECIMAL_SEPARATOR_PATTERN,
        "d",
    )
    normalized = F.replace(
        F.regexp_replace(marked, "[^0-9d;]", ""), F.lit("d"), F.lit(".")
    )
    return F.split(F.btrim(normalized, F.lit(";")), ";").try_cast("array<double>")


def extract_candidates(pages: DataFrame) -> DataFrame:
    """Explode ``page_text`` into one row per number with ``value``, ``caption`` and ``traits``, keeping other columns."""
    pattern = F.lit(CANDIDATE_PATTERN)
    next_values = F.slice("values", 2, F.size("values"))
    adjacent_sums = F.zip_with(
        "values", next_values, lambda x, y: F.rint((x + y) * 100) / 100
    )
    parsed = (
        pages.withColumn(
            "page_text", F.regexp_replace("page_text", PERCENTAGE_PATTERN, "%")
        )
        .withColumn("leads", F.regexp_extract_all("page_text", pattern, 1))
        .withColumn("amounts", F.regexp_extract_all("page_text", pattern, 2))
        .withColumn("values", parse_amounts("amounts"))
        .withColumns(
            {
                "sums": F.array_intersect("values", adjacent_sums),
                "largest": F.array_max("values"),
            }
        )
    )
    prefix = F.col("number.leads")
    amount = F.col("number.amounts")
    value = F.col("number.values")
    traits = F.concat_ws(
        " ",
        F.when(amount.rlike(r"[.,][0-9]{2}\z"), "cents"),
        F.when(amount.rlike("[^0-9][0-9]{3}(?![0-9])"), "thousands"),
        F.when(prefix.contains(":"), "captioned"),
        F.when(value == F.col("largest"), "largest"),
        F.when(F.array_contains("sums", value), "sum"),
    )
    caption = F.lower(
        F.regexp_replace(F.substring_index(prefix, ":", 1), r"\P{L}+", "")
    )
    passthrough_cols = pages.drop("page_text").columns
    exploded = F.posexplode_outer(F.arrays_zip("leads", "amounts", "values")).alias(
        "position", "number"
    )
    return parsed.select(*passthrough_cols, "sums", "largest", exploded).select(
        *passthrough_cols,
        "position",
        value.alias("value"),
        caption.alias("caption"),
        traits.alias("traits"),
    )


def fit(labelled_pages: DataFrame) -> DataFrame:
    """Count candidates (``seen``) and matches with ``model_total`` (``hits``), grouped by caption and traits."""
    is_total = F.abs(F.col("value") - F.col("model_total")) < MATCH_TOLERANCE
    groups = extract_candidates(
        labelled_pages.select("page_text", "model_total")
    ).groupBy("caption", "traits")
    return materialize(
        groups.agg(F.count("*").alias("seen"), F.count_if(is_total).alias("hits")),
        "total-counts",
    )


def predict(counts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each page's highest-scoring amount as ``predicted_total``, using the ``counts`` from :func:`fit`."""
    trait_priors = counts.groupBy("traits").agg(
        (F.sum("hits") / F.sum("seen")).alias("prior")
    )
    caption_counts = counts.groupBy("caption").agg(
        F.sum("hits").alias("hits"), F.sum("seen").alias("seen")
    )
    candidates = lookup_join(
        extract_candidates(pages.select("document_id", "page_text")),
        caption_counts,
        "caption",
        "left",
    )
    # Safe to broadcast: five binary traits give at most 32 combinations.
    candidates = candidates.join(F.broadcast(trait_priors), "traits", "left").fillna(
        0, ["hits", "seen", "prior"]
    )
    score = (F.col("hits") + TRAIT_WEIGHT * F.col("prior")) / (
        F.col("seen") + TRAIT_WEIGHT
    )
    meets_threshold = all_not_null("value") & (score >= MIN_SCORE)
    best_value = F.max_by("value", F.when(meets_threshold, F.struct(score, "position")))
    # Always keep the first candidate so that every page has an output row.
    filtered = candidates.filter(meets_threshold | ~is_true(F.col("position") > 0))
    return filtered.groupBy("document_id").agg(best_value.alias("predicted_total"))


def learn_total_extractor(
    documents: DataFrame, responses: DataFrame, train_before: datetime.date
) -> DataFrame:
    """Train on documents uploaded before the cutoff and predict totals for the rest, alongside any ``model_total``."""
    labels = latest_per_document(filter_accepted(responses)).select(
        "document_id", F.col("total_amount").alias("model_total")
    )
    labels = materialize(labels, "model-totals")
    pages = documents.filter(F.col("page_text").rlike("[0-9]"))
    is_training = F.col("uploaded_at").cast("date") < train_before
    counts = fit(pages.filter(is_training).join(labels, "document_id"))
    predictions = predict(counts, pages.filter(~is_training))
    return predictions.join(labels, "document_id", "left").select(
        "document_id", "model_total", "predicted_total"
    )
