"""Classify payment status from payment notes in any language, training on invoices with a stated status."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import all_not_null
from wattledger.operators.payments import STATUSES, stated_status
from wattledger.scratch import materialize

NUM_FEATURES = 2**14
MAX_ITERATIONS = 15
REGULARISATION = 0.001

# Fallback prediction when there is no training data.
DEFAULT_STATUS = "UNPAID"


def _with_words(notes: DataFrame) -> DataFrame:
    """Tokenize each note into lowercase ``words``, replacing numbers with a zero or nonzero placeholder."""
    zeros_masked = F.regexp_replace(
        F.lower("payment_note"), r"(?<![0-9.,])0[0.,]*+(?![0-9])", " _zero "
    )
    masked = F.regexp_replace(zeros_masked, "[0-9][0-9.,]*", " _number ")
    return notes.withColumn(
        "words",
        F.regexp_extract_all(masked, F.lit(r"\p{IsHan}|[_\p{L}\p{M}&&\P{IsHan}]+"), 0),
    )


def _with_features(tokenized: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features. Bigrams distinguish "not paid" from "paid"."""
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda word, next_word: F.concat_ws(" ", word, next_word)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        tokenized.withColumn("terms", F.concat("words", bigrams))
    )


def predict(train_df: DataFrame, notes: DataFrame) -> DataFrame:
    """Add ``predicted_status`` to rows with a ``payment_note``, training on rows that also have a ``stated_status``.

    Notes are highly repetitive, so the model is fitted on distinct token sequences weighted by frequency.
    """
    statuses = F.lit(list(STATUSES))
    label = F.array_position(statuses, F.col("stated_status")) - 1
    samples = (
        _with_words(train_df)
        .groupBy("words", label.alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    # Declare all classes so the model's shape stays the same when one is missing from the training data.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": STATUSES}}
    samples = materialize(samples, "wordings").withMetadata("label", label_metadata)
    if samples.isEmpty():
        return notes.withColumn("predicted_status", F.lit(DEFAULT_STATUS))
    classifier = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        regParam=REGULARISATION,
        standardization=False,
    )
    scored = classifier.fit(_with_features(samples)).transform(
        _with_features(_with_words(notes))
    )
    return scored.select(
        *notes.columns,
        F.get(statuses, F.col("prediction").cast("int")).alias("predicted_status")
    )


def classify_payment_status(
    extractions: DataFrame, train_before: datetime.date
) -> DataFrame:
    """Train on extractions before the cutoff and classify the rest, as ``test`` if a status is stated, else ``fill``."""
    notes = extractions.filter(all_not_null("payment_note")).withColumn(
        "stated_status", stated_status()
    )
    is_training = all_not_null("stated_status") & (
        F.col("extracted_at").cast("date") < train_before
    )
    return predict(notes.filter(is_training), notes.filter(~is_training)).select(
        "extraction_id",
        F.when(all_not_null("stated_status"), "test").otherwise("fill").alias("role"),
        "stated_status",
        "predicted_status",
    )
