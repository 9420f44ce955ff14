"""Corpus operators with production settings. Each query takes a Spark session and an input data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.backoff_lm import score_documents
from wattledger.llm.bpe import BytePairCodec
from wattledger.llm.capture_index import with_capture_history, merge_runs
from wattledger.llm.chunk_dedup import remove_repeated_passages
from wattledger.llm.embedding_dedup import find_near_duplicate_vectors
from wattledger.llm.inputs import assign_fold, read_corpus
from wattledger.llm.jaccard_join import cluster_near_duplicates
from wattledger.llm.outliers import flag_outliers
from wattledger.llm.packing import pack_documents
from wattledger.llm.quality_classifier import score_quality, train_quality_model
from wattledger.llm.segments import read_tokenizer
from wattledger.llm.toxicity import score_toxicity, train_toxicity_chain
from wattledger.llm.warc import read_records, resolve_revisits, write_archives
from wattledger.scratch import materialize, scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# DuckDB reference implementation of near_duplicate_documents. Not designed to scale.
NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[start:start + 4], ' ') FOR start IN generate_series(1, greatest(len(words) - 4, 1))]
    ) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM shingles AS own
    JOIN shingles AS other ON own.shingle = other.shingle AND own.doc_id <> other.doc_id
    JOIN sizes AS own_size ON own_size.doc_id = own.doc_id
    JOIN sizes AS other_size ON other_size.doc_id = other.doc_id
    GROUP BY own.doc_id, other.doc_id, own_size.n_shingles, other_size.n_shingles
    HAVING 100 * count(*) >= 75 * (own_size.n_shingles + other_size.n_shingles - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def _is_held_out() -> Column:
    """Return a predicate for the 20% of labels held out from training to evaluate the classifiers."""
    return assign_fold(5) == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    scored = score_quality(
        docs, train_quality_model(docs, labels.filter(~_is_held_out()))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back through the merged index, and return each record's metadata."""
    runs = write_archives(
        read_corpus(spark, data_dir, "pages"), scratch_folder(spark, "archives")
    )
    record_metadata = read_records(with_capture_history(merge_runs(runs))).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        *(
            "payload_digest",
            "record_type",
            "refers_to",
            "url_key",
            "position",
            "capture_number",
        ),
    )
    return resolve_revisits(
        materialize(record_metadata, "records"), ["payload_bytes", "payload_digest"]
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the outlier filter for its language and source."""
    return flag_outliers(read_corpus(spark, data_dir, "documents"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeat occurrences of long passages and return each document's remaining text and removal statistics."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "removed_words", "removed_spans", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is flagged as toxic."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    return score_toxicity(
        docs, train_toxicity_chain(docs, labels.filter(~_is_held_out()))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, read_tokenizer(spark, BYTE_TOKENIZER))
    round_trips = read_corpus(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return round_trips.select("doc_id", "trip.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = pack_documents(
        read_corpus(spark, data_dir, "documents"), read_tokenizer(spark, WORD_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of seven corpus folds."""
    return score_documents(
        read_corpus(spark, data_dir, "documents"), held_out=assign_fold(7) == 2
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its degree in the similarity graph."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster, its degree, and whether it is kept as the cluster representative."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
