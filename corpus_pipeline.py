"""Pipeline that filters, deduplicates, tokenizes and packs raw documents into training sequences.

Every stage takes the Spark session, the previous stage's output and the input data directory. Both classifiers are
trained on the labelled documents in that directory, so their predictions don't depend on what earlier stages removed.

Run it as ``spark-submit corpus_pipeline.py --data <input directory> --output <new directory>``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.chunk_dedup import remove_repeated_passages
from wattledger.llm.inputs import read_corpus
from wattledger.llm.jaccard_join import drop_near_duplicates
from wattledger.llm.packing import assemble_sequences, pack_documents
from wattledger.llm.quality_classifier import filter_by_quality, train_quality_model
from wattledger.llm.queries import WORD_TOKENIZER
from wattledger.llm.segments import read_tokenizer
from wattledger.llm.toxicity import filter_by_toxicity, train_toxicity_chain
from wattledger.scratch import materialize, workspace
from wattledger.session import build_session


def _read_documents_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic.

    Null text is treated as empty. If there are no labels, all rows are kept.
    """
    return filter_by_toxicity(
        docs, train_toxicity_chain(*_read_documents_and_labels(spark, sf_dir))
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null text is treated as empty. If there are no labels, all rows are kept.
    """
    return filter_by_quality(
        docs, train_quality_model(*_read_documents_and_labels(spark, sf_dir))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id.

    Documents with no words are all kept. Rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of long passages, update ``n_chars`` and drop documents that lose all their words.

    Documents that had no words to begin with are unchanged, as are all other columns. Rows with a null id are dropped
    and the rest are deduplicated by id.
    """
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    has_removed_words = F.col("removed_words") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_removed_words, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(
        ~has_removed_words | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return filtered_df.select(*[column.alias(name) for name, column in columns.items()])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their segments into sequences that preserve the corpus's source distribution.

    Null or empty text yields only the end token. Rows with a null id are dropped and duplicate ids are packed once.
    """
    return pack_documents(docs, read_tokenizer(spark, WORD_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark, "stages") as materialize_stage:
        for _, stage in filter_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), "packed")


def main(argv: Sequence[str] | None = None) -> None:
    """Filter, deduplicate and pack a corpus, and write one row of token ids per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the sequences as Parquet"
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(args.master), args.data)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
