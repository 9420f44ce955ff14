"""Jobs that ingest documents and model responses into the invoice store."""

import math
import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.models import CallPolicy, ModelFactory, caption_model
from wattledger.operators import answers, curation, intake, model_calls
from wattledger.operators.ordering import iter_ordered_batches
from wattledger.scratch import cached
from wattledger.sources.commits import Table
from wattledger.sources.documents import fetch_contents, list_documents
from wattledger.sources.store import open_output_table
from wattledger.sources.tables import load, read_table


class BatchReport(NamedTuple):
    """Counts of attempted and failed records for a run."""

    record_count: int
    failed_count: int
    message: str


class Extraction(NamedTuple):
    """Extraction settings: the documents path, response table, model factory and call policy."""

    documents: str
    answers: Table
    connect: ModelFactory
    policy: CallPolicy

    def answer(self, requests: DataFrame, label: str) -> None:
        """Call the model for all requests, committing each batch of responses as ``<label>.<uuid>``."""
        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        sort_keys = ["file", "document_id", F.xxhash64(*requests.columns)]
        for batch, count in iter_ordered_batches(
            requests, sort_keys, self.policy.documents_per_commit
        ):
            num_tasks = max(
                math.ceil(count / self.policy.documents_per_task),
                min(parallelism, count),
            )
            responses = model_calls.call_model(
                fetch_contents(batch, self.documents, num_tasks),
                self.connect,
                self.policy,
            )
            self.answers.add(responses, f"{label}.{uuid.uuid4().hex}")

    def answer_batch(
        self, requests: DataFrame, join_keys: list[str], label: str
    ) -> DataFrame:
        """Store and return a micro-batch's responses. On replay, only requests with no stored response are sent."""
        self.answer(
            requests.join(
                self.answers.read_added(f"{label}.*"), join_keys, "left_anti"
            ),
            label,
        )
        return self.answers.read_added(f"{label}.*")


def build_stub_model(spark: SparkSession, data_dir: str) -> ModelFactory:
    """Build a caption model factory from the small, hand-maintained ``field_labels`` and ``country_names`` tables."""
    lookups = [
        list(map(tuple, load(spark, data_dir, name).collect()))
        for name in ("field_labels", "country_names")
    ]
    return partial(caption_model, *lookups)


def extract(
    spark: SparkSession,
    documents: str,
    configs: str,
    output: str,
    connect: ModelFactory,
    policy: CallPolicy = CallPolicy(),
) -> None:
    """Send landed documents to a model and store each raw response or error in ``model_responses``.

    Responses are committed in batches. Documents with a successful response are skipped, so a rerun, even after an
    interruption, incurs model costs only for new, failed and unfinished documents.
    """
    response_table = open_output_table(spark, output, "model_responses")
    pending = list_documents(spark, documents).join(
        response_table.read().filter("error IS NULL"), "document_id", "left_anti"
    )
    requests = model_calls.build_requests(
        pending, read_table(spark, configs, "config_versions")
    )
    Extraction(documents, response_table, connect, policy).answer(requests, "extract")


def write_assessed_records(assessed: DataFrame, output: str) -> None:
    """Write rejected records to ``quarantine`` and the rest to ``invoices``.

    ``assessed`` is the output of :func:`~wattledger.operators.curation.curate_responses`.
    """
    spark = assessed.sparkSession
    open_output_table(spark, output, "quarantine").add(
        answers.filter_rejected(assessed)
    )
    open_output_table(spark, output, "invoices").add(curation.current_records(assessed))


def curate(spark: SparkSession, responses: str, configs: str, output: str) -> None:
    """Convert model responses to records in ``invoices``, routing invalid ones to ``quarantine``."""
    inputs = read_table(spark, responses, "model_responses"), read_table(
        spark, configs, "config_versions"
    )
    with cached(curation.curate_responses(*inputs)) as assessed:
        write_assessed_records(assessed, output)


def quarantine(spark: SparkSession, responses: str, output: str) -> None:
    """Write invalid responses to ``quarantine`` without updating any other table."""
    parsed = answers.parse_answers(read_table(spark, responses, "model_responses"))
    open_output_table(spark, output, "quarantine").add(answers.filter_rejected(parsed))


def process_arrivals(
    spark: SparkSession,
    events: str,
    documents: str,
    responses: str,
    configs: str,
    output: str,
) -> BatchReport:
    """Process file arrival events into records in ``invoices`` and log each result in ``outcomes``.

    Every file is attempted, and successful records are stored regardless of how many others fail.
    """
    arrival_inputs = read_table(spark, events, "arrival_events"), read_table(
        spark, documents, "raw_documents"
    )
    responses_df = read_table(spark, responses, "model_responses")
    with cached(
        intake.arrival_attempts(*arrival_inputs, answers.parse_answers(responses_df))
    ) as attempts:
        latest_responses = intake.latest_successful_responses(attempts, responses_df)
        records = curation.curate_responses(
            latest_responses, read_table(spark, configs, "config_versions")
        )
        open_output_table(spark, output, "invoices").add(records)
        open_output_table(spark, output, "outcomes").add(attempts)
        return BatchReport(
            *attempts.agg(*intake.batch_summary_aggregates("error")).first()
        )
