"""Build extraction requests and send them to a caller-supplied model from within Spark tasks."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger import models
from wattledger.functions.columns import is_true
from wattledger.functions.dates import milliseconds_between
from wattledger.functions.keys import file_error, is_processable, media_type
from wattledger.operators.configuration import with_settings_as_of
from wattledger.schemas import EXTRACTED_FIELDS, RECORD_FIELDS

# Pickle the models module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(models)

MODEL_SETTINGS = ("model_id", "temperature", "max_tokens", "prompt_version")

_REPLY_RULES = (
    "Read the attached bill. Reply with one JSON object and nothing else. Write amounts as plain numbers and days as "
    "yyyy-MM-dd, and use null for whatever the bill doesn't show."
)
_ITEMIZED_KEYS = (
    "Keys: invoice_id, vendor_name, invoice_date, due_date, currency, subtotal, tax_amount, total_amount, "
    "payment_status, purchase_order_number, and line_items, a list of objects with description, quantity, unit_price "
    "and line_total."
)
_ITEMIZED_HINTS = (
    "Work out a missing due date from the payment terms and the currency from its symbol. The payment status is PAID, "
    "UNPAID or OVERDUE. Make sure that the lines, the subtotal, the tax and the total add up."
)
_ENERGY_KEYS = "\n".join(
    f"- {name}: {description}"
    for name, _, description in RECORD_FIELDS
    if name in EXTRACTED_FIELDS
)

# Prompt text by version: v1 and v2 request the itemized schema, v3 the current schema.
PROMPTS = {
    "v1": f"{_REPLY_RULES}\n{_ITEMIZED_KEYS}",
    "v2": f"{_REPLY_RULES}\n{_ITEMIZED_KEYS}\n{_ITEMIZED_HINTS}",
    "v3": f"{_REPLY_RULES}\nKeys:\n{_ENERGY_KEYS}",
}


def build_requests(documents: DataFrame, configs: DataFrame) -> DataFrame:
    """Apply :func:`prepare_requests` to all landed, processable documents, using the settings as of upload time."""
    return prepare_requests(
        documents.filter(is_processable("object_key")), configs, "uploaded_at"
    )


def prepare_requests(
    files: DataFrame, configs: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add each file's media type, the model settings as of ``timestamp_col``, and a ``status``.

    The status is ready, or the first failed check: no_config, no_extension, unsupported_type, not_found (the file has
    no ``document_id``) or no_model.
    """
    status = F.coalesce(
        F.when(~is_true(F.col("readable")), "no_config"),
        file_error("object_key"),
        F.when(F.isnull("document_id"), "not_found")
        .when(F.isnull("model_id"), "no_model")
        .otherwise("ready"),
    )
    media = media_type("object_key")
    return with_settings_as_of(files, configs, timestamp_col).select(
        *files.columns,
        media["block_type"].alias("block_type"),
        media["media_subtype"].alias("media_subtype"),
        "config_id",
        status.alias("status"),
        *[
            F.when(F.isnotnull("model_id"), F.col(setting)).alias(setting)
            for setting in MODEL_SETTINGS
        ],
    )


def call_model(
    requests: DataFrame,
    model_factory: models.ModelFactory,
    policy: models.CallPolicy = models.CallPolicy(),
    prompts: dict[str, str] = PROMPTS,
) -> DataFrame:
    """Run inference on the output of :func:`prepare_requests` and add the ``model_responses`` columns.

    The model receives the ``content`` column if present, otherwise ``page_text``. Failed calls have an ``error``. Each
    partition runs as one task with one client. Every action on the result calls the model again, so write it to a
    table before using it.
    """
    content = F.col("content" if "content" in requests.columns else "page_text").alias(
        "content"
    )
    document = F.struct(*requests.drop("content", "page_text", "file").columns)
    request = F.struct(
        content, "block_type", "media_subtype", "status", *MODEL_SETTINGS
    )
    inputs = requests.select(document.alias("document"), request.alias("request"))
    responses = inputs.mapInArrow(
        lambda batches: models.run_batch_inference(
            batches, model_factory, prompts, policy
        ),
        "started_at timestamp_ntz, responded_at timestamp_ntz, raw_response string, error string, "
        f"document {inputs.schema['document'].dataType.simpleString()}",
    )
    duration = milliseconds_between("started_at", "responded_at").cast("int")
    flattened = responses.select(
        "document.*", "started_at", "responded_at", "raw_response", "error"
    )
    # A document gets only one successful response, which can reuse the document id. Failed calls get their own ids.
    response_id = F.when(F.isnull("error"), F.col("document_id")).otherwise(
        F.xxhash64("document_id", "responded_at")
    )
    return flattened.withColumns({"response_id": response_id, "duration_ms": duration})
