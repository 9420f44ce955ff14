"""The interface to an extraction model, and the code that calls one inside a task.

A model is any function from a :class:`ModelRequest` to the text of its answer. Jobs take a function without arguments
that returns one, so that each task opens its own client.
"""

import datetime
import json
import re
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa


class ModelRequest(NamedTuple):
    """One document, as bytes or as page text, with the instructions and settings to read it with."""

    content: bytes | str | None
    block_type: str
    media_subtype: str
    model_id: str
    prompt: str
    temperature: float
    max_tokens: int


class CallPolicy(NamedTuple):
    """How the calls are shared out, and how often and how patiently each is tried.

    A call takes seconds and costs money. A task therefore gets few documents, and the answers are stored after every
    ``documents_per_commit``: a lost task or a stopped job then wastes few of them.
    """

    documents_per_task: int = 1000
    documents_per_commit: int = 100_000
    concurrency: int = 4
    attempts: int = 3
    first_wait_seconds: float = 1.0


Model = Callable[[ModelRequest], str]
ModelFactory = Callable[[], Model]

_RESULT_SCHEMA = pa.schema(
    {
        "started_at": pa.timestamp("us"),
        "responded_at": pa.timestamp("us"),
        "raw_response": pa.string(),
        "error": pa.string(),
    }
)


def run_batch_inference(
    batches: Iterator[pa.RecordBatch],
    connect: ModelFactory,
    prompts: dict[str, str],
    policy: CallPolicy,
) -> Iterator[pa.RecordBatch]:
    """Answer a partition of ``(document, request)`` rows with one client, passing the ``document`` column through."""
    model = connect()

    def answer(request: dict) -> dict:
        status = request.pop("status")
        prompt = prompts.get(request.pop("prompt_version"))
        started_at = _now()
        outcome = {"error": status}
        if status == "ready":
            outcome = _call_with_retries(
                model, ModelRequest(prompt=prompt, **request), policy
            )
        return {
            "started_at": started_at,
            "responded_at": max(_now(), started_at),
            **outcome,
        }

    with ThreadPoolExecutor(policy.concurrency) as pool:
        for batch in batches:
            answers = (pool.map if policy.concurrency > 1 else map)(
                answer, batch["request"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                list(answers), _RESULT_SCHEMA
            ).append_column("document", batch["document"])


def _call_with_retries(model: Model, request: ModelRequest, policy: CallPolicy) -> dict:
    """A failure is retried with doubling waits, except a ``ValueError``, which says that the document is at fault."""
    attempt = 1
    while True:
        try:
            text = model(request)
            if not isinstance(text, str):
                raise ValueError(
                    f"the model answered with {type(text).__name__} instead of text"
                )
            return {"raw_response": _sanitize_utf8(text)}
        except Exception as failure:
            if attempt >= policy.attempts or isinstance(failure, ValueError):
                return {"error": _sanitize_utf8(f"{type(failure).__name__}: {failure}")}
        time.sleep(policy.first_wait_seconds * 2 ** (attempt - 1))
        attempt += 1


def _sanitize_utf8(text: str) -> str:
    return text.encode(errors="replace").decode()


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.UTC).replace(tzinfo=None)


# The stand-ins answer at once and for free.
OFFLINE_POLICY = CallPolicy(
    documents_per_task=200_000, documents_per_commit=100_000_000, concurrency=1
)

# Printed currency markers and the currency each stands for. Words count only where no letter touches them.
CURRENCY_SYMBOLS = {"€": "EUR", "$": "USD", "£": "GBP", "¥": "JPY"}
CURRENCY_WORDS = {"CHF": "CHF", "Fr": "CHF"}

_ENGLISH_FIELD_LABELS = {
    "vendor": ("supplier", "from", "billed by"),
    "invoice_number": ("invoice number", "invoice no", "invoice #"),
    "invoice_date": ("invoice date", "billing date", "date", "issued"),
    "period": ("billing period", "service period", "period", "month"),
    "total_amount": ("grand total", "total due", "amount due", "total"),
}


def offline_model() -> Model:
    """A :func:`caption_model` that knows a few English captions."""
    labels = [
        (caption, field, rank)
        for field, own in _ENGLISH_FIELD_LABELS.items()
        for rank, caption in enumerate(own)
    ]
    return caption_model(labels, countries=[])


def caption_model(labels: Sequence[tuple], countries: Sequence[tuple]) -> Model:
    """A stand-in for trial runs and tests that needs no service: it quotes a page's captioned values and letterhead.

    ``labels`` and ``countries`` are the rows of ``field_labels`` and ``country_names``.
    """
    meanings = defaultdict(list)
    for caption, field, priority in labels:
        meanings[caption.lower()].append((priority, field))
    places = {
        printed.lower(): place for printed, *place in sorted(countries, reverse=True)
    }
    marker = re.compile(
        rf"[{''.join(CURRENCY_SYMBOLS)}]|(?<![^\W\d_])(?:{'|'.join(CURRENCY_WORDS)})(?![^\W\d_])"
    )

    def letterhead(text: str) -> dict:
        vendor, address, *_ = [*re.split(r"[\r\n]\s*", text.strip(), maxsplit=2), ""]
        *_, town, country = ["", *address.split(",")]
        place = places.get(country.strip().lower())
        values = [vendor, re.sub("[0-9]", "", town), *place] if place else [vendor]
        return dict(
            zip(("vendor", "city", "country", "country_code", "currency"), values)
        )

    def captioned(text: str) -> dict:
        found = []
        for position, segment in enumerate(re.split(r"[\r\n|]", text)):
            caption, _, value = segment.partition(":")
            if value := value.strip():
                known = meanings.get(caption.partition("(")[0].strip().lower(), ())
                found += [
                    (priority, position, field, value) for priority, field in known
                ]
        return {field: value for _, _, field, value in sorted(found, reverse=True)}

    def answer(request: ModelRequest) -> str:
        text = (
            request.content.decode()
            if isinstance(request.content, bytes)
            else request.content
        )
        if not text or text.isspace():
            raise ValueError("the document has no text")
        fields = letterhead(text) | captioned(text)
        if marked := marker.search(text):
            fields["currency"] = (CURRENCY_SYMBOLS | CURRENCY_WORDS)[marked[0]]
        return json.dumps(fields)

    return answer
