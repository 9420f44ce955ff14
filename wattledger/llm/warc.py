"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, so it can be fetched by file, offset and length. Each task attempt writes
uniquely named files, and only the attempt that Spark commits is indexed. At worst, a lost executor leaves an orphaned
file that no index entry references.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm.capture_index import CAPTURE_ORDER, url_key
from wattledger.llm.inputs import deduplicate_by_id, configure_session
from wattledger.operators.joins import lookup_join
from wattledger.scratch import materialize, workspace
from wattledger.sources.filesystem import Location
from wattledger.sources.objects import resolve_filesystem

FILE_BYTES = 2**30
FILE_RECORDS = 100_000
UNKNOWN_TIME = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**21

_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "run_place": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per page to new ``.warc.gz`` files in ``folder``. Return the captures, one sorted run per file.

    Among pages with identical ``html`` of at least ``min_revisit_bytes``, the one with the largest ``page_id`` becomes
    a response record and the rest become revisits. Null ``html`` is treated as empty and a null ``url`` becomes
    ``urn:page:<id>``. ``fetched_at`` is assumed to be UTC and defaults to ``UNKNOWN_TIME``. Rows with a null id are
    dropped, duplicate ids keep the row with the greatest ``html``, and extra columns are ignored. ``folder`` must be
    accessible to PyArrow.
    """
    spark = configure_session(pages.sparkSession)
    fetched_at = F.col("fetched_at") if "fetched_at" in pages.columns else F.lit(None)
    truncated_time = F.substring(
        fetched_at.try_cast("timestamp_ntz").cast("string"), 1, len(UNKNOWN_TIME) - 1
    )
    timestamp = F.concat(F.translate(truncated_time, " ", "T"), F.lit("Z"))
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(url, F.concat(F.lit("urn:page:"), "page_id")).alias("url"),
        F.coalesce(timestamp, F.lit(UNKNOWN_TIME)).alias("timestamp"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    captures = deduplicate_by_id(captures, "page_id", "payload")
    with workspace(spark, "digests") as store:
        capture = F.struct("page_id", "url", "timestamp").alias("capture")
        candidates = captures.where(F.length("payload") >= min_revisit_bytes)
        digests = store(
            candidates.select(F.unhex(F.sha2("payload", 256)).alias("digest"), capture)
        )
        originals = digests.groupBy("digest").agg(
            F.max("capture").alias("original"), F.count("*").alias("copies")
        )
        revisits = lookup_join(digests, originals.where("copies > 1"), "digest").where(
            "capture <> original"
        )
        records = captures.join(
            store(revisits.select("capture.page_id", "original")), "page_id", "left"
        )
        write = partial(_write_files, Location(spark, folder).address(), file_bytes)
        runs = records.withColumn("url_key", url_key("url")).mapInArrow(
            write, from_arrow_schema(_CAPTURE_SCHEMA)
        )
        return materialize(runs, "runs")


def read_records(captures: DataFrame) -> DataFrame:
    """Fetch the record at each row's ``file``, ``offset`` and ``length``, reading each file in offset order.

    Adds or replaces ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload`` (null for revisits).
    A digest mismatch fails the job.
    """
    spark = configure_session(captures.sparkSession)
    captures = captures.drop(*_RECORD_SCHEMA.names)
    # Index rows are much smaller than the records they reference, so Spark must not size partitions by them.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned = captures.repartition(
        n_partitions, "file", F.expr(f"offset DIV {_READ_BYTES}")
    )
    schema = StructType(
        [*captures.schema.toNullable(), *from_arrow_schema(_RECORD_SCHEMA)]
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        _read_files, schema
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Populate each revisit's ``columns``, such as ``payload``, from the response record it refers to."""
    responses = records.where("refers_to IS NULL")
    revisits = records.where("refers_to IS NOT NULL").drop(*columns)
    originals = responses.select(F.col("page_id").alias("refers_to"), *columns)
    return responses.unionByName(lookup_join(revisits, originals, "refers_to", "left"))


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(capture: dict) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '{url} {timestamp} {page_id}'.format_map(capture)).urn}>"


def _encode_record(fields: dict, block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return gzip.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compresslevel=4,
        mtime=0,
    )


def _encode_page_record(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": page["timestamp"],
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["timestamp"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return _encode_record(
        fields, http_header + _BLANK_LINE + (b"" if original else payload)
    )


def _encode_warcinfo_record(filename: str, timestamp: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, filename).urn}>",
        "WARC-Date": timestamp,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _encode_record(
        fields, b"software: wattledger\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_files(
    folder: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_filesystem(folder)
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first_page in pages:
        filename = f"pages-{uuid.uuid4().hex}.warc.gz"
        captures = []
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path.rstrip('/')}/{filename}", compression=None, buffer_size=2**20
        ) as file:
            offset = file.write(
                _encode_warcinfo_record(filename, first_page["timestamp"])
            )
            for page in chain([first_page], islice(pages, FILE_RECORDS - 1)):
                length = file.write(_encode_page_record(page))
                captures.append(
                    (
                        *[page[key] for key in CAPTURE_ORDER],
                        folder + filename,
                        offset,
                        length,
                    )
                )
                if (offset := offset + length) >= file_bytes:
                    break
        yield pa.record_batch(
            [*zip(*sorted(captures)), range(len(captures))], schema=_CAPTURE_SCHEMA
        )


def parse_record(gzip_member: bytes) -> dict:
    """Parse one compressed record into the columns that :func:`read_records` adds, verifying its digest."""
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = body[: int(fields["Content-Length"])]
    is_revisit = fields["WARC-Type"] == "revisit"
    payload = None if is_revisit else block.partition(_BLANK_LINE)[2]
    content, digest_field = (
        (block, "WARC-Block-Digest") if is_revisit else (payload, "WARC-Payload-Digest")
    )
    if _digest(content) != fields[digest_field]:
        raise ValueError(
            f"The record {fields['WARC-Record-ID']} doesn't match its {digest_field}."
        )
    return {
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["WARC-Refers-To-Page-ID"]) if is_revisit else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload,
    }


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_read = 0
        locations = zip(
            *[batch[name].to_pylist() for name in ("file", "offset", "length")]
        )
        for (uri, _), group in groupby(
            locations, lambda location: (location[0], location[1] // _READ_BYTES)
        ):
            spans = [(offset, offset + length) for _, offset, length in group]
            (filesystem, path), base_offset = resolve_filesystem(uri), spans[0][0]
            with filesystem.open_input_file(path) as file:
                data = file.read_at(spans[-1][1] - base_offset, base_offset)
            records = [
                parse_record(data[start - base_offset : stop - base_offset])
                for start, stop in spans
            ]
            columns = (
                batch.slice(rows_read, len(spans)).columns
                + pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA).columns
            )
            yield pa.record_batch(columns, batch.schema.names + _RECORD_SCHEMA.names)
            rows_read += len(spans)
