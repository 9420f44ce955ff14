"""List and read individual files on executors using PyArrow file systems.

Spark's built-in file source skips empty files and names starting with a dot or an underscore, and detects new files by
name only. Uploads can have any name and can overwrite earlier ones.
"""

import errno
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRY_SCHEMA = (
    "object_key string, is_folder boolean, modified_at timestamp_ntz, size_bytes bigint"
)

_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
)
_MAX_ENTRIES_PER_BATCH = 10_000
_MAX_BYTES_PER_BATCH = 32 * 2**20
_MAX_CONCURRENT_REQUESTS = 16


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


class Bucket:
    """Accesses files under a root URI by key. Methods are ``mapInArrow`` functions over an ``object_key`` column."""

    def __init__(self, uri: str):
        self._address = uri

    def list_folders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """List the entries of each folder, non-recursively."""
        filesystem, root = self._open()
        for batch in batches:
            for key in batch["object_key"].to_pylist():
                yield from _iter_entry_batches(
                    filesystem.get_file_info(
                        fs.FileSelector(root + key, allow_not_found=True)
                    ),
                    root,
                )

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch metadata for each key, skipping keys that don't exist."""
        filesystem, root = self._open()

        def get_file_info(key: str) -> fs.FileInfo:
            try:
                return filesystem.get_file_info(root + key)
            except OSError as exc:
                if exc.errno != errno.ENAMETOOLONG:
                    raise
                return fs.FileInfo(root + key, fs.FileType.NotFound)

        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for batch in batches:
                yield from _iter_entry_batches(
                    list(pool.map(get_file_info, batch["object_key"].to_pylist())), root
                )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add each file's bytes as ``content``, or null if it is missing. Also requires a ``size_bytes`` column."""
        filesystem, root = self._open()

        def read_content(key: str) -> bytes | None:
            try:
                with filesystem.open_input_stream(root + key, compression=None) as file:
                    return file.readall()
            except FileNotFoundError:
                return None

        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            for chunk in (
                chunk for batch in batches for chunk in _split_batch_by_size(batch)
            ):
                contents = pool.map(read_content, chunk["object_key"].to_pylist())
                yield chunk.append_column(
                    "content", pa.array(list(contents), pa.binary())
                )

    def _open(self) -> tuple[fs.FileSystem, str]:
        filesystem, path = resolve_filesystem(self._address)
        return filesystem, path.rstrip("/") + "/"


def _iter_entry_batches(
    entries: list[fs.FileInfo], root: str
) -> Iterator[pa.RecordBatch]:
    entries = [
        entry
        for entry in entries
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    ]
    for start in range(0, len(entries), _MAX_ENTRIES_PER_BATCH):
        rows = [
            (
                entry.path.removeprefix(root),
                not entry.is_file,
                (entry.mtime_ns or 0) // 1000,
                entry.size,
            )
            for entry in entries[start : start + _MAX_ENTRIES_PER_BATCH]
        ]
        yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_ARROW_SCHEMA)


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch by cumulative file size so each chunk's contents fit in memory."""
    start = chunk_bytes = 0
    for stop, size in enumerate(batch["size_bytes"].to_pylist(), start=1):
        if (chunk_bytes := chunk_bytes + size) >= _MAX_BYTES_PER_BATCH or stop == len(
            batch
        ):
            yield batch[start:stop]
            start, chunk_bytes = stop, 0
