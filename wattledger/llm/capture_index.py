"""Build a web archive's capture index, sorted by URL key and timestamp, by merging the sorted runs of its files."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import run_start_mask
from wattledger.operators.joins import lookup_join
from wattledger.operators.ordering import with_slice_ids, number_sliced_rows

CAPTURE_ORDER = ("url_key", "timestamp", "page_id")
CAPTURES_PER_TASK = 250_000

_URL_PATTERN = r"(?s)^https?://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(?::(?:80|443)\b|(:\d+))?([^?#]*)\??([^#]*)"


def url_key(url: Column | str) -> Column:
    """The key under which an address is filed, such as ``com,example)/a?x=1&y=2``, so that a site's pages lie together.

    Case, scheme, user, ``www``, default ports, closing slashes, the order of parameters and fragments don't matter.
    What is no web address is only lower-cased.
    """
    normalized_url = F.lower(F.trim(url))
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    authority = F.concat(
        F.array_join(F.reverse(F.array_remove(F.split(host, r"\."), "")), ","), port
    )
    key = F.concat_ws(
        "?",
        F.concat(authority, F.lit(")/"), F.btrim(path, F.lit("/"))),
        F.nullif(sorted_query, F.lit("")),
    )
    return F.when(normalized_url.rlike("^https?://"), key).otherwise(normalized_url)


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Perform a stable k-way merge of sorted runs, breaking ties by run order. Runs must not contain None.

    Each internal node of the tournament tree stores the run that lost there. After the winning item is emitted, the
    next item from its run replays only the leaf-to-root path, at one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    n_runs = len(runs)

    def precedes(run: int, other: int) -> bool:
        return heads[other] is None or (
            heads[run] is not None and (heads[run], run) < (heads[other], other)
        )

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )
    winner = winners[1] if n_runs else None
    while n_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), winner + n_runs
        while node := node // 2:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]


def merge_runs(
    runs: DataFrame, captures_per_task: int = CAPTURES_PER_TASK
) -> DataFrame:
    """Merge sorted runs (one per ``file``, ordered by ``run_place``) and assign each capture a 1-based ``position``.

    The runs are range-partitioned into about ``captures_per_task`` rows per partition, and each task merges its slices
    of all runs. Ties on key and timestamp are broken by ``page_id``, so even a heavily skewed URL is spread over many
    partitions. Runs from multiple crawls can be unioned beforehand.
    """
    n_partitions = max(
        runs.count() // captures_per_task + 1,
        runs.sparkSession.sparkContext.defaultParallelism,
    )
    merged = runs.repartitionByRange(n_partitions, *CAPTURE_ORDER).mapInArrow(
        _merge_range, runs.drop("run_place").schema
    )
    return number_sliced_rows(with_slice_ids(merged), "position")


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    captures = pa.Table.from_batches(input_batches)
    file_ids = captures["file"].combine_chunks().dictionary_encode().indices.to_numpy()
    run_order = np.lexsort((captures["run_place"].to_numpy(), file_ids))
    entries = list(
        zip(
            *[captures[key].take(run_order).to_pylist() for key in CAPTURE_ORDER],
            run_order.tolist(),
        )
    )
    offsets = [*np.flatnonzero(run_start_mask(file_ids[run_order])), len(entries)]
    merged = loser_tree_merge(
        [entries[start:stop] for start, stop in zip(offsets, offsets[1:])]
    )
    yield from captures.drop("run_place").take(
        [entry[-1] for entry in merged]
    ).to_batches()


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add a 1-based ``capture_number`` within each URL key, and the key's total ``captures``, to a merged index."""
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("capture_number"), F.count("*").alias("captures")
    )
    joined = lookup_join(index, url_stats, "url_key")
    return joined.withColumn(
        "capture_number", F.col("position") - F.col("capture_number") + 1
    )


def get_url_history(index: DataFrame, url: str) -> DataFrame:
    """Return the captures of a URL, oldest first. The index is sorted, so only the matching range is scanned."""
    return index.filter(F.col("url_key") == url_key(F.lit(url))).orderBy("position")
