"""Append-only output folders with versioned commits.

Every write goes to a new numbered sub-folder and is committed once it has a ``_SUCCESS`` marker. Readers therefore
never see a partial write, a failed job can safely be rerun, and nothing is overwritten or deleted.

Concurrent writers use optimistic concurrency control. Each publishes its own step before checking for conflicts, so at
least one of two overlapping writers detects the other. This requires consistent listings, but no lock or atomic rename.
"""

import logging
import random
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.functions.arithmetic import sum_or_zero
from wattledger.operators.ordering import latest_per_key
from wattledger.sources.filesystem import Location

log = logging.getLogger(__name__)

FULL, ADDED = "full", "added"

# Compaction runs periodically, starting at the oldest commit whose successors together exceed this fraction of its
# size. This keeps live commits few, and a large commit is rewritten only once a comparable amount has been appended.
COMPACTION_INTERVAL = 16
COMPACTION_SHARE = 0.25

# An uncommitted write younger than this is assumed to be in progress; automatic compaction only covers later commits.
MAX_WRITE_SECONDS = 6 * 3600

_COMMIT_KIND_PATTERN = rf"{FULL}|{ADDED}|from(?P<first>\d+)(?:to(?P<last>\d+))?"
_COMMIT_NAME_PATTERN = re.compile(
    rf"(?P<number>\d{{9}})-(?P<kind>{_COMMIT_KIND_PATTERN})-?(?P<label>.*)"
)


class ConcurrentWriteError(RuntimeError):
    """Raised when a write conflicts with a rewrite of the same table. Rerun the job or stream."""


class Commit(NamedTuple):
    """A single write covering commit numbers ``first`` to ``last``.

    An ``added`` commit covers only itself, ``full`` covers all commits up to itself, and ``from3to7`` covers 3 to 7.
    """

    path: str
    number: int
    kind: str
    label: str
    first: int
    last: int

    def overlaps(self, other: "Commit") -> bool:
        """Return whether the two commits cover overlapping ranges."""
        return self.first <= other.last and other.first <= self.last


class CommitFolder:
    """Manages the numbered commits in an output folder, in any file format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def commit(
        self,
        writer: DataFrameWriter,
        kind: str = FULL,
        label: str = "",
        replaces: Sequence[Commit] = (),
    ) -> str:
        """Save ``writer`` as the next commit and return its path. With ``replaces``, supersede only those commits."""
        new_commit = self._claim(
            f"from{replaces[0].first}to{replaces[-1].last}" if replaces else kind, label
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").mode(
            "append"
        ).save(new_commit.path)
        if replaces and list(replaces) != [
            commit for commit in self.live() if commit.overlaps(new_commit)
        ]:
            raise ConcurrentWriteError(
                f"{self.path} changed while {new_commit.path} was written, which is therefore not used."
            )
        Location(self.spark, f"{new_commit.path}/_SUCCESS").touch()
        for attempt in self._attempts_after(new_commit.number):
            if attempt.kind != FULL and attempt.overlaps(new_commit):
                raise ConcurrentWriteError(
                    f"{attempt.path} may have been planned without {new_commit.path}."
                )
        log.info("Wrote %s", new_commit.path)
        return new_commit.path

    def live(self) -> list[Commit]:
        """Return the completed commits that have not been superseded, oldest first."""
        commits = []
        for attempt in self._attempts():
            if any(
                commit.first == 1 and attempt.number <= commit.last
                for commit in commits
            ):
                break
            if not any(map(attempt.overlaps, commits)) and self._is_finished(attempt):
                commits.append(attempt)
        return sorted(commits, key=lambda commit: commit.last)

    def superseded(self) -> list[str]:
        """Return the sub-folders that new readers no longer need, for a retention job or lifecycle rule to expire."""
        live_commits = self.live()
        candidates = (
            attempt for attempt in self._attempts() if attempt not in live_commits
        )
        return sorted(
            attempt.path
            for attempt in candidates
            if any(
                commit.first <= attempt.last <= commit.last
                and attempt.number < commit.number
                for commit in live_commits
            )
        )

    def _claim(self, kind: str, label: str) -> Commit:
        """Reserve a sub-folder with a unique commit number, retrying on collision."""
        while True:
            number = f"{self._last_number() + 1:09d}"
            attempt = self._named(
                _COMMIT_NAME_PATTERN.fullmatch(
                    f"{number}-{kind}" + (f"-{label}" if label else "")
                )
            )
            Location(self.spark, f"{attempt.path}/_writer-{uuid.uuid4().hex}").touch()
            if (
                len(
                    list(
                        Location(self.spark, self.path).names_descending(
                            f"{number}-*/_writer-*"
                        )
                    )
                )
                <= 1
            ):
                return attempt
            time.sleep(random.random() / 10)

    def _named(self, match: re.Match) -> Commit:
        number = int(match["number"])
        first = 1 if match["kind"] == FULL else int(match["first"] or number)
        return Commit(
            f"{self.path}/{match[0]}",
            number,
            match["kind"],
            match["label"],
            first,
            int(match["last"] or number),
        )

    def _attempts(self, pattern: str = "*") -> Iterator[Commit]:
        """Iterate over write attempts, committed or not, newest first."""
        names = Location(self.spark, self.path).names_descending(f"[0-9]*-{pattern}")
        return map(
            self._named, filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, names))
        )

    def _attempts_after(self, number: int) -> Iterator[Commit]:
        return takewhile(lambda attempt: attempt.number > number, self._attempts())

    def _last_number(self) -> int:
        return next((attempt.number for attempt in self._attempts()), 0)

    def _is_finished(self, attempt: Commit) -> bool:
        return Location(self.spark, f"{attempt.path}/_SUCCESS").exists()


def _last_label(commits: Sequence[Commit]) -> str:
    return next((commit.label for commit in reversed(commits) if commit.label), "")


class Table(CommitFolder):
    """A Parquet table with a declared schema, made up of the rows in its live commits."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._content(self.live())

    def read_added(self, label_pattern: str) -> DataFrame:
        """Read the rows appended under labels matching ``label_pattern``, an exact label or a glob."""
        return self._scan(
            list(filter(self._is_finished, self._attempts(f"{ADDED}-{label_pattern}")))
        )

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents with ``df``. A write that repeats the last ``label`` is skipped as a replay."""
        self._write(df, FULL, label)

    def restate(self, commits: Sequence[Commit], df: DataFrame) -> None:
        """Replace ``commits``, as returned by :meth:`live`, with ``df``. Rows appended since then are preserved."""
        self.commit(
            self._conformed(df).write.format("parquet"),
            ADDED,
            _last_label(commits),
            commits,
        )

    def add(self, df: DataFrame, label: str = "") -> None:
        """Append ``df`` without modifying existing rows. A write that repeats the last ``label`` is skipped."""
        self._write(df, ADDED, label)
        try:
            self._merge(self._due(self._after_running_writes(self.live())))
        except ConcurrentWriteError as exc:
            log.info("Merging is left to a later write: %s", exc)

    def compact(self) -> None:
        """Compact the table into a single commit to avoid merging on read."""
        self._merge(self.live())

    def _after_running_writes(self, commits: list[Commit]) -> list[Commit]:
        for attempt in self._attempts_after(commits[0].last):
            is_pending = (
                attempt.kind == ADDED
                and attempt.number < commits[-1].last
                and not any(map(attempt.overlaps, commits))
            )
            if (
                is_pending
                and Location(self.spark, attempt.path).age_seconds() < MAX_WRITE_SECONDS
            ):
                return [commit for commit in commits if commit.first > attempt.number]
        return commits

    def _due(self, commits: list[Commit]) -> list[Commit]:
        return (
            self._outgrown(commits)
            if self._last_number() % COMPACTION_INTERVAL == 0
            else []
        )

    def _outgrown(self, commits: list[Commit]) -> list[Commit]:
        sizes = [Location(self.spark, commit.path).size_bytes() for commit in commits]
        return next(
            (
                commits[i:]
                for i, size in enumerate(sizes)
                if sum(sizes[i + 1 :]) > COMPACTION_SHARE * size
            ),
            [],
        )

    def _merge(self, commits: Sequence[Commit]) -> None:
        if len(commits) > 1:
            self.restate(commits, self._arranged(self._content(commits)))

    def _content(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(commits)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance")

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        if label and label == _last_label(self.live()):
            log.info("%s already holds %s", self.path, label)
        else:
            self.commit(self._conformed(df).write.format("parquet"), kind, label)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the declared schema, filling missing columns with nulls."""
        source_exprs = dict.fromkeys(self.schema.names, "NULL") | {
            name: name for name in df.columns
        }
        dtypes = {field.name: field.dataType.simpleString() for field in self.schema}
        return df.selectExpr(
            *[
                f"CAST({source_exprs[name]} AS {dtype}) AS {name}"
                for name, dtype in dtypes.items()
            ]
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            return self._conformed(self.spark.range(0).limit(0))
        return self.spark.read.schema(self.schema).parquet(
            *[commit.path for commit in commits]
        )


class SummedTable(Table):
    """A table of totals per key, where :meth:`add` appends deltas without reading the current totals."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def _content(self, commits: Sequence[Commit]) -> DataFrame:
        sum_exprs = [
            sum_or_zero(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return self._conformed(self._scan(commits).groupBy(*self.keys).agg(*sum_exprs))


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where :meth:`add` is an upsert.

    Keys must be unique within each write. Across writes, the row with the greatest values of the SQL expressions in
    ``order`` is kept, with ties going to the latest write. Rows are deduplicated on read, in one pass over the files,
    so the cost of an upsert depends only on the incoming rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.order = list(order)

    def _due(self, commits: list[Commit]) -> list[Commit]:
        # With ``order`` set, every read shuffles the table until it is compacted, so compact large changes immediately.
        return (
            commits
            if self.order and self._outgrown(commits) == commits
            else super()._due(commits)
        )

    def _content(self, commits: Sequence[Commit]) -> DataFrame:
        if self.order or len(commits) < 2:
            return self._winners(commits)
        # With last-write-wins, the oldest commit only needs an anti join on the changed keys, which are often few.
        unchanged_df = self._scan(commits[:1]).join(
            self._scan(commits[1:]), self.keys, "left_anti"
        )
        return self._winners(commits[1:]).unionByName(unchanged_df)

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Sorting gives each file its own key range, so Parquet statistics can prune a key lookup to one row group.
        return df.orderBy(*self.keys)

    def _winners(self, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) < 2:
            return self._scan(commits)
        commit_number = F.substring(
            F.substring_index("_metadata.file_path", "/", -2), 1, 9
        ).cast("int")
        commit_position = F.array_position(
            F.lit([commit.number for commit in commits]), commit_number
        )
        df = self._scan(commits).withColumn("_turn", commit_position)
        return latest_per_key(df, self.keys, [*map(F.expr, self.order), "_turn"]).drop(
            "_turn"
        )
