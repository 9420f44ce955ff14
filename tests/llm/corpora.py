"""Small synthetic corpora for the tests."""

import random
import re
import zlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    " four words or so\n",
    "no\xa0break spaces 　 and\x85more \x1c \x00 controls",
    "ÄÖÜ İstanbul ΟΔΟΣ straße é ́x 日本語のテキスト 👩‍👩‍👧 🙂",
    "it's they'll  we've\n\n\n don't 'tis 12,345.67 <|endoftext|> <|startoftext|>x",
    "x" * 5000,
    "a " * 300,
]

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "ché", "grö")
_VOCABULARY = [
    first + second + third
    for third in ("", *_SYLLABLES)
    for second in _SYLLABLES
    for first in _SYLLABLES
]


def prose(seed: object, words: int) -> str:
    """Generate seeded random text, skewed toward words at the start of the vocabulary."""
    rng = random.Random(str(seed))
    return " ".join(
        _VOCABULARY[int(len(_VOCABULARY) * rng.random() ** 3)] for _ in range(words)
    )


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with out-of-vocabulary words."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return words_of((text or "").encode().lower().decode())


def get_fold(doc_id: int, n_folds: int) -> int:
    """Return a document's fold, based on the CRC32 of its ID."""
    return zlib.crc32(str(doc_id).encode()) % n_folds


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from (doc_id, text, lang, source) tuples. Trailing values may be omitted."""
    records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
    return create_df(spark, DOCUMENT_SCHEMA, records).repartition(partitions)


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, with the name as its value."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names])


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def compute_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (minimum ID in its connected component, node degree)."""
    neighbours = {node: set() for node in ids}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {
        node: (component_ids[node], len(adjacent))
        for node, adjacent in neighbours.items()
    }
