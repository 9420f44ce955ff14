"""Text statistics and two baseline quality rules (length and repetition), using only built-in SQL functions."""

from pyspark.sql import DataFrame

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

_WHITESPACE_CHARS = r"\\x20\\x09-\\x0D"


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, evaluating it once even if a lambda reuses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


_WINDOW_HASHES_SQL = _let(
    "hashes",
    "transform(words, word -> xxhash64(word))",
    f"transform(sequence(1, size(hashes) - {WINDOW_WORDS - 1}), at -> xxhash64(slice(hashes, at, {WINDOW_WORDS})))",
)
# Sort the windows by hash so that duplicates are adjacent. Most texts have no duplicates and skip the sort.
_REPEAT_STARTS_SQL = _let(
    "sorted",
    "sort_array(transform(windows, (hash, at) -> named_struct('hash', hash, 'at', at)))",
    "sort_array(filter(sorted, (own, i) -> own.hash IN (get(sorted, i - 1).hash, get(sorted, i + 1).hash)).at)",
)
_COVERED_WORDS_SQL = _let(
    "starts",
    _REPEAT_STARTS_SQL,
    f"aggregate(transform(starts, (at, i) -> least(at - get(starts, i - 1), {WINDOW_WORDS})), 0, (a, b) -> a + b)",
)
_REPEAT_WORDS_SQL = _let(
    "windows",
    _WINDOW_HASHES_SQL,
    f"IF(size(array_distinct(windows)) = size(windows), 0, {_COVERED_WORDS_SQL})",
)

_COUNT_EXPRESSIONS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": f"IF(size(words) > {WINDOW_WORDS}, {_REPEAT_WORDS_SQL}, 0)",
    "n_lines": "size(lines)",
    "n_capitals": r"regexp_count(text, '\\p{Lu}')",
}


def text_statistics(docs: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each row's ``passthrough_columns`` and counts over its full ``text``. Null text is treated as empty.

    Words are runs of characters other than ASCII whitespace, and only lines containing a word are counted.
    ``n_dup_lines`` counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by an
    eight-word window that occurs more than once in the text. ``base_failed`` flags texts with fewer than 20 words or
    with more than 30% of their words in such windows.
    """
    tokenized = docs.selectExpr(
        f"struct({', '.join(passthrough_columns)}) AS kept",
        "coalesce(text, '') AS text",
    ).selectExpr(
        "*",
        f"array_remove(split(text, '[{_WHITESPACE_CHARS}]'), '') AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE '[^{_WHITESPACE_CHARS}]') AS lines",
    )
    counts = tokenized.selectExpr(
        "kept.*",
        *[
            f"CAST({expr} AS bigint) AS {name}"
            for name, expr in _COUNT_EXPRESSIONS.items()
        ],
    )
    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counts.selectExpr("*", f"{failure_condition} AS base_failed")
