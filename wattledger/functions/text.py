"""Unicode-aware text cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName

UNKNOWN = "Unknown"

# Every character with the Unicode White_Space property, as a string and as a regular expression.
WHITESPACE_CHARS = "\t\n\x0b\x0c\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Java lookbehind uses whole code points only if the pattern contains one above U+FFFF, hence the extra letter.
NO_LETTER_BEFORE = "(?<![\\p{L}\U00010000])"
NO_LETTER_AFTER = r"(?!\p{L})"


def build_phrase_regex(*phrases: str) -> str:
    """Build a regex that matches any of the phrases with no adjacent letter, so 'paid' does not match in 'unpaid'."""
    first_chars = "".join(phrase[0] for phrase in phrases)
    return (
        f"(?=[{first_chars}]){NO_LETTER_BEFORE}(?:{'|'.join(phrases)}){NO_LETTER_AFTER}"
    )


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def clean(text: ColumnOrName) -> Column:
    """Strip the text, returning null if the result is empty."""
    return empty_to_null(strip(text))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " ")


def fill_unknown(text: ColumnOrName) -> Column:
    """Replace null or empty text with 'Unknown', for use as a grouping key."""
    return F.coalesce(empty_to_null(text), F.lit(UNKNOWN))


def reverse_order(text: ColumnOrName) -> Column:
    """Build a key that inverts the text's sort order, so that a single ``max`` can mix sort directions."""
    return F.concat(
        F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G")
    )
