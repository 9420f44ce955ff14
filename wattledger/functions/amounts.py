"""Parse, validate and format invoice amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column
from wattledger.schemas import PUE_FIELDS

# Matches amounts with a dot as the thousands separator and a decimal comma, as in 1.250,00.
EUROPEAN_NOTATION = r"\d\.\d{3},\d{2}"

# Upper bound on the number of decimal places in the shortest representation of a double.
_MAX_DECIMALS = 340


def read_amount(text: ColumnOrName) -> Column:
    """Parse an amount such as '$1,250.00' or '1.250,00 €' as a double, or return null if parsing fails.

    All characters except digits, dots and minus signs are ignored, so outside European notation a comma is always
    treated as a thousands separator: '740,00' parses as 74000.
    """
    text = as_column(text)
    normalized = F.when(
        text.rlike(EUROPEAN_NOTATION), F.translate(text, ",.", ".")
    ).otherwise(text)
    return F.regexp_replace(normalized, r"[^0-9.\-]+", "").try_cast("double")


def is_finite(number: ColumnOrName) -> Column:
    """Return whether a number is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def null_if_implausible(number: ColumnOrName, field: str) -> Column:
    """Replace out-of-range values with null: negative, non-finite, or below 1 if ``field`` is a PUE field."""
    number = as_column(number)
    return F.when(
        (number >= (1 if field in PUE_FIELDS else 0)) & is_finite(number), number
    )


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a double as its shortest string without scientific notation, such as '1', '0.9' or '0.00002'."""
    text = as_column(number).cast("string")
    decimal_text = F.when(
        text.contains("E"), F.format_string(f"%.{_MAX_DECIMALS}f", number)
    ).otherwise(text)
    return F.rtrim(F.rtrim(decimal_text, F.lit("0")), F.lit("."))
