"""Strict JSON parsing into VARIANT values, with type-aware accessors.

A typed ``from_json`` cannot distinguish the number ``1e4`` from the string ``"1e4"``; a VARIANT can.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, evaluate_once
from wattledger.session import configure

PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")


def with_parsed_json(df: DataFrame, output_col: str, text: ColumnOrName) -> DataFrame:
    """Add the VARIANT column ``output_col``, which is null unless ``text`` is exactly one strict JSON value.

    Spark's parser ignores everything after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash as a sentinel second element: any trailing content makes the sentinel check fail.
    """
    configure(df.sparkSession)
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    value = F.when(
        F.try_variant_get(output_col, "$[1]", "bigint") == sentinel,
        F.variant_get(output_col, "$[0]", "variant"),
    )
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, evaluate_once(value)
    )


def quote_long_integers(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Quote integers of more than 38 digits under ``keys`` in JSON text, since a VARIANT would round them."""
    return F.regexp_replace(
        text,
        rf'("(?:{"|".join(keys)})"\s*+:\s*+)(-?[1-9]\d{{38,}}+)(?![.eE])',
        '$1"$2"',
    )


def get_field(document: ColumnOrName, path: str) -> Column:
    """Return the VARIANT at a key or dotted path, or null if it is missing."""
    return F.variant_get(document, f"$.{path}", "variant")


def as_map(document: ColumnOrName) -> Column:
    """Convert a JSON object to a map from key to VARIANT; return null for any other value."""
    return F.try_variant_get(document, "$", "map<string, variant>")


def json_type(value: ColumnOrName) -> Column:
    """Return the value's SQL type without precision, such as STRING, BOOLEAN or DECIMAL, or VOID for JSON null."""
    return F.substring_index(F.schema_of_variant(value), "(", 1)


def is_object(value: ColumnOrName) -> Column:
    """Check whether the value is a JSON object; only objects can be cast to a struct."""
    return F.isnotnull(F.try_variant_get(value, "$", "struct<any: variant>"))


def has_value(value: ColumnOrName) -> Column:
    """Check that the value is neither missing nor JSON null."""
    return F.isnotnull(value) & ~F.is_variant_null(value)


def as_string(value: ColumnOrName) -> Column:
    """Extract a JSON string; return null for any other value."""
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_text(value: ColumnOrName) -> Column:
    """Convert any non-null value to text: strings unescaped, booleans as 'True' or 'False', other types as JSON."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(json_type(value) == "BOOLEAN", F.initcap(text)).otherwise(text)


def as_number(value: ColumnOrName) -> Column:
    """Convert a JSON number to a double; return null for any other value."""
    return F.when(
        json_type(value).isin(*NUMBER_TYPES), F.try_variant_get(value, "$", "double")
    )


def as_quoted_number(value: ColumnOrName) -> Column:
    """Convert a JSON number, or a plain decimal string such as "-12.50", to a double."""
    quoted = F.when(
        as_string(value).rlike(PLAIN_DECIMAL_PATTERN),
        F.try_variant_get(value, "$", "double"),
    )
    return F.coalesce(as_number(value), quoted)


def as_int(value: ColumnOrName) -> Column:
    """Extract a JSON integer that fits in 32 bits; return null for any other value, including ``1.0``."""
    return F.when(json_type(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def as_strings(value: ColumnOrName) -> Column:
    """Extract a JSON array that contains only strings; return null for any other value."""
    strings = F.try_variant_get(value, "$", "array<string>")
    return F.when(
        json_type(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
        & ~F.exists(strings, F.isnull),
        strings,
    )
