"""Object key helpers for landing paths, supported file types and stored record keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, as_column, map_lookup
from wattledger.functions.dates import compact_time
from wattledger.functions.text import empty_to_null

LANDING_PREFIX = "raw/invoices/"
STORE_PREFIX = "processed/invoices/"
RECORD_SUFFIX = ".json"

# Maps each supported file extension to the content block type and media subtype used in model requests.
MEDIA_TYPES = {
    "pdf": ("document", "pdf"),
    "jpg": ("image", "jpeg"),
    "jpeg": ("image", "jpeg"),
    "png": ("image", "png"),
}


def record_key(invoice_number: ColumnOrName) -> Column:
    """Build a record key from an invoice number by replacing '/' with '-' and spaces with '_'."""
    return F.translate(invoice_number, "/ ", "-_")


def record_key_or_fallback(
    invoice_number: ColumnOrName, timestamp: ColumnOrName
) -> Column:
    """Return the :func:`record_key`, or 'unknown_<timestamp>' if the invoice number is null or empty."""
    return F.coalesce(
        record_key(empty_to_null(invoice_number)),
        F.concat(F.lit("unknown_"), compact_time(timestamp)),
    )


def output_key(key: ColumnOrName) -> Column:
    """Build the object key of a stored record."""
    return F.concat(F.lit(STORE_PREFIX), key, F.lit(RECORD_SUFFIX))


def source_file(bucket_name: ColumnOrName, object_key: ColumnOrName) -> Column:
    """Build the S3 URI of a source file."""
    return F.concat(F.lit("s3://"), bucket_name, F.lit("/"), object_key)


def landing_key(filename: ColumnOrName) -> Column:
    """Build an upload's landing key, keeping only letters, numbers, dots, underscores and hyphens in the filename."""
    return F.concat(
        F.lit(LANDING_PREFIX), F.regexp_replace(filename, r"[^\p{L}\p{N}._\-]+", "")
    )


def is_in_landing_zone(object_key: ColumnOrName) -> Column:
    """Return whether the key starts with the landing prefix."""
    return as_column(object_key).startswith(LANDING_PREFIX)


def extension(object_key: ColumnOrName) -> Column:
    """Return the lowercased text after the key's last dot, or null if there is no dot."""
    return F.when(
        as_column(object_key).contains("."),
        F.lower(F.substring_index(object_key, ".", -1)),
    )


def file_error(object_key: ColumnOrName) -> Column:
    """Return the error code 'no_extension' or 'unsupported_type', or null if the file type is supported."""
    ext = extension(object_key)
    return F.when(F.isnull(ext), "no_extension").when(
        ~ext.isin(*MEDIA_TYPES), "unsupported_type"
    )


def is_supported(object_key: ColumnOrName) -> Column:
    """Return whether the key ends in a supported extension (case-insensitive)."""
    return as_column(object_key).rlike(rf"(?i)\.(?:{'|'.join(MEDIA_TYPES)})\z")


def is_processable(object_key: ColumnOrName) -> Column:
    """Return whether the file is in the landing zone and has a supported extension."""
    return is_in_landing_zone(object_key) & is_supported(object_key)


def media_type(object_key: ColumnOrName) -> Column:
    """Return a struct of ``block_type`` and ``media_subtype``, or null if the file type is unsupported."""
    media_structs = [
        F.struct(
            F.lit(block_type).alias("block_type"), F.lit(subtype).alias("media_subtype")
        )
        for block_type, subtype in MEDIA_TYPES.values()
    ]
    return map_lookup(extension(object_key), dict(zip(MEDIA_TYPES, media_structs)))


def decode_key(encoded: ColumnOrName) -> Column:
    """URL-decode a key once, preserving any '%' that starts no escape and replacing each invalid byte with U+FFFD."""
    escaped = F.regexp_replace(encoded, r"%(?!\p{XDigit}{2})", "%25")
    # Java would otherwise decode the three bytes of an encoded surrogate as a single replacement character.
    return F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))
