"""Pure-Python parsers for JSON, amounts and dates, and helpers for lists of rows."""

import calendar
import datetime
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

WHITESPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)
INVALID = object()
MONTHS = {
    name.lower()[:length]: number
    for number, name in enumerate(calendar.month_name)
    for length in (3, 9)
}
DATE_PART_PATTERNS = {
    "Y": "[0-9]{4}",
    "y": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "D": "[0-9]{1,2}",
    "N": "[A-Za-z]+",
}


def select_columns(row: dict, *columns: str, **aliases: str) -> dict:
    return {column: row[column] for column in columns} | {
        alias: row[column] for alias, column in aliases.items()
    }


def group_by(rows, *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def get_latest_row(rows, *order_by: str) -> dict | None:
    return max(rows, key=lambda row: [row[column] for column in order_by], default=None)


def sort_rows(rows, *order_by: str) -> list[dict]:
    return sorted(rows, key=lambda row: [row[column] for column in order_by])


def once(rows, id_column: str) -> list[dict]:
    return list({row[id_column]: row for row in rows}.values())


def exact(number: float) -> Decimal:
    return Decimal(repr(number))


def round_half_up(number: Decimal, scale: int = 2) -> float:
    return float(Decimal(number).quantize(Decimal(10) ** -scale, ROUND_HALF_UP))


def parse_strict_json(text: str | None):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def parse_json_object(text: str | None) -> dict | None:
    value = parse_strict_json(text)
    return value if type(value) is dict else None


def of_type(value, *types: type):
    return value if type(value) in types else None


def parse_json_number(value, quoted: bool = False) -> float | None:
    is_numeric_string = (
        quoted and type(value) is str and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    )
    return float(value) if is_numeric_string or type(value) in (int, float) else None


def trimmed(value) -> str | None:
    return None if value is None else str(value).strip(WHITESPACE) or None


def parse_formatted_number(text: str) -> float | None:
    decimal_sep = "," if re.search("[0-9][.][0-9]{3},[0-9]{2}", text) else "."
    normalized = "".join(
        "." if char == decimal_sep else char
        for char in text
        if char in f"0123456789-{decimal_sep}"
    )
    return (
        float(normalized)
        if re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", normalized)
        else None
    )


def null_if_implausible(field: str, number: float | None) -> float | None:
    return (
        number
        if number is not None and number >= (1 if "pue" in field else 0)
        else None
    )


def parse_date(text: str, *formats: str) -> datetime.date | None:
    for fmt in formats:
        patterns = [
            (
                f"(?P<{char}>{DATE_PART_PATTERNS[char]})"
                if char in DATE_PART_PATTERNS
                else re.escape(char)
            )
            for char in fmt
        ]
        if match := re.fullmatch(
            "".join(patterns).replace("\\ ", f"[{WHITESPACE}]+"), text
        ):
            parts = match.groupdict()
            year = (
                int(parts["Y"]) if "Y" in parts else 1969 + (int(parts["y"]) - 69) % 100
            )
            month = (
                int(parts["M"]) if "M" in parts else MONTHS.get(parts["N"].lower(), 0)
            )
            day = int(parts.get("D", 1))
            if (
                year
                and 1 <= month <= 12
                and 1 <= day <= calendar.monthrange(year, month)[1]
            ):
                return datetime.date(year, month, day)
    return None


def parse_iso_date(text: str | None) -> datetime.date | None:
    return parse_date(text, "Y-M-D") if text and len(text) == 10 else None


def date_text(text: str | None) -> tuple[str | None, bool]:
    """Return the date in ISO format (or the original text if unparseable) and whether parsing failed."""
    if text is None or re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return text, False
    parsed = parse_date(
        text,
        "Y-M-D",
        "D/M/Y",
        "M/D/Y",
        "D-M-Y",
        "D.M.Y",
        "N D, Y",
        "D N Y",
        "Y/M/D",
        "D/M/y",
        "M/D/y",
    )
    return (str(parsed), False) if parsed else (text, True)


def period_text(text: str | None) -> tuple[str | None, bool]:
    if text is None or re.fullmatch("[0-9]{4}(-[0-9]{2}){1,2}", text):
        return text and text[:7], False
    parsed = parse_date(text, "Y-M", "N Y", "M/Y", "M-Y")
    return (str(parsed)[:7], False) if parsed else (text, True)


def to_record_key(number: str) -> str:
    return number.translate(str.maketrans("/ ", "-_"))


def is_processable(object_key: str) -> bool:
    return object_key.startswith("raw/invoices/") and object_key.lower().endswith(
        (".pdf", ".png", ".jpg", ".jpeg")
    )
