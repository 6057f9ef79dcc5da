"""Strict string parsers. Invalid input returns null instead of raising, regardless of ANSI mode.

Each parser validates the format before casting. Casts alone are too permissive, and a failing
`try_cast` throws and catches an exception internally, which costs far more than the validation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_INTEGER = r"[+-]?\d++"
_COUNT = rf" *+{_INTEGER}(?:\.\d*+)? *+"
_PLAIN_DECIMAL = r"\d++[.,]?\d*+"
_DECIMAL = (
    rf" *+(?:[+-]?(?:(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE]{_INTEGER})?|Infinity)|NaN) *+"
)
_STATION_NAME = r"ST_\d{1,18}"


def parse_time(text: Column) -> Column:
    """Parse either station format as TIMESTAMP_NTZ. Requires zero padding and a valid date."""
    return F.coalesce(parse_day_first_time(text), parse_iso_time(text))


def parse_day_first_time(text: Column) -> Column:
    """Parse the exact format dd/MM/yyyy HH:mm as TIMESTAMP_NTZ.

    This runs for nearly every row of every job, so it slices bytes instead of using a regex.
    Once the length and separators are validated, the cast accepts only digits in each field.
    """
    raw_bytes, dash = text.cast("binary"), F.lit(b"-")
    day = raw_bytes.substr(1, 2)
    month = raw_bytes.substr(4, 2)
    year = raw_bytes.substr(7, 4)
    is_valid_format = (F.octet_length(text) == 16) & (year != b"0000")
    for position, separator in ((3, b"/"), (6, b"/"), (11, b" "), (14, b":")):
        is_valid_format &= raw_bytes.substr(position, 1) == separator
    iso_bytes = F.concat(
        year, dash, month, dash, day, raw_bytes.substr(11, 6), F.lit(b":00")
    )
    return F.when(is_valid_format, iso_bytes.cast("string").try_cast("timestamp_ntz"))


def parse_iso_time(text: Column) -> Column:
    """Parse the exact format yyyy-MM-dd HH:mm:ss as TIMESTAMP_NTZ."""
    return F.when(_matches(text, _ISO_TIME), text.try_cast("timestamp_ntz"))


def parse_measure(text: Column) -> Column:
    """Parse a double with optional sign, decimal point or comma and exponent, or NaN/Infinity."""
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    # Fast path: nearly all values match the simple regex, which is twice as fast as the full one.
    return F.when(_matches(text, _PLAIN_DECIMAL) | _matches(text, _DECIMAL), number)


def parse_decimal(text: Column) -> Column:
    """Parse a double like `parse_measure`, but reject decimal commas."""
    return F.when(~text.contains(","), parse_measure(text))


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse an optionally signed integer as `sql_type`, returning null on overflow."""
    return F.when(_matches(text, _INTEGER), text.try_cast(sql_type))


def parse_count(text: Column) -> Column:
    """Parse a 32-bit count, allowing surrounding spaces and truncating at the decimal point."""
    return F.when(
        _matches(text, _COUNT), F.substring_index(text, ".", 1).try_cast("int")
    )


def station_number(name: Column) -> Column:
    """Extract the number from a station name such as ST_007. Other formats return null."""
    return F.when(
        _matches(name, _STATION_NAME), F.substring(name, 4, 18).try_cast("bigint")
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
