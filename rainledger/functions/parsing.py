"""Parse source strings into typed values. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    trim,
    unix_millis,
    when,
)

from rainledger.functions.clock import HOUR_MS, MINUTE_MS

# yyyy[-MM[-dd[(T|space)HH:mm[:ss[.fraction]][Z|(+|-)HH[:]mm]]]]
_HOUR = "(?:[01][0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5][0-9]"
_TIME = rf"{_HOUR}:{_MINUTE_OR_SECOND}(?::{_MINUTE_OR_SECOND}(?:\.[0-9]+)?)?"
_ZONE = f"(?:Z|[+-]{_HOUR}:?{_MINUTE_OR_SECOND})"
_DATETIME = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]{_TIME}"
_LOCAL_DATETIME_PATTERN = rf"\A(?:{_DATETIME}|[0-9]{{4}}(?:-[0-9]{{2}}){{0,2}})\z"
_ZONED_DATETIME_PATTERN = rf"\A{_DATETIME}{_ZONE}\z"

# Default values for the components omitted from a partial date.
_YEAR_START = "0000-01-01T00:00:00"

_INTEGER_PATTERN = r"\A-?[0-9]+(?:\.0+)?\z"
_SCIENTIFIC_PATTERN = r"\A(-?)([0-9]++)\.?([0-9]*+)[eE]([+-]?[0-9]+)\z"
_MAX_LONG_DIGITS = 19


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expressions. It does
    not do so for the output of a generator, even one that yields a single row.
    """
    return explode(array(value))


def parse_epoch_ms(text: Column) -> Column:
    """Parse an ISO date string to epoch milliseconds, rounding down. The time zone defaults to UTC.

    Spark's cast is too lenient here (it trims, and accepts zone names and one-digit months),
    rejects a zone directly after the minutes, and defaults to the session time zone. So the format
    is validated first, and Spark parses only the local datetime, marked as UTC.
    """
    zone = regexp_extract(text, rf"({_ZONE})\z", 1)
    offset_hhmm = coalesce(replace(zone, lit(":")).try_cast("int"), lit(0))
    offset_ms = (offset_hhmm / 100).cast(
        "int"
    ) * HOUR_MS + offset_hhmm % 100 * MINUTE_MS
    zoned_ms = (
        _parse_local_datetime_ms(regexp_replace(text, rf"{_ZONE}\z", "")) - offset_ms
    )
    return when(
        text.rlike(_LOCAL_DATETIME_PATTERN), _parse_local_datetime_ms(text)
    ).when(text.rlike(_ZONED_DATETIME_PATTERN), zoned_ms)


def _parse_local_datetime_ms(text: Column) -> Column:
    default_suffix = substr(lit(_YEAR_START), octet_length(text) + 1)
    return unix_millis(concat(text, default_suffix, lit("Z")).try_cast("timestamp"))


def parse_long(text: Column) -> Column:
    """Parse a string such as ``12`` or ``-12.00`` as a 64-bit integer, or return null if invalid."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("long")
    )


def expand_scientific_notation(number: Column) -> Column:
    """Expand a JSON number string in scientific notation to plain digits if it could be a 64-bit integer.

    Digits are shifted as text, so nothing is rounded. Any other number is returned unchanged.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _SCIENTIFIC_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    trailing_zeros = (
        exponent.try_cast("int").cast("long") + length(integer_part) - length(digits)
    )
    return (
        when(exponent == "", number)
        .when(digits == "", "0")
        .when(
            trailing_zeros.between(0, _MAX_LONG_DIGITS),
            concat(sign, digits, repeat(lit("0"), trailing_zeros.cast("int"))),
        )
        .otherwise(number)
    )


def split_attributes(text: Column) -> Column:
    """Split a comma-separated string into an array. Empty items are kept because attributes are positional."""
    return split(text, ",")


def is_blank(text: Column) -> Column:
    """Return whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")
