"""Parse values from strings. Malformed input becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.columns import is_finite

# Missing-value markers written by spreadsheets and export tools. They are matched exactly, without trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts also accept inputs such as "12d", "Infinity" or "2024-1", so the format is validated before casting.
_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_TIMESTAMP = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})? *\z"
)
_ISO_LOCAL = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_MARKERS), text)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign, returning null if the value overflows data_type."""
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent, such as 12, +2.50, .5 or 1e3."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & is_finite(number), number)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, optionally followed by a space or T and a valid HH:mm:ss time."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_instant(text: Column) -> Column:
    """Parse a valid yyyy-MM-ddTHH:mm:ss with an optional Z or offset as timestamp_ltz, defaulting to UTC."""
    with_offset = F.when(text.rlike(rf"{_ISO_LOCAL}{_ISO_OFFSET}\z"), text)
    return with_offset.when(
        text.rlike(rf"{_ISO_LOCAL}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp_ltz")


def fold(text: Column | str) -> Column:
    """Lowercase the text and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def email_domain(email: Column | str) -> Column:
    """Return everything after the first @, or an empty string if there is none."""
    return F.regexp_extract(email, "(?s)@(.*)", 1)


def mask_digits(text: Column | str) -> Column:
    """Replace every digit with 9 so that values can be grouped by format."""
    return F.translate(text, "012345678", "999999999")
