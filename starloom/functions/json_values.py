"""Parse JSON with Spark's VARIANT type, so that a type mismatch in one field only affects that column."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from starloom.functions.columns import first_match, is_finite
from starloom.functions.dates import instant_as_utc
from starloom.functions.text import parse_instant, parse_integer, parse_number

_END_MARK = "end of document"
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}
# A VARIANT is limited to 128 MiB and is at most four times the size of its source JSON.
_SURELY_FITTING_BYTES = 32 << 20


def parse_with_sentinel(body: Column) -> Column:
    """Parse a body as the first element of a JSON array that ends in a sentinel. Unwrap it with extract_document.

    Spark stops after the first value and ignores trailing content. Inside an array, trailing content either causes
    a syntax error or displaces the sentinel.
    """
    return F.from_json(
        F.concat(F.lit("["), body, F.lit(f',"{_END_MARK}"]')),
        "array<variant>",
        _STRICT_JSON,
    )


def extract_document(wrapped: Column, body: Column) -> Column:
    """Extract the JSON value from parse_with_sentinel's output, or return null if the body wasn't exactly one value.

    Raise an error if parsing may have failed only because of the size limit, rather than treat the body as malformed.
    """
    size_bytes = F.octet_length(body)
    error_message = F.format_string(
        "a JSON body of %d bytes is either broken or too large to parse", size_bytes
    )
    is_single_value = (F.array_size(wrapped) == 2) & (
        as_text(F.get(wrapped, 1)) == _END_MARK
    )
    return F.when(is_single_value, F.get(wrapped, 0)).when(
        size_bytes > _SURELY_FITTING_BYTES, F.raise_error(error_message)
    )


def get_field(value: Column, *names: str) -> Column:
    """Extract a nested field. A missing field returns SQL null, which is distinct from a JSON null."""
    if all(re.fullmatch(r"\w+", name) for name in names):
        return F.try_variant_get(value, ".".join(["$", *names]), "variant")
    # A JSON path is faster, but can't express every field name, so fall back to map lookups.
    for name in names:
        value = F.try_element_at(value.try_cast("map<string,variant>"), F.lit(name))
    return value


def as_text(value: Column) -> Column:
    """Return strings unchanged and serialize other values as JSON."""
    return F.try_variant_get(value, "$", "string")


def unwrap_envelope(value: Column, envelope_key: str) -> Column:
    """Return the object's envelope field if present, otherwise the value itself."""
    return F.coalesce(get_field(value, envelope_key), value)


def is_object(value: Column) -> Column:
    return value.try_cast("map<string,variant>").isNotNull()


def as_records(payload: Column) -> Column:
    """Return an array of objects unchanged, wrap a single object in an array, and return null for anything else."""
    elements = F.coalesce(payload.try_cast("array<variant>"), F.array(payload))
    return F.when(F.forall(elements, is_object), elements)


def json_type(shape: Column) -> Column:
    """Map a schema_of_variant result to its JSON type name."""
    return first_match(
        {
            "object": shape.startswith("OBJECT"),
            "array": shape.startswith("ARRAY"),
            "string": shape == "STRING",
            "boolean": shape == "BOOLEAN",
            "null": shape == "VOID",
        },
        otherwise="number",
    )


def _is_container(value: Column) -> Column:
    starts_with_bracket = F.substring(as_text(value), 1, 1).isin("{", "[")
    return F.coalesce(starts_with_bracket, F.lit(False)) & (
        F.schema_of_variant(value) != "STRING"
    )


def strict_cast(
    value: Column, data_type: DataType, quoted_numbers: bool = False
) -> Column:
    """Convert a JSON value to a Spark type, returning null if it is incompatible.

    Unlike a regular cast, this never truncates 12.5 to an integer, coerces true to 1 or stringifies an object.
    An array is converted only if all its non-null elements can be. Numeric strings are accepted only if
    quoted_numbers is set. Timestamps are parsed from ISO strings and returned in UTC.
    """
    if isinstance(data_type, TimestampNTZType):
        return instant_as_utc(parse_instant(as_text(value)))
    if isinstance(data_type, StringType):
        return F.when(~_is_container(value), as_text(value))
    if isinstance(data_type, ArrayType):
        return _strict_cast_array(
            value.try_cast("array<variant>"), data_type.elementType, quoted_numbers
        )
    if not isinstance(data_type, NumericType):
        return value.try_cast(data_type)

    variant_schema = F.schema_of_variant(value)
    number = value.try_cast("double")
    if isinstance(data_type, IntegralType):
        is_valid = number % 1 == 0
        from_text = parse_integer(as_text(value), data_type.simpleString())
    else:
        is_valid = is_finite(number)
        from_text = parse_number(as_text(value)).try_cast(data_type)
    from_number = F.when(
        variant_schema.rlike("^(?:BIGINT|DECIMAL|DOUBLE)") & is_valid,
        value.try_cast(data_type),
    )
    return (
        from_number.when(variant_schema == "STRING", from_text)
        if quoted_numbers
        else from_number
    )


def _strict_cast_array(
    elements: Column, element_type: DataType, quoted_numbers: bool
) -> Column:
    def cast_element(element: Column) -> Column:
        return strict_cast(element, element_type, quoted_numbers)

    all_valid = F.forall(
        elements,
        lambda element: F.is_variant_null(element) | cast_element(element).isNotNull(),
    )
    return F.when(all_valid, F.transform(elements, cast_element))
