"""Parse JSON strictly and extract typed values from variants.

Variants are limited to 128 MB, so a payload's entries are converted individually, never as a whole.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.parsing import let, parse_number

_UNLIMITED = str(2**31 - 1)
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}
# Building a value uses stack space per nesting level, so only validation, which builds no values,
# may exceed the default depth limit of 1,000.
_VALIDATION_OPTIONS = {**_STRICT_OPTIONS, "maxNestingDepth": _UNLIMITED}


def is_json(payload: Column) -> Column:
    """Check whether the payload is exactly one JSON value, without deserializing it.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped so that the parser must skip over it to reach a random sentinel key that the payload
    cannot forge. Trailing content that is valid inside an object is invalid inside an array, so
    the payload is checked in both.
    """
    sentinel = f"end_{uuid.uuid4().hex}"

    def reaches_sentinel(prefix: str, suffix: str) -> Column:
        wrapped = F.concat(
            F.lit(f'{{"body":{prefix}'), payload, F.lit(f'{suffix},"{sentinel}":true}}')
        )
        return F.from_json(wrapped, f"{sentinel} boolean", _VALIDATION_OPTIONS)[
            sentinel
        ].isNotNull()

    return reaches_sentinel("", "") & reaches_sentinel("[", "]")


def parse_strict_array(payload: Column) -> Column:
    """Parse a payload as exactly one JSON array, returning null unless every element parses."""
    sentinel = f"end_{uuid.uuid4().hex}"

    def is_sentinel(element: Column) -> Column:
        return F.get(element, 0).try_cast("string") == sentinel

    return _parse_strict_value(
        payload, "array<variant>", f'["{sentinel}"]', is_sentinel
    )


def parse_strict_array_fields(payload: Column, keys: Sequence[str]) -> Column:
    """Parse a payload as exactly one JSON object and return the arrays under ``keys`` as a struct.

    The result is null unless each key is missing, null, or an array that parses completely.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    fields = ", ".join(
        [*(f"{key}: array<variant>" for key in keys), f"{sentinel}: boolean"]
    )
    return _parse_strict_value(
        payload, f"struct<{fields}>", f'{{"{sentinel}":true}}', lambda x: x[sentinel]
    )


def _parse_strict_value(
    payload: Column,
    schema: str,
    sentinel_json: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Validate and parse a payload in one pass by wrapping it as the first of two array elements.

    The second element is a sentinel that the payload cannot forge. It is parsed in that position
    only if the payload's brackets and quotes are balanced.
    """
    values_key, corrupt_key = (
        f"{name}_{uuid.uuid4().hex}" for name in ("values", "fault")
    )
    wrapped = F.concat(
        F.lit(f'{{"{values_key}":['), payload, F.lit(f",{sentinel_json}]}}")
    )
    options = {**_STRICT_OPTIONS, "columnNameOfCorruptRecord": corrupt_key}
    parsed = F.from_json(
        wrapped, f"{values_key} array<{schema}>, {corrupt_key} string", options
    )

    def extract_if_valid(result: Column) -> Column:
        has_sentinel = (F.array_size(result[values_key]) == 2) & is_sentinel(
            F.get(result[values_key], 1)
        )
        return F.when(
            result[corrupt_key].isNull() & has_sentinel, F.get(result[values_key], 0)
        )

    return let(parsed, extract_if_valid)


def read_json(payload: Column, schema: str) -> Column:
    """Parse the fields in ``schema`` from valid JSON. Fields with mismatched types become null."""
    return F.from_json(payload, schema, _STRICT_OPTIONS)


def json_string(value: Column) -> Column:
    """Extract a string from a variant, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_boolean(value: Column) -> Column:
    """Extract a boolean from a variant, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_number(value: Column) -> Column:
    """Convert a JSON number or numeric string to a double, or null for anything else."""
    return parse_number(value.try_cast("string"))


def split_by_json_type(value: Column) -> list[Column]:
    """Split a variant into ``text_value``, ``number_value``, ``flag_value`` and ``json_value``.

    Only the column matching the variant's type is populated.
    """
    value_type = F.schema_of_variant(value)
    is_nested = value_type.startswith("OBJECT") | value_type.startswith("ARRAY")
    is_number = ~is_nested & ~value_type.isin("STRING", "BOOLEAN")
    return [
        json_string(value).alias("text_value"),
        F.when(is_number, value.try_cast("double")).alias("number_value"),
        json_boolean(value).alias("flag_value"),
        F.when(is_nested, F.to_json(value)).alias("json_value"),
    ]
