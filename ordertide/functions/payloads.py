"""Strict parsing of JSON payloads with Spark's built-in parser.

`from_json` stops at the end of the first value, so it accepts `{"a": 1} junk` and concatenated
messages. Each payload is therefore wrapped in an envelope that ends with a marker: the marker is
only parsed in the expected position if the text is exactly one JSON value.
"""

import re
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    concat,
    concat_ws,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    schema_of_variant,
    size,
    struct,
    substr,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType, VariantType

from ordertide.functions.numbers import parse_decimal
from ordertide.schemas import make_schema

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process so that a payload cannot spoof it.
_END_MARKER = uuid.uuid4().hex
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
# How Spark formats a fractional number, or one that overflows a double, when parsing it into a string field.
_REFORMATTED_NUMBER_PATTERN = r'(?m)^(?:-?\d++\.\d++(?:E-?\d++)?|"-?Infinity")$'
# A quote may also be a Unicode escape. Replace escaped backslashes first so they are not mistaken for the start of one.
_MARKER_REPLACEMENTS = ((r"\\", r"\u005c"), (r"\u0022", r"\""), ('"', '" '))


def decode_utf8(value: Column) -> Column:
    """Decode bytes to a string, or return null if they are not valid UTF-8."""
    text = value.cast("string")
    return when(is_valid_utf8(text), text)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type. Never null."""
    return _parse_single_value(text, StringType(), lambda _: lit(True)).isNotNull()


def parse_object(text: Column, schema: StructType, exact_text: bool = False) -> Column:
    """Parse the text into a struct with the given schema, or return null unless it is exactly one JSON object.

    A type mismatch in a numeric field nulls only that field. String fields hold other types as JSON
    text, and with `exact_text` they preserve number literals exactly as sent.
    """
    is_flat = lit(not any(isinstance(field.dataType, StructType) for field in schema))

    def validate_fields(fields: Column) -> Column:
        # Spark returns a null field for both an invalid string escape and a type mismatch, so the
        # few objects with a null field need a separate syntax check, as do nested objects.
        is_flat_and_complete = reduce(
            and_, (fields[name].isNotNull() for name in schema.names), is_flat
        )
        return when(
            is_flat_and_complete | is_json(text),
            _preserve_number_literals(fields, text, schema) if exact_text else fields,
        )

    return _parse_single_value(text, schema, validate_fields)


def string_field(text: Column, name: str) -> Column:
    """Return a top-level field of a JSON object if it is a JSON string, otherwise null."""

    def extract_string(fields: Column) -> Column:
        return when(
            schema_of_variant(fields[name]) == "STRING", fields[name].cast("string")
        )

    return _parse_single_value(
        text, make_schema(**{name: VariantType()}), extract_string
    )


def extract_strings_by_key(text: Column, key: str) -> Column:
    """Return the string values of `key` at any depth, in document order, or null if the text is not valid JSON."""
    quoted_values = regexp_extract_all(text, lit(_string_field_pattern(key)), 2)
    json_array = concat(lit("["), array_join(quoted_values, ","), lit("]"))
    return when(is_json(text), from_json(json_array, "array<string>"))


def nullify_strings_by_key(text: Column, key: str, positions: Column) -> Column:
    """Set the `extract_strings_by_key` matches at `positions` to null, leaving the rest of the JSON text unchanged."""
    pattern = lit(_string_field_pattern(key))

    def nullify_if_selected(segment: Column, position: Column) -> Column:
        nullified = regexp_replace(segment, pattern, "$1null")
        return when(array_contains(positions, position), nullified).otherwise(segment)

    segments = F.transform(regexp_extract_all(text, pattern, 0), nullify_if_selected)
    return concat(array_join(segments, ""), regexp_replace(text, pattern, ""))


def coerce_to_double(value: Column) -> Column:
    """Convert a variant holding a number or a quoted plain decimal to a double, otherwise return null."""
    variant_type = schema_of_variant(value)
    parsed_decimal = parse_decimal(value.cast("string"))
    return when(variant_type == "STRING", parsed_decimal).when(
        variant_type != "BOOLEAN", value.try_cast("double")
    )


def marked_fields(text: Column, names: tuple[str, ...]) -> Column:
    """Parse the named fields of a JSON object into a struct of marked values for `json_type` and `unmark`."""
    return marked_members(_mark_strings(text), names)


def marked_members(marked: Column, names: tuple[str, ...]) -> Column:
    """Like `marked_fields`, but for an already marked value. Returns null unless it is an object."""
    parsed = parse_object(
        marked, make_schema(**{f" {name}": StringType() for name in names})
    )
    return parsed.cast(make_schema(**dict.fromkeys(names, StringType())))


def marked_entries(text: Column) -> Column:
    """Return a JSON object's top-level (key, value) pairs, both marked. Duplicate keys keep their last value."""

    def deduplicate_entries(fields: Column) -> Column:
        keys = map_keys(fields)
        entries = map_entries(fields)
        key_count = size(keys)
        last_entries = F.filter(
            entries,
            lambda entry, index: array_position(reverse(keys), entry["key"])
            == key_count - index,
        )
        return when(size(array_distinct(keys)) == key_count, entries).otherwise(
            last_entries
        )

    return _parse_single_value(
        _mark_strings(text), MapType(StringType(), StringType()), deduplicate_entries
    )


def is_string(marked: Column) -> Column:
    """Return whether a marked value is a JSON string."""
    return marked.startswith(" ")


def is_number(marked: Column) -> Column:
    """Return whether a marked value is a JSON number. Only numbers start with a digit, minus or (on overflow) quote."""
    return F.ascii(marked).isin(*map(ord, '0123456789-"'))


def json_type(marked: Column) -> Column:
    """Return the JSON type of a marked value."""
    return (
        when(marked.isNull(), "null")
        .when(is_string(marked), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def unmark(marked: Column) -> Column:
    """Return the original text of a marked string, or null for other types."""
    return when(is_string(marked), replace(substr(marked, lit(2)), lit('" '), lit('"')))


def _preserve_number_literals(
    fields: Column, text: Column, schema: StructType
) -> Column:
    """Reparse the object with its numbers quoted in the rare case that Spark reformatted one in a string field."""
    string_schema = make_schema(
        **{
            field.name: StringType()
            for field in schema
            if isinstance(field.dataType, StringType)
        }
    )
    reparsed = from_json(
        regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'), string_schema
    )
    restored_fields = {name: fields[name] for name in schema.names}
    for name in string_schema.names:
        restored_fields[name] = when(
            fields[name].rlike(_REFORMATTED_NUMBER_PATTERN), reparsed[name]
        ).otherwise(fields[name])
    is_reformatted = concat_ws(
        "\n", *(fields[name] for name in string_schema.names)
    ).rlike(_REFORMATTED_NUMBER_PATTERN)
    return when(
        is_reformatted, struct(*restored_fields.values()).cast(schema)
    ).otherwise(fields)


def _string_field_pattern(key: str) -> str:
    """Build a regex for valid JSON that captures the text before the next string value of `key`, then that value."""
    key_pattern = (
        '"'
        + "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key)
        + r'"\s*+:\s*+(?=")'
    )
    return rf'\G((?:[^"]++|(?!{key_pattern}){_JSON_STRING_PATTERN})*+{key_pattern})({_JSON_STRING_PATTERN})'


def _mark_strings(text: Column) -> Column:
    """Insert a space after every quote so that "5" and 5 remain distinct when both are parsed as strings.

    Strings then start with a space, unlike any other JSON value, and the syntax is unaffected.
    Variants also preserve types, but reject the whole payload if a nested object has a duplicate key.
    """
    for old, new in _MARKER_REPLACEMENTS:
        text = replace(text, lit(old), lit(new))
    return text


def _parse_single_value(
    text: Column, data_type: DataType, transform: Callable[[Column], Column]
) -> Column:
    """Parse the text and apply `transform`, or return null unless the text is exactly one JSON value."""
    envelope = concat(lit('{"payload":'), text, lit(f',"{_END_MARKER}":null}}'))
    parsed = from_json(envelope, MapType(StringType(), data_type), _STANDARD_JSON)

    def unwrap_envelope(entries: Column) -> Column:
        is_single_value = (size(entries) == 2) & (
            get(map_keys(entries), 1) == _END_MARKER
        )
        return when(is_single_value, transform(get(map_values(entries), 0)))

    # Bind the result to a lambda argument so the text is parsed once, however often the callback references it.
    return get(F.transform(array(parsed), unwrap_envelope), 0)
