"""Strict JSON parsing and typed field access, built on Spark's VARIANT type.

`from_json` coerces the number 5 to the string "5" and cannot distinguish a missing key from a
null value. Message validation depends on both distinctions, so jobs use these helpers instead.
A *document* is a JSON object parsed as a map of keys to variants, or null for any other input.
Paths are dot-separated keys relative to the document root.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_TYPE = "map<string, variant>"
UTC_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps non-numeric variant types to JSON type names.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def _wrap_with_sentinel(text: Column | str) -> Column:
    """Wrap `text` as `[text, {"seal": hash}]` so that trailing content can be detected.

    Spark's parsers stop after the first value and would accept `{"a": 1} junk`. The second item
    matches the sentinel only if the text is exactly one value, as it cannot embed its own hash.
    """
    sentinel = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(',{"seal":'), sentinel, F.lit("}]"))


def parse_with_sentinel(text: Column | str) -> Column:
    """Parse sentinel-wrapped JSON. Use `unwrap_parsed` to validate and extract the value."""
    items = F.try_parse_json(_wrap_with_sentinel(text))
    return F.struct(items.alias("items"), F.xxhash64(text).alias("seal"))


def unwrap_parsed(parsed: Column, data_type: str = DOCUMENT_TYPE) -> Column:
    """Return the parsed value as `data_type`; null unless the text was exactly one such value."""
    sentinel_matches = (
        F.try_variant_get(parsed["items"], "$[1].seal", "bigint") == parsed["seal"]
    )
    return F.when(
        sentinel_matches, F.try_variant_get(parsed["items"], "$[0]", data_type)
    )


def parse_integer_map(text: Column | str) -> Column:
    """Parse a JSON object of integers into a map, preserving key order; null for other input."""

    def is_valid(items: Column) -> Column:
        sentinel_matches = F.get(items, 1)["seal"] == F.xxhash64(text)
        return sentinel_matches & F.forall(F.map_values(F.get(items, 0)), F.isnotnull)

    parsed = F.from_json(
        _wrap_with_sentinel(text), "array<map<string, bigint>>", _STRICT_JSON_OPTIONS
    )
    # Validate by filtering a single-element array, because `when` would parse the JSON again.
    return F.get(F.flatten(F.filter(F.array(parsed), is_valid)), 0)


def as_string(value: Column) -> Column:
    """Return a variant's decoded JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: object, array, string, number, boolean or null."""
    type_names = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(type_names[spark_type], F.lit("number"))


def _value_at(document: Column, path: str) -> Column:
    key, _, subpath = path.partition(".")
    return (
        F.try_variant_get(document[key], f"$.{subpath}", "variant")
        if subpath
        else document[key]
    )


def is_object(document: Column) -> Column:
    """Check whether the parsed text was a JSON object. Never returns null."""
    return document.isNotNull()


def has_key(document: Column, path: str) -> Column:
    """Check whether `path` exists, even if its value is JSON null. Never returns null."""
    return _value_at(document, path).isNotNull()


def string_at(document: Column, path: str) -> Column:
    """Return the decoded JSON string at `path`, or null for anything else."""
    return as_string(_value_at(document, path))


def integer_at(document: Column, path: str) -> Column:
    """Return the JSON integer at `path`, or null for anything else."""
    value = _value_at(document, path)
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def number_at(document: Column, path: str) -> Column:
    """Return the JSON number at `path` as a double, or null for anything else."""
    value = _value_at(document, path)
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def utc_time_at(document: Column, path: str) -> Column:
    """Parse the timestamp at `path` in the format `2024-01-31T23:59:59Z`; null if invalid."""
    timestamp_str = _value_at(document, path).try_cast("string")
    return F.regexp_extract(timestamp_str, UTC_TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp"
    )
