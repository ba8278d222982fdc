"""Serialization of topic record values, which are UTF-8 JSON in one of three formats.

* envelope: `{"text": "x #ab"}`
* text literal: `"x #ab"`, quotes included
* snapshot: `{"#ab": 3, "#cd": 1}`, a leaderboard in rank order
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtide.functions.json_values import parse_integer_map


def decode_utf8(column: str) -> Column:
    """Decode a binary column as UTF-8, returning null for invalid byte sequences."""
    return F.try_validate_utf8(F.col(column).cast("string"))


def encode_envelope(text: Column) -> Column:
    """Serialize `text` as a JSON envelope."""
    return F.to_json(F.struct(text.alias("text")))


def encode_literal(text: Column) -> Column:
    """Serialize `text` as a JSON string literal."""
    return F.to_json(text.cast("variant"))


def encode_snapshot(tokens: Column, frequencies: Column) -> Column:
    """Serialize parallel token and frequency arrays as a snapshot, preserving their order."""
    return F.to_json(F.map_from_arrays(tokens, frequencies))


def decode_snapshot(text: Column) -> Column:
    """Parse a snapshot into `(token, frequency)` entries, preserving their order.

    The result is null unless `text` is a JSON object whose values are all integers.
    """
    entries = F.map_entries(parse_integer_map(text))
    return entries.cast("array<struct<token: string, frequency: bigint>>")
