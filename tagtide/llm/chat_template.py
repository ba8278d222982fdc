"""Column expressions for formatting and parsing a chat template with delimited turns.

Control strings in message text are escaped with a backslash after their first character, so a
message cannot close its own turn or inject another. Strings that already look escaped get an
extra backslash, which keeps escaping reversible. All other text is unchanged.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Template control strings. Roles not listed in `TURN_DELIMITERS` are wrapped in `ROLE_DELIMITERS`.
BOS_TOKEN = "<s>"
TURN_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]")
GENERIC_TURN_END = "[/TURN]"

_OPENING_DELIMITERS = [
    *(delimiters[0] for delimiters in TURN_DELIMITERS.values()),
    ROLE_DELIMITERS[0],
]
CONTROL_STRINGS = (
    BOS_TOKEN,
    *_OPENING_DELIMITERS,
    *(delimiters[1] for delimiters in TURN_DELIMITERS.values()),
    ROLE_DELIMITERS[1],
    GENERIC_TURN_END,
)
_CONTROL_PREFIX_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})" for token in CONTROL_STRINGS
)


def escape(text: Column) -> Column:
    """Escape all control strings in the text."""
    return F.regexp_replace(text, rf"(?=[<\[])({_CONTROL_PREFIX_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, rf"(?=[<\[])({_CONTROL_PREFIX_PATTERN})\\", "$1")


def _turn_delimiter(role: Column, index: int, default: Column) -> Column:
    role_cases = [
        F.when(role == name, delimiters[index])
        for name, delimiters in TURN_DELIMITERS.items()
    ]
    return F.coalesce(*role_cases, default)


def opening(role: Column) -> Column:
    """Return the opening delimiter for a turn with the given role."""
    return _turn_delimiter(
        role,
        0,
        F.concat(F.lit(ROLE_DELIMITERS[0]), escape(role), F.lit(ROLE_DELIMITERS[1])),
    )


def closing(role: Column) -> Column:
    """Return the closing delimiter for a turn with the given role."""
    return _turn_delimiter(role, 1, F.lit(GENERIC_TURN_END))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of structs with `role` and unescaped `text`."""

    def parse_role(turn: Column) -> Column:
        role_cases = [
            F.when(turn.startswith(delimiters[0]), name)
            for name, delimiters in TURN_DELIMITERS.items()
        ]
        custom_role = F.substr(
            F.substring_index(turn, ROLE_DELIMITERS[1], 1),
            F.lit(len(ROLE_DELIMITERS[0]) + 1),
        )
        return F.coalesce(*role_cases, unescape(custom_role))

    def parse_turn(turn: Column, role: Column) -> Column:
        prefix_length = F.length(opening(role))
        suffix_length = F.length(closing(role))
        text = F.substring(
            turn, prefix_length + 1, F.length(turn) - prefix_length - suffix_length
        )
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, f"(?={'|'.join(map(re.escape, _OPENING_DELIMITERS))})")
    turns = F.filter(parts, lambda _, index: index > 0)
    turns_with_roles = F.transform(turns, lambda turn: F.array(turn, parse_role(turn)))
    return F.transform(turns_with_roles, lambda pair: parse_turn(pair[0], pair[1]))


def extract_targets(formatted: Column, loss_spans: Column) -> Column:
    """Return an array containing the unescaped text of each loss span."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substring(formatted, span.start + 1, span["length"])),
    )
