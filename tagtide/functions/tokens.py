"""Tokenization rules for hashtags and mentions.

The only delimiter is a plain space. Case, punctuation and Unicode form are preserved, so
`#Tag`, `#tag` and `#tag,` are three distinct tokens.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHTAG = "hashtag"
MENTION = "mention"
TOKEN_PREFIXES = {HASHTAG: "#", MENTION: "@"}


@dataclass(frozen=True)
class TokenRule:
    """Match tokens with a prefix in `marks` and at least `min_length` code points in total."""

    marks: str
    min_length: int = 3

    @property
    def _pattern(self) -> str:
        # Match the prefix before the lookbehind so the scan can skip ordinary words cheaply.
        return f"[{re.escape(self.marks)}](?<![^ ].)[^ ]{{{self.min_length - 1},}}"

    def find(self, text: Column | str) -> Column:
        """Return the array of tokens in `text`, preserving order and duplicates."""
        return F.regexp_extract_all(text, F.lit(self._pattern), 0)

    def between(self, text: Column | str) -> Column:
        """Return the substrings of `text` before, between and after its tokens."""
        return F.split(text, self._pattern)

    def accepts(self, candidate: Column | str) -> Column:
        """Check whether a single candidate token has the required prefix and minimum length."""
        return F.substring(candidate, 1, 1).isin(*self.marks) & (
            F.length(candidate) >= self.min_length
        )


HASHTAGS = TokenRule("#")
MENTIONS = TokenRule("@")
TOKENS = TokenRule("#@")
HASHTAGS_OF_ANY_LENGTH = TokenRule("#", min_length=1)


def pieces(text: Column | str) -> Column:
    """Split `text` on spaces, keeping the empty strings between consecutive spaces."""
    return F.split(text, " ")


def classify_token(token: Column | str) -> Column:
    """Classify a token as a mention if it starts with `@`, and as a hashtag otherwise."""
    return F.when(
        F.startswith(token, F.lit(TOKEN_PREFIXES[MENTION])), MENTION
    ).otherwise(HASHTAG)


def extract_mentioned_accounts(text: Column | str) -> Column:
    """Return the account names mentioned in `text`, without the `@` or trailing punctuation."""
    return F.regexp_extract_all(text, F.lit("@(?<![^ ].)([A-Za-z0-9_]+)"), 1)


def is_routed_as(kind: str) -> Column:
    """Return the topic routing predicate for `kind`: `text` contains its prefix anywhere."""
    return F.col("text").contains(TOKEN_PREFIXES[kind])
