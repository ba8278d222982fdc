"""Column expressions for extracting, cleaning and searching post text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex lookbehind steps back by whole code points only if the pattern contains a literal
# character above U+FFFF. This one is already a letter, so including it has no other effect.
_ASTRAL_LETTER = "\U00010000"

_WORD_CHARACTERS = r"\p{L}\p{N}_"
_WORD_START_BOUNDARY = f"(?<![{_WORD_CHARACTERS}{_ASTRAL_LETTER}])"
_WORD_END_BOUNDARY = f"(?![{_WORD_CHARACTERS}{_ASTRAL_LETTER}])"


def full_text() -> Column:
    """Return the untruncated text of an archived post, or of the original post for a repost."""
    extended = F.col("extended_tweet")
    original = F.col("retweeted_status")
    return (
        F.when(extended.isNotNull(), extended.full_text)
        .when(original.extended_tweet.isNotNull(), original.extended_tweet.full_text)
        .when(original.isNotNull(), original.text)
        .otherwise(F.col("text"))
    )


def clean_text(text: Column | str) -> Column:
    """Remove non-ASCII characters and replace each line feed with a space."""
    return F.replace(
        F.regexp_replace(text, r"[^\x00-\x7F]+", ""), F.lit("\n"), F.lit(" ")
    )


def has_keyword(text: Column | str, keywords: Iterable[str]) -> Column:
    """Check `text` for a case-insensitive, whole-word match of any keyword. Never returns null."""
    alternation = "|".join(re.escape(keyword) for keyword in keywords if keyword)
    if not alternation:
        return F.lit(False)
    # The leading lookahead rejects most positions before the more expensive boundary checks run.
    pattern = f"(?iu)(?={alternation}){_WORD_START_BOUNDARY}(?:{alternation}){_WORD_END_BOUNDARY}"
    return F.coalesce(F.regexp_like(text, F.lit(pattern)), F.lit(False))


def mark_word_boundaries(lowercase_text: Column | str) -> Column:
    """Insert `S` at each possible word start and `E` at each possible word end in lowercase text.

    A keyword matches as a whole word if and only if the marked text contains the marked keyword.
    """
    marked = F.regexp_replace(lowercase_text, f"[^{_WORD_CHARACTERS}]", "E$0S")
    return F.concat(F.lit("S"), marked, F.lit("E"))


def extract_search_terms(text: Column | str) -> Column:
    """Return the distinct words in `text`, plus non-word characters not adjacent to a word.

    A text with a whole-word match for a keyword contains all of that keyword's terms, and every
    extracted term has a whole-word match in its source text.
    """
    pattern = (
        f"(?s)[{_WORD_CHARACTERS}]+|(?=.{_WORD_END_BOUNDARY}){_WORD_START_BOUNDARY}."
    )
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))


def plain_words(text: Column | str) -> Column:
    """Return the lowercased words in `text`, excluding hashtags, mentions and URLs."""
    urls_marked = F.replace(text, F.lit("://"), F.lit("#"))
    plain_text = F.regexp_replace(
        F.concat(F.lit(" "), urls_marked), " [^ #@]*+[#@][^ ]*", ""
    )
    return F.regexp_extract_all(
        F.lower(plain_text), F.lit(r"\p{L}[\p{L}\p{M}\p{N}_]+"), 0
    )
