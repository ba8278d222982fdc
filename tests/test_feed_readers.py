"""Differences between the plain and full feed readers, with hand-computed expected results."""

import json

import pytest
from pyspark.sql import functions as F

from tagtide.functions.text import clean_text
from tagtide.functions.tokens import HASHTAGS_OF_ANY_LENGTH, TOKENS
from tagtide.operators.occurrences import literal_hashtags
from tagtide.sources.feed import FULL_READER, PLAIN_READER
from tests.support import make_input_df, messages, make_record, rows_of


def message(text, **fields):
    return json.dumps({"user": {"screen_name": None}, "text": text, **fields})


EXTENDED_POST = {"full_text": "x #long"}
ORIGINAL_POST = {"text": "x #original"}

# Synthetic messages, each with the expected tokens or reject reason for the plain and full readers.
CASES = [
    (message("x # #a #ab @b @bc"), ["#ab", "@bc"], ["#", "#a", "#ab"]),
    (message("#Tag #tag, #Tag"), ["#Tag", "#tag,", "#Tag"], ["#Tag", "#tag,", "#Tag"]),
    (message("x\n#one #two\n#three"), ["#two\n#three"], ["#one", "#two", "#three"]),
    (message("#café #日本 #😀"), ["#café", "#日本"], ["#caf", "#", "#"]),
    (message("#short", extended_tweet=EXTENDED_POST), ["#short"], ["#long"]),
    (
        message("RT @ann: #cut", retweeted_status=ORIGINAL_POST),
        ["@ann:", "#cut"],
        ["#original"],
    ),
    (
        message(
            "", retweeted_status={**ORIGINAL_POST, "extended_tweet": EXTENDED_POST}
        ),
        [],
        ["#long"],
    ),
    (
        message("", retweeted_status=ORIGINAL_POST, extended_tweet=EXTENDED_POST),
        [],
        ["#long"],
    ),
    (
        message("", retweeted_status={**ORIGINAL_POST, "extended_tweet": None}),
        [],
        "no_text",
    ),
    (message("#plain", extended_tweet=None), ["#plain"], "no_text"),
    (message(5, extended_tweet=EXTENDED_POST), "no_text", ["#long"]),
    (message("#hidden", user="hidden"), ["#hidden"], "no_author"),
    (message(None), "no_text", "no_text"),
    ('{"limit": {"track": 1}}', "no_text", "no_author"),
    ('{"text":', "malformed", "malformed"),
]


@pytest.mark.parametrize(("reader", "place"), [(PLAIN_READER, 1), (FULL_READER, 2)])
def test_reader_returns_expected_tokens_or_reject_reason(spark, reader, place):
    cleaned_hashtags = HASHTAGS_OF_ANY_LENGTH.find(clean_text("text"))
    tokens_col = TOKENS.find("text") if reader is PLAIN_READER else cleaned_hashtags
    feed_df = make_input_df(spark, "feed_messages", messages(case[0] for case in CASES))
    parsed_df = reader.read(feed_df).select("message_id", "reason", tokens_col)
    assert [reason or tokens for _, reason, tokens in rows_of(parsed_df)] == [
        case[place] for case in CASES
    ]


def test_undecoded_literals_drop_leading_hashtag_and_keep_trailing_quote(spark):
    records_df = make_input_df(
        spark, "text_records", [make_record("texts", 0, '"#lead #mid #tail"')]
    )

    def collect_hashtags(decode):
        return (
            literal_hashtags(records_df, decode=decode)
            .select(F.collect_list("token"))
            .first()[0]
        )

    assert collect_hashtags(decode=True) == ["#lead", "#mid", "#tail"]
    assert collect_hashtags(decode=False) == ["#mid", '#tail"']
