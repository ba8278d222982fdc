"""Tests for column expressions on hand-picked and generated text. All text is synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.functions import json_values, wire
from tagtide.functions.clock import floor_div, utc_date, utc_hour
from tagtide.functions.text import (
    clean_text,
    has_keyword,
    plain_words,
    extract_search_terms,
    mark_word_boundaries,
)
from tagtide.functions.tokens import (
    HASHTAGS_OF_ANY_LENGTH,
    TOKENS,
    TokenRule,
    extract_mentioned_accounts,
)
from tests.support import make_df, reference_tokenize

VALUE_COLUMN = "value"
TEXTS = st.lists(
    st.text(' \n\t#@aAb_+"\\é日😀𝐀²', max_size=12), min_size=50, max_size=100
)
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def document():
    return json_values.unwrap_parsed(json_values.parse_with_sentinel(VALUE_COLUMN))


@few_examples
@given(texts=TEXTS)
def test_tokenizer_splits_on_spaces_and_filters_by_prefix(spark, texts):
    assert evaluate(spark, TOKENS.find(VALUE_COLUMN), texts) == [
        reference_tokenize(text, "#@") for text in texts
    ]
    expected_hashtags = [
        [token for token in text.split(" ") if token.startswith("#")] for text in texts
    ]
    assert (
        evaluate(spark, HASHTAGS_OF_ANY_LENGTH.find(VALUE_COLUMN), texts)
        == expected_hashtags
    )


def test_token_rule_accepts_any_prefix_character(spark):
    assert evaluate(spark, TokenRule("^$").find(VALUE_COLUMN), ["$ABC ^de #fg $h"]) == [
        ["$ABC", "^de"]
    ]


def test_account_names_end_at_punctuation(spark):
    actual = evaluate(
        spark, extract_mentioned_accounts(VALUE_COLUMN), ["@Ann: x@y @ @@a @b_1@c\n@d"]
    )
    assert actual == [["Ann", "b_1"]]


@pytest.mark.parametrize("keyword", ["a", "#", "a+", "a b", "é", " ", "\\", "😀"])
@few_examples
@given(texts=TEXTS)
def test_both_keyword_predicates_match_whole_words(spark, keyword, texts):
    pattern = rf"(?<![\p{{L}}\p{{N}}_]){regex.escape(keyword)}(?![\p{{L}}\p{{N}}_])"
    expected = [bool(regex.search(pattern, text.lower())) for text in texts]
    boundary_match = mark_word_boundaries(F.lower(VALUE_COLUMN)).contains(
        mark_word_boundaries(F.lit(keyword))
    )
    missing_terms = F.array_except(
        extract_search_terms(F.lit(keyword)),
        extract_search_terms(F.lower(VALUE_COLUMN)),
    )
    assert (
        evaluate(spark, has_keyword(VALUE_COLUMN, [keyword.upper()]), texts) == expected
    )
    assert evaluate(spark, boundary_match, texts) == expected
    assert (
        evaluate(spark, boundary_match & (F.array_size(missing_terms) == 0), texts)
        == expected
    )


def test_symbol_is_search_term_only_when_not_adjacent_to_word(spark):
    actual = evaluate(
        spark, extract_search_terms(VALUE_COLUMN), ["a+", "+a", "𝐀+", "a++", "😀+"]
    )
    assert actual == [["a"], ["a"], ["𝐀"], ["a", "+"], ["😀", "+"]]


def test_short_keyword_does_not_shadow_longer_keyword(spark):
    texts = ["ab", "abc", "abcd", "𝐀ab", "😀ab", None]
    actual = evaluate(spark, has_keyword(VALUE_COLUMN, ["ab", "abc", ""]), texts)
    assert actual == [True, True, False, False, True, False]


def test_empty_keyword_matches_nothing(spark):
    assert evaluate(spark, has_keyword(VALUE_COLUMN, [""]), ["", " "]) == [False, False]


def test_clean_text_keeps_all_ascii_except_line_feeds(spark):
    assert evaluate(spark, clean_text(VALUE_COLUMN), ["é😀a\nb\tc\r\x00", None]) == [
        "a b\tc\r\x00",
        None,
    ]


def test_plain_words_excludes_hashtags_mentions_and_urls(spark):
    text = "One, #two x\n#three (#four) @five https://s.example/six Été a"
    assert evaluate(spark, plain_words(VALUE_COLUMN), [text]) == [["one", "été"]]


def test_is_object_requires_single_valid_json_object(spark):
    valid = ["{}", ' {"a": 1}\n', '{"a": {"b": [1]}}']
    invalid = [None, "", "null", "[]", "[{}]", '"{}"', "{} x", "{}{}"]
    invalid += ["{},1", "{}]", "{},1]", '{"a": 1,}']
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": "\t"}', "﻿{}", "[" * 5000]
    actual = evaluate(spark, json_values.is_object(document()), valid + invalid)
    assert actual == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    ("accessor", "expected"),
    [
        (json_values.has_key, [False, True, True, True, True, True, True, True]),
        (json_values.string_at, [None, None, "5", None, None, None, None, None]),
        (json_values.integer_at, [None, None, None, -(2**63), None, None, None, None]),
        (json_values.number_at, [None, None, None, -(2.0**63), 5.0, 500.0, None, None]),
    ],
)
def test_json_accessors_accept_only_matching_types(spark, accessor, expected):
    values = ["null", '"5"', str(-(2**63)), "5.0", "5e2", "true", "[5]"]
    documents = ['{"a": {"B": 1}}'] + [f'{{"a": {{"b": {value}}}}}' for value in values]
    assert evaluate(spark, accessor(document(), "a.b"), documents) == expected


def test_timestamp_parsing_rejects_invalid_values_and_formats(spark):
    raw_values = [
        "2024-02-29T23:59:59Z",
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
    ]
    raw_values += [
        "2024-01-01T00:00:60Z",
        "2024-01-01T00:00:00Z\n",
        "2024-01-01T00:00:00.5Z",
        1,
    ]
    timestamp_col = json_values.utc_time_at(document(), "ts")
    actual = evaluate(
        spark, timestamp_col, [json.dumps({"ts": value}) for value in raw_values]
    )
    assert actual == [datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)] + [None] * 6


@few_examples
@given(texts=TEXTS)
def test_encoded_texts_are_standard_json(spark, texts):
    assert (
        list(
            map(
                json.loads,
                evaluate(spark, wire.encode_literal(F.col(VALUE_COLUMN)), texts),
            )
        )
        == texts
    )
    envelopes = evaluate(spark, wire.encode_envelope(F.col(VALUE_COLUMN)), texts)
    assert list(map(json.loads, envelopes)) == [{"text": text} for text in texts]


@few_examples
@given(texts=TEXTS)
def test_snapshot_round_trip_preserves_entries_and_order(spark, texts):
    tokens = list(dict.fromkeys(texts))
    counts = F.sequence(F.lit(1), F.array_size(VALUE_COLUMN))
    entries = wire.decode_snapshot(wire.encode_snapshot(VALUE_COLUMN, counts))
    expected = [
        {"token": token, "frequency": position}
        for position, token in enumerate(tokens, 1)
    ]
    assert evaluate(spark, entries, [tokens], "array<string>") == [expected]


def test_non_integer_value_invalidates_entire_snapshot(spark):
    invalid_values = [
        "null",
        "1.0",
        "1e2",
        '"3"',
        '""',
        "true",
        "[1]",
        '{"a": 1}',
        "{}",
        "NaN",
    ]
    templates = ['{"#x": %s}', '{"#x": %s, "#a": 1}', '{"#a": 1, "#x": %s, "#b": 2}']
    payloads = [template % value for template in templates for value in invalid_values]
    payloads += [
        None,
        "",
        "null",
        '""',
        "7",
        "[]",
        '[{"#a": 1}]',
        '{"#a": 1} x',
        "{'#a': 1}",
        "{},{}",
    ]
    actual = evaluate(
        spark, wire.decode_snapshot(F.col(VALUE_COLUMN)), [*payloads, "{}"]
    )
    assert actual == [None] * len(payloads) + [[]]


def test_date_and_hour_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    ]
    assert evaluate(spark, utc_date(VALUE_COLUMN), timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2024, 3, 1),
    ]
    expected_hours = [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]
    assert (
        evaluate(spark, utc_hour(VALUE_COLUMN), timestamps, "timestamp")
        == expected_hours
    )


def test_floor_division_is_exact_for_all_64_bit_numbers(spark):
    numbers = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    assert evaluate(spark, floor_div(F.col(VALUE_COLUMN), 7), numbers, "bigint") == [
        n // 7 for n in numbers
    ]
