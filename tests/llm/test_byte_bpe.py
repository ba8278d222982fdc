"""Test that the byte-level BPE encoder matches tiktoken and round-trips losslessly."""

from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtide.llm.batches import EncodingCache, iter_slices
from tagtide.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    Codec,
    RankQueue,
    id_array,
    pack_ids,
    read_ranks,
)
from tagtide.llm.queries import BYTE_VOCABULARY, document_token_digests
from tagtide.llm.tables import vocabulary_path
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, write_tables
from tests.support import rows_of, make_df, read_input_rows

COMMON_CHARS = "   \n\x1c\x85\u00a0\u2003\u3000's1ae"


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def coders():
    ranks = read_ranks(vocabulary_path(BYTE_VOCABULARY))
    return Codec(ranks), make_tiktoken_encoder(ranks)


def assert_encoding_matches(codec, reference_encoder, text):
    packed = codec.encode(pa.array([text]))
    assert packed.to_pylist() == [pack_ids(reference_encoder(text))]
    assert codec.decode(packed).to_pylist() == [text.encode()]


def test_document_token_ids_match_tiktoken(spark, sample_dir, tmp_path, coders):
    texts = [
        row["text"] for row in read_input_rows(sample_dir, "documents")[:300]
    ] + EDGE_CASE_TEXTS * 2
    expected = []
    for doc_id, text in enumerate(texts):
        ids = coders[1](text or "")
        digests = [
            sha256(data).hexdigest() for data in (pack_ids(ids), (text or "").encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    corpus_dir = write_tables(tmp_path, documents=enumerate(texts))
    assert rows_of(document_token_digests(spark, corpus_dir)) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text(
        st.characters(exclude_categories=["Cn", "Cs"]) | st.sampled_from(COMMON_CHARS)
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(coders, text):
    assert_encoding_matches(*coders, text)


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", " ", "日本語"])
def test_very_long_pre_tokens(coders, letters):
    assert_encoding_matches(*coders, "".join(Random(0).choices(letters, k=20_000)))


def test_custom_split_pattern():
    ranks = read_ranks(vocabulary_path(BYTE_VOCABULARY))
    pattern = r"\p{N}{1,3}|\P{N}+"
    assert_encoding_matches(
        Codec(ranks, pattern), make_tiktoken_encoder(ranks, pattern), "in  the 20245 s"
    )


def test_newly_enabled_lower_rank_merges_are_applied_immediately():
    rng = Random(0)
    tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(90)}
    )
    rng.shuffle(tokens)
    ranks = {bytes([value]): value for value in range(256)}
    ranks |= {token: 256 + 97 * i for i, token in enumerate(tokens)}
    codec = Codec(ranks)
    reference_encoder = make_tiktoken_encoder(ranks)
    for length in range(1, 200):
        assert_encoding_matches(
            codec, reference_encoder, "".join(rng.choices("ab", k=length))
        )


@pytest.mark.parametrize("rank_count", [1, 64, 65, 4096, 300_000])
def test_rank_queue_orders_by_rank_then_position(rank_count):
    rng, queue = Random(0), RankQueue(rank_count)
    entries = [(rng.randrange(rank_count), rng.randrange(9)) for _ in range(500)]
    entries.append((rank_count - 1, 0))
    for entry in entries:
        queue.push(*entry)
    assert [
        (rank, bucket.pop()) for rank, bucket in iter(queue.lowest, None)
    ] == sorted(entries)


def test_decodes_stored_ids_and_returns_null_for_invalid_ids(spark, coders):
    bpe = ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY))
    docs_df = make_df(spark, f"{DOCS_SCHEMA}, ids int", [(None, "héllo wörld", 1)])
    (row,) = docs_df.select(
        id_array(bpe.encode("text")), bpe.decode(bpe.encode("text"))
    ).collect()
    assert tuple(row) == (coders[1]("héllo wörld"), "héllo wörld".encode())

    stored_df = make_df(
        spark, "n int, ids binary", enumerate([b"", None, b"abc", pack_ids([2**31])])
    )
    decoded = rows_of(stored_df.select("n", bpe.decode(F.col("ids"))))
    assert decoded == [(0, b""), (1, None), (2, None), (3, None)]


def test_invalid_utf8_is_encoded_as_replacement_characters(spark):
    bpe = ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY))
    # The input is deliberately invalid UTF-8.
    decoded_df = spark.range(1).select(
        bpe.round_trip(F.lit(b"a\xffb").cast("string")).decoded
    )
    assert decoded_df.first()[0] == "a�b".encode()


def test_task_memory_is_bounded():
    cache = EncodingCache(lambda keys: [key.encode() for key in keys], max_entries=8)
    keys = ["x" * 1000, *map(str, range(50))]
    for _ in range(2):
        assert cache.look_up(keys) == [key.encode() for key in keys]
        assert list(cache.known) == keys[1:7]
    batches = iter_slices(pa.array(["ab", None, "cd", "efghij", "k"]), limit=4)
    assert [batch.to_pylist() for batch in batches] == [
        ["ab", None, "cd"],
        ["efghij"],
        ["k"],
    ]
