"""Test sequence packing against the tokenizers library, the sum-of-squares rule and the lower bound."""

from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtide.llm.byte_bpe import pack_ids
from tagtide.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from tagtide.llm.queries import WORD_VOCABULARY, packed_documents
from tagtide.llm.tables import vocabulary_path
from tagtide.llm.word_tokens import WordTokenizer
from tests.llm.support import EDGE_CASE_TEXTS, write_tables
from tests.support import rows_of, make_df, read_input_rows


def count_gapless_sequences(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for segments in sequences.values():
        offsets, lengths = zip(*sorted(segments), strict=True)
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_packs_every_token_once_with_near_optimal_sequence_count(
    spark, sample_dir, tmp_path
):
    texts = [
        row["text"] for row in read_input_rows(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += ["a " * count for count in (2046, 2047, 2048, 4095)]
    tokenizer = Tokenizer.from_file(str(vocabulary_path(WORD_VOCABULARY)))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), 2048)):
            chunk_tokens = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk_tokens),
                    crc32(pack_ids(chunk_tokens)),
                )
            )

    chunks = packed_documents(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    ).collect()
    assert sorted(chunk[:5] for chunk in chunks) == expected
    assert (
        count_gapless_sequences(chunks, 2048)
        <= ceil(sum(row[3] for row in expected) / 2048) + 1
    )


def test_each_placement_minimizes_sum_of_squares():
    rng = Random(0)
    packer = SumOfSquaresPacker(30)
    gaps = []

    def score_placement(bin_index, size):
        remaining_gaps = [gap - size * (i == bin_index) for i, gap in enumerate(gaps)]
        return (
            sum(count**2 for gap, count in Counter(remaining_gaps).items() if gap),
            remaining_gaps[bin_index],
        )

    for size in (rng.randint(1, 30) for _ in range(300)):
        candidate_scores = [
            score_placement(bin_index, size)
            for bin_index, gap in enumerate(gaps)
            if gap >= size
        ]
        bin_index, offset = packer.place(size)
        if candidate_scores:
            assert score_placement(bin_index, size) == min(candidate_scores)
        else:
            assert bin_index == len(gaps)
            gaps.append(30)
        assert offset == 30 - gaps[bin_index]
        gaps[bin_index] -= size


def test_multi_pool_packing_preserves_all_rows_regardless_of_partitioning(spark):
    rng = Random(0)
    rows = [
        (doc_id, pack_ids([doc_id] * rng.randrange(40)), "mine")
        for doc_id in range(1, 200)
    ]
    rows += [(None, None, "mine"), rows[0], rows[0]]
    docs_df = make_df(spark, "doc_id bigint, ids binary, piece string", rows)

    def chunk_and_pack(df):
        chunks_df = chunk_documents(df, F.col("ids"), 16)
        name_collision_df = chunks_df.withColumns(
            {"offset": F.lit("old"), "pool": F.lit(1), "row": F.lit(2)}
        )
        return pack_chunks(name_collision_df, len(rows), 16, pool_documents=40)

    assert rows_of(chunk_and_pack(docs_df)) == rows_of(
        chunk_and_pack(docs_df.repartition(7))
    )
    sequences = assemble_sequences(chunk_and_pack(docs_df)).collect()
    assert len(sequences) == count_gapless_sequences(
        chunk_and_pack(docs_df).collect(), 16
    )
    actual = Counter(
        (doc_id, sequence.ids[4 * offset : 4 * (offset + length)])
        for sequence in sequences
        for offset, length, doc_id in sequence.segments
    )
    docs_with_eos = [(doc_id, (ids or b"") + pack_ids([0])) for doc_id, ids, _ in rows]
    assert actual == Counter(
        (doc_id, ids[start : start + 64])
        for doc_id, ids in docs_with_eos
        for start in range(0, len(ids), 64)
    )


def test_rejects_vocabulary_that_preserves_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(spark, vocabulary_path("byte_bpe_50k.json"))
