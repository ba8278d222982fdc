"""Test the parity-sketch join against reference SQL and brute force. All texts are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm import jaccard_join
from tagtide.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tagtide.llm.parity_sketch import ParitySketcher
from tagtide.llm.queries import near_duplicate_documents
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORDS,
    find_jaccard_pairs,
    run_reference_sql,
    shingle_set,
    connected_components,
)
from tests.support import assert_same_rows, simulate_executor_loss, rows_of, make_df


def make_near_duplicate_texts(seed):
    """Generate texts of varied length with lightly edited variants, many near the Jaccard threshold."""
    rng, texts = Random(seed), []
    for length in [*range(1, 24), 33, 36, 37, 64, 68, 70, 120, 132, 140, 520]:
        variants = [rng.choices(WORDS, k=length)]
        for _ in range(14):
            words = list(rng.choice(variants))
            start = rng.choice([0, len(words), rng.randint(0, len(words))])
            max_edit_size = 1 + length // 6
            words[start : start + rng.randint(0, max_edit_size)] = rng.choices(
                WORDS, k=rng.randint(0, max_edit_size)
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def expected_groups(texts):
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in enumerate(texts)}
    component_ids = connected_components(shingle_sets, find_jaccard_pairs(shingle_sets))
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def actual_groups(spark, texts):
    groups_df = near_duplicate_groups(make_df(spark, DOCS_SCHEMA, enumerate(texts)))
    return rows_of(groups_df.select("doc_id", "n_shingles", "component_id"))


def test_query_matches_reference_sql(spark, sample_dir):
    actual = near_duplicate_documents(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_reference_sql(near_duplicate_documents, sample_dir))


@pytest.mark.usefixtures("nothing_is_small")
def test_groups_are_exact_after_executor_loss(spark, monkeypatch):
    original_components = jaccard_join.connected_components

    def components_after_executor_loss(edges_df):
        simulate_executor_loss(spark)
        return original_components(edges_df)

    monkeypatch.setattr(
        jaccard_join, "connected_components", components_after_executor_loss
    )
    texts = [
        *make_near_duplicate_texts(0),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e f g h",
        "A b\nc d e f g h i",
    ]
    assert actual_groups(spark, texts) == expected_groups(texts)


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (2, 45)])
def test_finds_all_similar_pairs_of_distinct_texts(spark, words, percent):
    texts = make_near_duplicate_texts(percent)
    shingle_sets = {
        doc_id: shingle_set(text, words) for doc_id, text in enumerate(texts)
    }
    canonical_ids = {
        doc_id: list(shingle_sets.values()).index(shingles)
        for doc_id, shingles in shingle_sets.items()
    }
    distinct_sets = {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}
    docs_df = make_df(spark, DOCS_SCHEMA, enumerate(texts))
    pairs_df, members_df = similar_pairs(docs_df, ParitySketcher(words, percent))
    assert rows_of(members_df) == [
        (i, canonical_ids[i] if shingle_sets[i] else i) for i in shingle_sets
    ]
    assert rows_of(pairs_df) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in find_jaccard_pairs(distinct_sets, percent)
    ]


def test_large_clusters_and_shared_passages_need_few_comparisons(spark, monkeypatch):
    rng, comparison_counts = Random(0), []
    original = rng.choices(WORDS, k=130)
    passage = rng.choices(WORDS, k=60)
    near_duplicates = [
        [*original[: i % 130], str(i), *original[i % 130 + 1 :]] for i in range(2000)
    ]
    shared_passage_docs = [passage + rng.choices(WORDS, k=90) for _ in range(2000)]
    original_close = jaccard_join._SketchJoin._close

    def count_comparisons(join, pairs_df):
        comparison_counts.append(pairs_df.count())
        return original_close(join, pairs_df)

    monkeypatch.setattr(jaccard_join._SketchJoin, "_close", count_comparisons)
    actual = actual_groups(
        spark, map(" ".join, near_duplicates + [original] * 2000 + shared_passage_docs)
    )
    assert [row[2] for row in actual] == [0] * 4000 + list(range(4000, 6000))
    assert sum(comparison_counts) < 10 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    long_text = " ".join(WORDS[:60])
    other_text = " ".join(WORDS[100:140])
    retained_rows = [
        (1, long_text),
        (3, other_text),
        (4, None),
        (5, None),
        (6, ""),
        (None, long_text),
        (None, long_text),
    ]
    duplicate_rows = [
        (1, long_text),
        (2, f"{long_text.title()} more"),
        (3, "shorter"),
        (7, other_text),
        (4, None),
    ]
    schema = f"{DOCS_SCHEMA}, component_id string, `row` string, `order` string"
    docs_df, expected_df = (
        make_df(spark, schema, [(*row, "a", "b", "c") for row in rows])
        for rows in (duplicate_rows + retained_rows, retained_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df) == rows_of(expected_df)


@settings(deadline=None, database=None)
@given(
    *[st.lists(st.sampled_from("abcd"), min_size=1, max_size=80)] * 2, st.integers(0, 9)
)
def test_sketch_distance_is_bounded_by_symmetric_difference(
    first_words, second_words, band
):
    sketcher = ParitySketcher(shingle_words=3)
    texts = [
        " ".join(first_words),
        " ".join(first_words[: len(second_words)] + second_words[-3:]),
    ]
    x, y = (sketcher.shingles(text.encode()) for text in texts)
    symmetric_diff_size = len(shingle_set(texts[0], 3) ^ shingle_set(texts[1], 3))
    assert len(np.setxor1d(x, y)) == symmetric_diff_size
    differing_bits = sketcher.folded(x, band) ^ sketcher.folded(y, band)
    assert np.bitwise_count(differing_bits.view(np.uint64)).sum() <= symmetric_diff_size
    assert (
        sketcher.block_keys(x, band) != sketcher.block_keys(y, band)
    ).sum() <= symmetric_diff_size
