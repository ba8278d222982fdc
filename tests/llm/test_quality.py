"""Test the additive quality model on held-out documents, feature interactions and edge cases."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from tagtide.llm.additive import fit_additive
from tagtide.llm.quality import (
    FEATURES,
    drop_low_quality,
    fit_quality,
    score_quality,
    extract_text_features,
)
from tagtide.llm.queries import document_quality, train_quality
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_prose, write_tables
from tests.support import rows_of, make_df, read_input_rows


@pytest.fixture(scope="module")
def model(spark, labelled_corpus):
    return train_quality(spark, labelled_corpus)


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy_exceeds_threshold(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_input_rows(large_sample_dir, "labels")
    }
    rows = rows_of(document_quality(spark, large_sample_dir))
    assert len(rows) == len(read_input_rows(large_sample_dir, "documents"))
    for doc_id, held_out, score, predicted in rows:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )
    assert (
        np.mean(
            [labels[row[0]] == row[3] for row in rows if row[1] and row[0] in labels]
        )
        > 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, labelled_corpus, tmp_path):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(labelled_corpus, "documents")
    ]
    flipped_labels = [
        (row["doc_id"], row["quality"] ^ is_held_out(row["doc_id"]))
        for row in read_input_rows(labelled_corpus, "labels")
    ]
    modified_corpus = write_tables(
        tmp_path, documents=documents[::-1], labels=flipped_labels
    )
    assert rows_of(document_quality(spark, modified_corpus)) == rows_of(
        document_quality(spark, labelled_corpus)
    )


def test_features_do_not_cross_document_boundaries():
    features = extract_text_features(
        pa.array(["A a a a a\nA a a a a", "", "a OK!! $5"])
    )
    first, empty, last = (dict(zip(FEATURES, row, strict=True)) for row in features)
    assert (first["doubled_words"], first["repeated_trigrams"]) == (0.6, 0.4)
    assert (first["commonest_word"], first["repeated_lines"]) == (0.8, 0.5)
    assert not any(empty.values())
    assert last["doubled_words"] == 0
    assert last["upper_case_words"] == last["words_with_symbols"] == 1 / 3


def test_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, size=(4000, 4))
    target = (features[:, 1] * features[:, 3] > 0).astype(int)
    main_effects, pairwise = (
        fit_additive(features[:3000], target[:3000], n) for n in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert ((main_effects.predict(features[3000:]) > 0.5) == target[3000:]).mean() < 0.6
    assert ((pairwise.predict(features[3000:]) > 0.5) == target[3000:]).mean() > 0.95


def test_edge_cases_and_duplicates_are_scored_and_blank_text_scores_zero(spark, model):
    rows = [(doc_id, text, "mine") for doc_id, text in enumerate(EDGE_CASE_TEXTS)] * 2
    scored_df = score_quality(
        make_df(spark, f"{DOCS_SCHEMA}, score string", rows), model
    )
    scores = [score for _, score in rows_of(scored_df.select("doc_id", "score"))]
    assert scores[::2] == scores[1::2]
    assert scores[:6] == [0.0] * 6 and all(0 < score < 1 for score in scores[6:])


def test_drops_low_quality_document_with_high_quality_prefix(spark, model):
    clean_text = random_prose(Random(1), 150)
    rows = [(None, clean_text, "mine"), (2, clean_text + " bace" * 100_000, "mine")]
    assert (
        rows_of(
            drop_low_quality(
                make_df(spark, f"{DOCS_SCHEMA}, score string", rows), model
            )
        )
        == rows[:1]
    )


@pytest.mark.parametrize(
    "rows", [[], [("a", None)], [(None, 1), ("a b", 1), ("a b", 1)]]
)
def test_model_without_negative_examples_keeps_non_blank_text(spark, rows):
    model = fit_quality(make_df(spark, "text string, quality int", rows))
    assert rows_of(
        drop_low_quality(make_df(spark, DOCS_SCHEMA, [(1, "x x"), (2, "")]), model)
    ) == [(1, "x x")]
