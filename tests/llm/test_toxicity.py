"""Test the classifier chain on held-out documents and edge cases. All toxic text is synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tagtide.llm.chains import (
    SparseInputs,
    fit_chain,
    fit_logistic,
    predict_out_of_fold,
    predict_chain,
)
from tagtide.llm.queries import document_toxicity, train_toxicity
from tagtide.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    flag_toxic,
    with_seeded_categories,
)
from tagtide.llm.training import sample_labelled_texts
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_prose
from tests.support import plan_text, rows_of, make_df, read_input_rows


@pytest.fixture(scope="module")
def model(spark, labelled_corpus):
    return train_toxicity(spark, labelled_corpus)


def to_sparse_inputs(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseInputs(
        matrix.shape, rows, columns, matrix[rows, columns].astype(float)
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, large_sample_dir
):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_input_rows(large_sample_dir, "labels")
    }
    rows = document_toxicity(spark, large_sample_dir).collect()
    assert len(rows) == len(read_input_rows(large_sample_dir, "documents"))
    confusion = Counter(
        (labels.get(row.doc_id), row.is_toxic) for row in rows if row.held_out
    )
    assert confusion[1, True] >= 0.88 * (confusion[1, True] + confusion[1, False])
    assert confusion[0, True] <= 0.005 * confusion[0, False]


def test_distinguishes_categories_and_detects_unseen_words_by_stem(spark, model):
    texts = ["You IDIOT, idiot!", "scum and scum", "grumblezu grumblexy", "bace lame"]
    rows = (
        flag_toxic(make_df(spark, DOCS_SCHEMA, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [[probability > 0.5 for probability in row.toxicity] for row in rows] == [
        [True, False, False, True],
        [False, True, False, True],
        [False, False, False, True],
        [False, False, False, False],
    ]


def test_detects_toxicity_at_end_of_long_document(spark, model):
    clean_text = random_prose(Random(1), 500_000)
    docs = make_df(
        spark, DOCS_SCHEMA, [(1, clean_text), (2, f"{clean_text} idiot scum")]
    )
    assert rows_of(drop_toxic(docs, model).select("doc_id")) == [(1,)]


def test_preserves_edge_case_rows_duplicates_and_colliding_columns(spark, model):
    rows = [(None, text, "mine", 7) for text in EDGE_CASE_TEXTS] * 2
    docs = make_df(spark, f"{DOCS_SCHEMA}, toxicity string, is_toxic int", rows)
    assert rows_of(drop_toxic(docs, model)) == rows_of(docs)
    flagged_df = flag_toxic(docs, model)
    assert rows_of(flagged_df.select("is_toxic")) == [(False,)] * len(rows)
    assert "Exchange" not in plan_text(flagged_df)
    assert plan_text(flagged_df).count("in_slices") == 1


@pytest.mark.parametrize(
    "rows", [[], [(None, 1), ("a", None), ("", 0)], [("a b", 0)] * 3]
)
def test_degenerate_training_data_produces_usable_model(spark, rows):
    examples = with_seeded_categories(make_df(spark, "text string, toxic int", rows))
    (row,) = flag_toxic(
        make_df(spark, DOCS_SCHEMA, [(1, "idiot")]), fit_toxicity(examples), 0.6
    ).collect()
    assert not row.is_toxic


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(doc_id, str(doc_id)) for doc_id in range(100)])
    rows = [(doc_id, doc_id % 2) for doc_id in range(50, 300)] + [(None, 1), (3, None)]
    samples = [
        rows_of(
            sample_labelled_texts(
                docs, make_df(spark, "doc_id bigint, y int", labels), ["y"], 20
            )
        )
        for labels in (rows, rows[::-1] * 2)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 20


def test_training_data_above_max_examples_is_downsampled(spark):
    rows = [
        (f"text{n} {'grumble' * (n % 4 == 0)}", int(n % 4 == 0)) for n in range(2000)
    ]
    model = fit_toxicity(
        make_df(spark, "text string, rude int", rows), ["rude"], max_examples=100
    )
    filtered_df = drop_toxic(
        make_df(spark, DOCS_SCHEMA, [(1, "grumble"), (2, "text4")]), model
    )
    assert rows_of(filtered_df) == [(2, "text4")]


def test_chain_learns_xor_from_earlier_classifier_output():
    features = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 100)
    y_and = features.min(axis=1)
    y_xor = features.sum(axis=1) % 2
    chain = fit_chain(
        to_sparse_inputs(features), [y_and, y_xor], np.arange(400) // 100, penalty=0.2
    )
    assert ((predict_chain(chain, to_sparse_inputs(features))[1] > 0.5) == y_xor).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    target = np.random.default_rng(0).integers(0, 2, 200)
    one_hot = to_sparse_inputs(3 * np.eye(200))
    in_sample = fit_logistic(one_hot, target, np.ones(200, bool), 0.2).predict(one_hot)
    out_of_fold = predict_out_of_fold(one_hot, target, np.arange(200) % 4, 0.2)
    assert ((in_sample > 0.5) == target).all()
    assert ((out_of_fold > 0.5) == target).mean() < 0.65
