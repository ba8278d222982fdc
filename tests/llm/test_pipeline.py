"""Test the pipeline on a synthetic corpus with injected cases, and all queries on empty tables."""

import os
import subprocess
import sys
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tagtide.llm import queries
from tagtide.llm.byte_bpe import ID_BYTES, pack_ids
from tagtide.llm.tables import SCHEMAS, vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, random_prose, write_tables
from tests.support import rows_of, make_df, read_input_rows

EXPECTED_SCHEMAS = {
    queries.document_toxicity: "doc_id bigint, is_toxic boolean, score double",
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.document_token_digests: (
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ),
    queries.document_shards: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    queries.near_duplicate_documents: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.near_duplicate_embeddings: (
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    ),
    queries.page_texts: "page_id bigint, url string, text string",
    queries.document_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    corpus_pipeline.run: (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint"
    ),
}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_tables_return_expected_schema_and_no_rows(spark, empty_corpus, query):
    result = query(spark, empty_corpus)
    assert ", ".join(map(" ".join, result.dtypes)).startswith(EXPECTED_SCHEMAS[query])
    assert result.collect() == []


def test_each_stage_filters_previous_stage_output(spark, labelled_corpus, tmp_path):
    tables = {
        name: [tuple(row.values()) for row in read_input_rows(labelled_corpus, name)]
        for name in ("documents", "labels")
    }
    text = random_prose(Random(5), 150)
    # The toxic near-duplicate has the smallest id, but is filtered out before deduplication.
    injected_texts = [f"{text} idiot scum", text, text, f"{text} Bace dime.", None, ""]
    tables["documents"] += enumerate(injected_texts, 1000)
    packed_df = corpus_pipeline.run(spark, write_tables(tmp_path, **tables))
    clean_ids = [(doc_id,) for doc_id in range(600) if doc_id % 10 > 3]
    assert rows_of(packed_df.select("doc_id")) == [*clean_ids, (1001,)]


def test_training_sequences_contain_tokens_of_every_clean_document(
    spark, labelled_corpus
):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.WORD_VOCABULARY)))
    expected = [
        (
            row["doc_id"],
            pack_ids([*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]),
        )
        for row in read_input_rows(labelled_corpus, "documents")
        if row["doc_id"] % 10 > 3
    ]
    actual = [
        (doc_id, sequence.ids[offset * ID_BYTES : (offset + length) * ID_BYTES])
        for sequence in corpus_pipeline.training_sequences(
            spark, labelled_corpus
        ).collect()
        for offset, length, doc_id in sequence.segments
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, labelled_corpus, name, stage
):
    texts = [random_prose(Random(6), 80), *EDGE_CASE_TEXTS]
    rows = [
        (doc_id, text, None, None, None, "a", "b", "c")
        for doc_id, text in enumerate(texts)
    ]
    schema = f"{SCHEMAS['documents']}, score string, piece string, n_rows string"
    docs = make_df(spark, schema, [*rows, *rows, (None, *rows[0][1:])])
    result = stage(spark, docs, labelled_corpus)
    assert {0, None} <= {row.doc_id for row in result.select("doc_id").collect()}
    assert result.dtypes == docs.dtypes or name == "packing"


def test_runs_without_library_on_executor_pythonpath(labelled_corpus, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from tagtide.llm.queries import document_token_digests
from tagtide.session import build_session
spark = build_session(settings={{"spark.master": "local[1]"}})
assert len(document_token_digests(spark, {labelled_corpus!r}).collect()) == 600
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, check=True)
