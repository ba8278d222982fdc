"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labelled documents used to train the classifiers. The three filter stages preserve the input
columns. Empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtide.llm.jaccard_join import drop_near_duplicates
from tagtide.llm.packing import assemble_sequences, pack_chunks
from tagtide.llm.quality import drop_low_quality
from tagtide.llm.queries import (
    build_packing_plan,
    tokenize_and_chunk,
    train_quality,
    train_toxicity,
)
from tagtide.llm.tables import read_corpus_table
from tagtide.llm.toxicity import drop_toxic
from tagtide.workspace import scratch_tables, write_scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null texts, empty texts and duplicate rows are kept."""
    return drop_toxic(docs, train_toxicity(spark, sf_dir))


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with quality below 0.7, including null and blank texts. Duplicates are kept."""
    return drop_low_quality(docs, train_quality(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Rows without words or id are not grouped."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into 2,048-token sequences. Null text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared storage."""
    _, final_stage = STAGES[-1]
    return _materialize_filtered(
        spark, sf_dir, lambda docs: final_stage(spark, docs, sf_dir)
    )


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sequences planned by `run`, each with its token `ids` and their `segments`."""

    def assemble(docs: DataFrame) -> DataFrame:
        return assemble_sequences(pack_chunks(tokenize_and_chunk(docs), docs.count()))

    return _materialize_filtered(spark, sf_dir, assemble)


def _materialize_filtered(
    spark: SparkSession, sf_dir: str, final_transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run all stages except the last, apply `final_transform` and materialize the result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_scratch_table(final_transform(docs))
