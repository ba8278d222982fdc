"""Corpus table schemas and readers, and vocabulary file lookup."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tagtide.sources.catalog import table_path
from tagtide.sources.folders import FileSystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table as stored, allowing wider types and more columns than in `SCHEMAS`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_with_min_partitions(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it is a single small file."""
    df = read_corpus_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if (
        len(df.inputFiles()) == 1
        and FileSystem(spark, path).size(path) <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return Path(tokenizer_dir) / file_name
