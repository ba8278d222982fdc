"""Predefined queries that apply the corpus operators to the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.byte_bpe import ID_BYTES, ByteBpe
from tagtide.llm.html_text import extract_text
from tagtide.llm.jaccard_join import near_duplicate_groups
from tagtide.llm.packing import chunk_documents, pack_chunks
from tagtide.llm.pivot_search import quantize, top_inner_products
from tagtide.llm.quality import QualityModel, fit_quality, score_quality
from tagtide.llm.sharding import assign_shards
from tagtide.llm.tables import (
    read_corpus_table,
    read_with_min_partitions,
    vocabulary_path,
)
from tagtide.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    flag_toxic,
    with_seeded_categories,
)
from tagtide.llm.training import is_held_out, sample_labelled_texts
from tagtide.llm.vector_dedup import near_duplicate_vectors
from tagtide.llm.word_tokens import WordTokenizer

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )
    return sample_labelled_texts(
        read_corpus_table(spark, data_dir, "documents"), labels, [label_col]
    )


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier chain on the labelled documents, excluding the holdout set."""
    return fit_toxicity(
        with_seeded_categories(_load_training_examples(spark, data_dir, "toxic"))
    )


def train_quality(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the holdout set."""
    return fit_quality(_load_training_examples(spark, data_dir, "quality"))


def tokenize_and_chunk(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them into chunks, each with its `ids` and their checksum."""
    tokenizer = WordTokenizer(
        docs.sparkSession, vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    )
    return chunk_documents(docs, tokenizer.encode("text")).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token ids with their checksum."""
    return pack_chunks(
        tokenize_and_chunk(docs, tokenizer_dir).drop("ids"), docs.count()
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its overall and per-category probabilities."""
    model = train_toxicity(spark, data_dir)
    flagged = flag_toxic(read_with_min_partitions(spark, data_dir, "documents"), model)
    return flagged.select(
        "doc_id",
        "is_toxic",
        F.col("toxicity.toxic").alias("score"),
        *[
            F.col("toxicity")[name].alias(f"{name}_score")
            for name in model.categories[:-1]
        ],
        is_held_out(F.col("doc_id")).alias("held_out"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, return the 20 others with the highest quantized inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return top_inner_products(embeddings, quantize(F.col("embedding")), queries, k=20)


def document_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    bpe = ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    docs = read_with_min_partitions(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.round_trip("text").alias("tokens")).select(
        "doc_id",
        (F.octet_length("tokens.ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot, balancing by bytes and co-locating duplicate texts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        docs, shards, F.col("size"), F.col("text_hash"), F.col("doc_id")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using 5-word shingles and a Jaccard threshold of 0.8."""
    groups = near_duplicate_groups(
        read_with_min_partitions(spark, data_dir, "documents")
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links, group and keep flag (cosine threshold 0.9)."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving block, list and table layout."""
    pages = read_with_min_partitions(spark, data_dir, "pages")
    return extract_text(pages).select("page_id", "url", "text")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return build_packing_plan(
        read_with_min_partitions(spark, data_dir, "documents"), tokenizer_dir
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_with_min_partitions(spark, data_dir, "documents")
    return score_quality(docs, train_quality(spark, data_dir)).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )
