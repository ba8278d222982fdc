"""Select a bounded sample of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import sanitize_text
from tagtide.operators.tiles import sample_by_hash
from tagtide.workspace import materialize_with_count

MAX_EXAMPLES = 40_000


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate accuracy."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: list[str],
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return `text` and `label_cols` for at most `max_examples` documents.

    Documents are sampled by a hash of `doc_id`, so the sample does not depend on row order. Label
    rows with a null or no matching document are ignored, and multiple labels for one document
    resolve to the maximum. Only the sampled labels are broadcast; no text is shuffled.
    """
    labels_by_doc = labels.select("doc_id", *label_cols).dropna().groupBy("doc_id")
    max_labels = labels_by_doc.agg(
        *[F.max(name).cast("int").alias(name) for name in label_cols]
    )
    matched, count = materialize_with_count(
        max_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(matched, F.xxhash64("doc_id"), max_examples, count)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.select(sanitize_text("text").alias("text"), *label_cols)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
