"""Per-category toxicity scoring with a classifier chain over bag-of-words features.

Features are counts of words and word prefixes, capped at three, and work for any language with word
delimiters. Counts are not normalized by length, so abuse weighs the same in long and short texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import Pieces, apply_in_slices, count_pairs, sanitize_text
from tagtide.llm.chains import LogisticModel, SparseInputs, fit_chain, predict_chain
from tagtide.llm.training import MAX_EXAMPLES
from tagtide.operators.matrices import as_list_array
from tagtide.operators.tiles import sample_by_hash
from tagtide.workspace import scratch_tables

# English seed words used to categorize texts that are already labelled as toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "hurt", "kill", "murder", "shoot", "stab", "strangle"),
}
CATEGORIES = (*CATEGORY_SEEDS, "toxic")

_STEM_LENGTHS = (4, 5, 6)
_MAX_FEATURE_COUNT = 3
_MAX_MATRIX_ENTRIES = 2_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one model per category, over the sorted hashes in `features`."""

    categories: tuple[str, ...]
    features: np.ndarray
    links: list[LogisticModel]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct with each category's probability. Null text is treated as empty."""

        def predict(texts: pa.Array) -> pa.Array:
            inputs = _count(*_tokenize_and_hash(texts), self.features, len(texts))
            return pa.StructArray.from_arrays(
                predict_chain(self.links, inputs), self.categories
            )

        schema = ", ".join(f"`{category}` double" for category in self.categories)
        return apply_in_slices(predict, sanitize_text(text), schema)


def flag_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the `toxicity` struct and `is_toxic`, true if the last category is at least `threshold`.

    Each row, including duplicates, is scored from its `text` alone, without a shuffle. Empty and
    null texts get the probabilities of a text with no known features. Existing columns with these
    two names are replaced.
    """
    scored = docs.withColumn("toxicity", model.probabilities("text"))
    return scored.withColumn(
        "is_toxic", F.col("toxicity")[model.categories[-1]] >= threshold
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `flag_toxic` would not flag, leaving the schema unchanged."""
    return docs.where(model.probabilities("text")[model.categories[-1]] < threshold)


def with_seeded_categories(
    examples: DataFrame, seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> DataFrame:
    """Derive category labels for examples that have only `text` and a binary `toxic` label.

    A toxic text is assigned every category for which it contains a seed word. Seeds never make a
    text toxic, and toxic texts without a seed word are handled by the chain's last classifier.
    """
    labels = {}
    for category, words in seeds.items():
        pattern = "|".join(rf"\Q{word}\E" for word in words)
        in_category = (F.col("toxic") == 1) & F.col("text").rlike(
            rf"(?iU)\b(?:{pattern})\b"
        )
        labels[category] = in_category.cast("int")
    return examples.withColumns(labels)


def fit_toxicity(
    examples: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = 4096,
    num_folds: int = 4,
    penalty: float = 0.2,
) -> ToxicityModel:
    """Fit a classifier chain that predicts the binary `categories` columns, in order, from `text`.

    The overall category must come last. Spark counts features in at most `max_examples` distinct
    texts. The chain uses the `max_features` most discriminative features, or as many as fit in two
    million matrix entries. Texts are deduplicated, keeping the maximum of each label; rows with a
    null label are ignored. A category without positive examples is never predicted.
    """
    labels = [f"label_{index}" for index in range(len(categories))]
    renamed = (
        examples.select(sanitize_text("text"), *categories)
        .toDF("text", *labels)
        .dropna()
    )
    max_labels = [F.max(label).cast("int").alias(label) for label in labels]
    with scratch_tables(examples.sparkSession) as materialize:
        texts = materialize(renamed.groupBy("text").agg(*max_labels))
        if (count := texts.count()) > max_examples:
            texts = materialize(
                sample_by_hash(texts, F.xxhash64("text"), max_examples, count)
            )
        features = _select_discriminative_features(
            texts, F.array_max(F.array(*labels)), max_features
        )

        def featurize(batch: pa.Array) -> pa.Array:
            counts = _count(*_tokenize_and_hash(batch), features, len(batch))
            entries = pa.StructArray.from_arrays(
                [counts.columns, counts.values], ["column", "value"]
            )
            return as_list_array(
                np.bincount(counts.rows, minlength=len(batch)), entries
            )

        entry_type = "array<struct<column: bigint, value: double>>"
        entries = apply_in_slices(featurize, F.col("text"), entry_type).alias("entries")
        training_df = texts.select(F.xxhash64("text").alias("hash"), entries, *labels)
        sample = training_df.toArrow().sort_by("hash")

    entry_lists = sample["entries"].combine_chunks()
    coo_arrays = [pc.list_parent_indices(entry_lists), *entry_lists.flatten().flatten()]
    inputs = SparseInputs(
        (len(sample), len(features)), *(arr.to_numpy() for arr in coo_arrays)
    )
    targets = [sample[label].to_numpy() for label in labels]
    classifiers = fit_chain(
        inputs, targets, sample["hash"].to_numpy() % num_folds, penalty
    )
    return ToxicityModel(tuple(categories), features, classifiers)


def _select_discriminative_features(
    texts: DataFrame, label: Column, max_features: int, min_z_score: float = 5.0
) -> np.ndarray:
    """Select features that are strongly and significantly overrepresented in positive texts.

    Common words that correlate weakly with the label add little signal but would fill the training
    matrix.
    """

    def extract_hashes(batch: pa.Array) -> pa.Array:
        words, hashes = _tokenize_and_hash(batch)
        features = np.unique(hashes)
        counts = _count(words, hashes, features, len(batch))
        return as_list_array(
            np.bincount(counts.rows, minlength=len(batch)), features[counts.columns]
        )

    base_rate = texts.select(F.avg(label)).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    feature = F.explode(apply_in_slices(extract_hashes, F.col("text"), "array<bigint>"))
    rate_diff = F.col("rate") - base_rate
    top_features = (
        texts.select(label.alias("positive"), feature.alias("feature"))
        .groupBy("feature")
        .agg(F.count("*").alias("holders"), F.avg("positive").alias("rate"))
        .withColumn(
            "deviations",
            rate_diff * F.sqrt(F.col("holders") / (base_rate * (1 - base_rate))),
        )
        .where((F.col("deviations") >= min_z_score) & (F.col("rate") >= base_rate**0.5))
        .orderBy(F.desc("deviations"), "feature")
        .limit(max_features)
        .toArrow()
    )
    within_limit = top_features["holders"].to_numpy().cumsum() <= _MAX_MATRIX_ENTRIES
    return np.sort(top_features["feature"].to_numpy()[within_limit])


def _tokenize_and_hash(texts: pa.Array) -> tuple[Pieces, np.ndarray]:
    """Return the lowercased words and a row of feature hashes for each distinct word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " "
    )
    words = Pieces.of(pc.ascii_split_whitespace(normalized))
    stems = [
        pc.utf8_slice_codeunits(words.distinct, 0, length) for length in _STEM_LENGTHS
    ]
    hashes = [
        hash_array(terms.to_numpy(zero_copy_only=False), categorize=False).view(
            np.int64
        )
        ^ salt
        for salt, terms in enumerate([words.distinct, *stems])
    ]
    return words, np.column_stack(hashes)


def _count(
    words: Pieces, hashes: np.ndarray, features: np.ndarray, num_texts: int
) -> SparseInputs:
    """Build a sparse matrix of capped counts of the sorted `features`, with one row per text."""
    feature_indices = pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1)
    columns = feature_indices.to_numpy().reshape(hashes.shape)
    has_feature = (columns >= 0).any(axis=1)[words.codes]
    matches = columns[words.codes[has_feature]]
    text_indices = np.broadcast_to(words.owners[has_feature, None], matches.shape)
    rows, columns, counts = count_pairs(
        text_indices[matches >= 0], matches[matches >= 0]
    )
    values = np.minimum(counts, _MAX_FEATURE_COUNT).astype(float)
    return SparseInputs((num_texts, len(features)), rows, columns, values)
