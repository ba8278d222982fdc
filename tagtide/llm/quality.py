"""Text quality scoring with an additive model over document-level features.

The features capture style rather than topic or language: all-caps text, symbols, navigation
boilerplate and repetition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.additive import AdditiveModel, fit_additive
from tagtide.llm.batches import Pieces, apply_in_slices, count_pairs, sanitize_text
from tagtide.llm.training import MAX_EXAMPLES
from tagtide.operators.matrices import as_list_array
from tagtide.operators.tiles import collect_sample

MIN_SCORE = 0.7

# RE2 patterns for word classes. The fraction of a text's words in each class is a feature.
WORD_PATTERNS = {
    "plain_words": r"^\pP?[\pL\pM]+\pP?$",
    "upper_case_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised_words": r"^\p{Lu}\p{Ll}",
    "words_with_digits": r"\pN",
    "words_with_symbols": r"[\pS#%&*@_\\]",
    "words_without_letters": r"^\PL+$",
    "sentence_ends": r"[\pL\pN][.!?。]$",
    "clause_ends": r"[,;:]$",
    "stacked_punctuation": r"\pP\pP",
    "links": r"://|^www\.",
}
FEATURES = (
    "log_words",
    "word_length",
    "short_words",
    "long_words",
    *WORD_PATTERNS,
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_trigrams",
    "log_words_per_line",
    "repeated_lines",
)


@dataclass(frozen=True)
class QualityModel:
    """An additive model whose feature indices refer to `FEATURES`."""

    additive: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality; 0 if it is null or has no words."""

        def predict(texts: pa.Array) -> pa.Array:
            features = extract_text_features(texts)
            has_words = features[:, FEATURES.index("log_words")] > 0
            return pa.array(self.additive.predict(features) * has_words)

        return apply_in_slices(predict, sanitize_text(text), "double")


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add `score` and `predicted`, which is 1 if the score is at least `min_score` and 0 otherwise.

    Each row, including duplicates, is scored from its `text` alone, without a shuffle. Null and
    blank texts score 0. Existing columns with these two names are replaced.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text scores at least `min_score`, leaving the schema unchanged."""
    return docs.filter(model.score("text") >= min_score)


def fit_quality(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Fit a model for the binary `quality` label on the features of at most `max_examples` texts.

    Examples are deduplicated, and rows with a null label are ignored. A model trained without
    low-quality examples accepts every text that has words.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return as_list_array(
            np.full(len(texts), len(FEATURES)), extract_text_features(texts).ravel()
        )

    features = apply_in_slices(featurize, sanitize_text("text"), "array<double>").alias(
        "values"
    )
    labelled_df = examples.dropna(subset="quality").select(
        features, F.col("quality").cast("int")
    )
    sample = collect_sample(labelled_df.distinct(), max_examples)
    matrix = pc.list_flatten(sample["values"]).to_numpy().reshape(-1, len(FEATURES))
    return QualityModel(fit_additive(matrix, sample["quality"].to_numpy()))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` for each text."""
    words = Pieces.of(pc.utf8_split_whitespace(texts))
    lines = Pieces.of(pc.split_pattern(texts, "\n"))
    text_indices, codes, counts = words.tally()

    def sum_by_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts))

    def sum_over_words(word_values: np.ndarray | pa.Array) -> np.ndarray:
        return sum_by_text(text_indices, np.asarray(word_values)[codes] * counts)

    lengths = pc.utf8_length(words.distinct).to_numpy()
    max_word_frequency = np.zeros(len(texts), counts.dtype)
    np.maximum.at(max_word_frequency, text_indices, counts)
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    trigram_text_indices, _, trigram_counts = count_pairs(*_encode_trigrams(words))
    totals = {
        "word_length": sum_over_words(lengths),
        "short_words": sum_over_words(lengths <= 3),
        "long_words": sum_over_words(lengths > 20),
        "distinct_words": sum_by_text(text_indices),
        "commonest_word": max_word_frequency,
        "doubled_words": sum_by_text(words.owners[1:], repeats_previous),
        "repeated_trigrams": sum_by_text(trigram_text_indices, trigram_counts - 1),
    }
    for word_class, pattern in WORD_PATTERNS.items():
        totals[word_class] = sum_over_words(
            pc.match_substring_regex(words.distinct, pattern)
        )

    num_words = sum_by_text(words.owners)
    num_lines = np.maximum(sum_by_text(lines.owners), 1)
    line_text_indices, _, line_counts = lines.tally()
    features = {
        name: total / np.maximum(num_words, 1) for name, total in totals.items()
    }
    features["log_words"] = np.log1p(num_words)
    features["log_words_per_line"] = np.log1p(num_words / num_lines)
    features["repeated_lines"] = (
        sum_by_text(line_text_indices, line_counts - 1) / num_lines
    )
    return np.column_stack([features[name] for name in FEATURES])


def _encode_trigrams(words: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the word trigrams, returning the text index and code of each."""
    in_same_text = words.owners[2:] == words.owners[:-2]
    codes = words.codes[:-2][in_same_text]
    for next_codes in (words.codes[1:-1], words.codes[2:]):
        packed_codes = codes.astype(np.int64) << 32 | next_codes[in_same_text]
        codes = pc.dictionary_encode(packed_codes).indices.to_numpy()
    return words.owners[2:][in_same_text], codes
