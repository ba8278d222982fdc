"""Text encoding with a `tokenizers` file whose tokens never span whitespace."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tagtide.llm.batches import (
    EncodingCache,
    apply_in_slices,
    encode_distinct_pieces,
    cache_per_worker,
    sanitize_text,
)
from tagtide.llm.byte_bpe import pack_id_slices, pack_ids

_VALIDATION_TEXT = "One  word,\nthen 2 more"
_WORDS_PER_CALL = 256


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode words in space-joined batches for speed, then split the ids per word by offset."""
    encoded = []
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(" ".join(batch), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in batch])
        token_starts = [start for start, _ in encoding.offsets]
        encoded += pack_id_slices(
            encoding.ids, np.searchsorted(token_starts, word_ends)
        )
    return encoded


class WordTokenizer:
    """Column tokenizer that produces the same ids as running `tokenizers` on the full text.

    Because tokens never span whitespace, each worker encodes each distinct word once and caches
    the result. The file is read on the submitting machine and broadcast. No special tokens are
    added; with `split_special_tokens`, special token strings in the input are treated as
    ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: Path | str, split_special_tokens: bool = False
    ):
        def load_tokenizer(tokenizer_json: str) -> Tokenizer:
            tokenizer = Tokenizer.from_str(tokenizer_json)
            tokenizer.no_padding()
            tokenizer.no_truncation()
            tokenizer.encode_special_tokens = split_special_tokens
            return tokenizer

        tokenizer_json = Path(path).read_text(encoding="utf-8")
        local_tokenizer = load_tokenizer(tokenizer_json)
        full_text_ids = pack_ids(
            local_tokenizer.encode(_VALIDATION_TEXT, add_special_tokens=False).ids
        )
        per_word_ids = [
            ids
            for word in _VALIDATION_TEXT.split()
            for ids in _encode_words(local_tokenizer, [word])
        ]
        if full_text_ids != b"".join(per_word_ids) or per_word_ids != _encode_words(
            local_tokenizer, _VALIDATION_TEXT.split()
        ):
            raise ValueError(
                f"The tokens of {path} depend on white space; use ByteBpe instead."
            )
        self._memo = cache_per_worker(
            spark,
            lambda serialized: EncodingCache(
                partial(_encode_words, load_tokenizer(serialized))
            ),
            tokenizer_json,
        )

    def encode(self, text: Column | str) -> Column:
        """Return the packed token ids of `text`. Null or blank text produces no ids."""
        get_cache = self._memo

        def encode_batch(texts: pa.Array) -> pa.Array:
            return encode_distinct_pieces(
                pc.ascii_split_whitespace(texts), get_cache().look_up
            )

        return apply_in_slices(encode_batch, sanitize_text(text), "binary")
