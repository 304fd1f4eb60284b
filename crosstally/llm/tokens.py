"""Batch tokenization using a `tokenizers` vocabulary file."""

import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crosstally.llm.arrays import (
    sizes_to_offsets,
    split_bytes,
    concat_bytes,
    iter_slices_by_bytes,
    split_words,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"
MAX_CACHED_WORDS = 800_000

_BYTES_PER_CALL = 2**14
_TRAILING_PUNCTUATION = ".,;:!?"
# Lowercase Latin, Greek and Cyrillic letters, which are classified alike in all Unicode versions.
_ENDS_IN_LETTER_PATTERN = "[a-zß-öø-ÿά-ώа-џ]$"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Encoder:
    """A serializable tokenizer. The vocabulary file is read only where the encoder is constructed.

    Set `by_word` if the tokenizer drops whitespace and splits letters from punctuation, so that a
    text's ids are the concatenated ids of its words and punctuation. Each worker then caches the
    ids of the first `max_known_words` distinct words it sees, which avoids most of the work without
    changing the output.
    """

    def __init__(
        self,
        path: str | Path,
        by_word: bool = False,
        max_known_words: int = MAX_CACHED_WORDS,
    ):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.by_word = by_word
        self.max_known_words = max_known_words
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    @classmethod
    def default(cls, directory: str | None = None) -> "Encoder":
        """Load the word-level BPE vocabulary from `directory`, defaulting to `$TOKENIZER_DIR`."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            by_word=True,
        )

    def share(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the encoder and return a getter for the worker's copy, reused across tasks.

        The broadcast is as large as the vocabulary file.
        """
        broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(self)})

        def get_worker_encoder() -> Encoder:
            if "copy" not in broadcast.value:
                broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
            return broadcast.value["copy"]

        return get_worker_encoder

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids without adding special tokens. Texts must not be null."""
        if not self.by_word:
            return _encode_in_slices(texts, self._encode_each)
        words, text_offsets = _split_trailing_punctuation(
            *split_words(texts.cast(pa.string()))
        )
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(dict_encoded.dictionary[n_cached:])]
        )
        self._known_words = dict_encoded.dictionary[: self.max_known_words]
        self._known_ids = ids[: self.max_known_words]
        ids_per_word = ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(text_offsets), ids_per_word.values
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        word_end_ids = [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self._ids_of(texts), _TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(False)
        alpha_ids = _encode_in_slices(words.filter(is_alpha), self._encode_together)
        other_ids = _encode_in_slices(words.filter(~is_alpha), self._encode_each)
        indices = (
            np.where(is_alpha, is_alpha.cumsum(), len(alpha_ids) + (~is_alpha).cumsum())
            - 1
        )
        return pa.concat_arrays([alpha_ids, other_ids]).take(indices)

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode the words as a single text for speed, then split the ids at end-of-word tokens.

        Falls back to `_encode_each` if the number of end-of-word tokens differs from the word count.
        """
        ids = np.array(self._ids_of([" ".join(words)])[0], np.int32)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)


def _split_trailing_punctuation(
    words: pa.Array, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split punctuation after a word's last letter into a separate word to reduce cardinality."""
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    lengths, stem_lengths = (
        pc.binary_length(array).to_numpy() for array in (words, stems)
    )
    split_indices = np.flatnonzero(stem_lengths < lengths)
    split_indices = split_indices[
        pc.match_substring_regex(
            stems.take(split_indices), _ENDS_IN_LETTER_PATTERN
        ).to_numpy(False)
    ]
    byte_offsets = sizes_to_offsets(lengths)
    byte_offsets = np.insert(
        byte_offsets,
        split_indices + 1,
        byte_offsets[split_indices] + stem_lengths[split_indices],
    )
    pre_tokens = split_bytes(concat_bytes(words), byte_offsets).view(pa.string())
    return pre_tokens, text_offsets + np.searchsorted(split_indices, text_offsets)


def _encode_in_slices(
    texts: pa.Array, encode: Callable[[list[str]], pa.ListArray]
) -> pa.ListArray:
    chunks = [
        encode(texts[batch_slice].to_pylist())
        for batch_slice in iter_slices_by_bytes(texts, _BYTES_PER_CALL)
    ]
    return pa.chunked_array(chunks, _TOKEN_IDS_TYPE).combine_chunks()
