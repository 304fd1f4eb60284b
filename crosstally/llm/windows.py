"""Sliding word windows (n-grams) over a block of documents processed by a single task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from crosstally.llm.arrays import (
    sizes_to_offsets,
    iter_cache_sized_slices,
    split_bytes,
    concat_bytes,
    mix_bits,
)

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class DocumentBlock:
    """A block of documents sorted by ID, with windows indexed in the same order.

    Words are stored as byte offsets into the concatenated texts. Only the words needed for a
    digest are extracted.
    """

    def __init__(self, documents: pa.Table, window_words: int):
        sorted_docs = documents.sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.doc_ids = sorted_docs["doc_id"].combine_chunks()
        self.window_words = window_words

        # Pad with spaces to terminate each text's last word and allow an 8-byte read at any word start.
        texts = sorted_docs["text"].cast(pa.string())
        padded = pc.binary_join_element_wise(texts, "", " " * 8).combine_chunks()
        self._bytes = concat_bytes(padded)
        text_offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy()).astype(
            np.int32
        )
        self._text_starts = text_offsets[:-1]
        self._text_ends = text_offsets[1:] - 8
        self._edges = _find_word_boundaries(self._bytes)
        self._word_bounds = np.searchsorted(self._edges, text_offsets) // 2
        self._n_words = np.diff(self._word_bounds)
        self._window_bounds = sizes_to_offsets(
            np.maximum(self._n_words - window_words + 1, 0)
        )

    def rough_hashes(self) -> np.ndarray:
        """Return a cheap hash of each window, ignoring the middle of words longer than 16 bytes."""
        starts, ends = self._edges[::2], self._edges[1::2]
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        hashes = self._roll(
            len(starts),
            lambda chunk: _hash_word_ends(uint64_view, starts[chunk], ends[chunk]),
        )
        n_windows = np.diff(self._window_bounds)
        return np.delete(
            hashes,
            _concat_ranges(self._word_bounds[:-1] + n_windows, self._word_bounds[1:]),
        )

    def digests(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's 128-bit digest as two 64-bit halves. `window_ids` must be ascending."""
        _, starts, ends = self._covered(window_ids)
        words = (
            split_bytes(self._bytes, self._edges)
            if len(window_ids)
            else pa.array([], pa.binary())
        )
        encoded = words.take(2 * _concat_ranges(starts, ends)).dictionary_encode()
        hashes = b"".join(map(xxh3_128_digest, encoded.dictionary.to_numpy(False)))
        codes = encoded.indices.to_numpy()
        steps = np.minimum(np.diff(self._first_words(window_ids)), self.window_words)
        window_starts = sizes_to_offsets(steps)[: len(window_ids)]

        def hash_windows(word_hashes: np.ndarray) -> np.ndarray:
            return self._roll(len(codes), lambda chunk: word_hashes.take(codes[chunk]))[
                window_starts
            ]

        return tuple(
            map(hash_windows, np.frombuffer(hashes, "<u8").reshape(-1, 2).T.copy())
        )

    def owners(self, window_ids: np.ndarray) -> np.ndarray:
        """Return each window's document index within the block. `window_ids` must be ascending."""
        counts = np.diff(np.searchsorted(window_ids, self._window_bounds))
        return np.repeat(np.arange(len(counts)), counts)

    def without(self, window_ids: np.ndarray) -> pa.Table:
        """Return the documents with all words covered by the given windows removed."""
        doc_indices, starts, ends = self._covered(np.sort(window_ids).astype(np.int64))
        span_offsets = np.searchsorted(doc_indices, np.arange(len(self._word_bounds)))
        spans = pa.StructArray.from_arrays(
            [starts - self._word_bounds[doc_indices], ends - starts],
            ["start", "length"],
        )

        # Each removed byte range extends to the next word, or to the end of its text.
        cut_starts = self._edges[2 * starts]
        cut_ends = self._text_ends[doc_indices]
        has_next = ends < self._word_bounds[doc_indices + 1]
        cut_ends[has_next] = self._edges[2 * ends[has_next]]
        boundaries = np.sort(
            np.concatenate([self._text_starts, cut_starts, cut_ends, self._text_ends])
        )
        retained = split_bytes(self._bytes, boundaries).take(
            np.arange(0, len(boundaries), 2)
        )
        n_cut_bytes = np.diff(sizes_to_offsets(cut_ends - cut_starts)[span_offsets])
        texts = split_bytes(
            concat_bytes(retained),
            sizes_to_offsets(self._text_ends - self._text_starts - n_cut_bytes),
        )
        columns = {
            "doc_id": self.doc_ids,
            "n_words": self._n_words,
            "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
            "removed": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans, _SPANS_TYPE
            ),
            "text": texts.view(pa.string()),
        }
        return pa.table(columns)

    def _roll(
        self, n_words: int, hash_words: Callable[[slice], np.ndarray]
    ) -> np.ndarray:
        """Combine word hashes into a hash of the window starting at each word by doubling the span."""
        window_hashes = np.zeros(n_words, np.uint64)
        for chunk in iter_cache_sized_slices(window_hashes):
            hashes = hash_words(slice(chunk.start, chunk.stop + self.window_words - 1))
            span = 1
            while step := min(span, self.window_words - span):
                hashes = mix_bits(hashes[:-step] + np.uint64(span)) + hashes[step:]
                span += step
            window_hashes[chunk][: len(hashes)] = hashes
        return window_hashes

    def _first_words(self, window_ids: np.ndarray) -> np.ndarray:
        return (
            window_ids
            + (self._word_bounds - self._window_bounds)[self.owners(window_ids)]
        )

    def _covered(
        self, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge ascending windows into word spans and return each span's document index, start and end."""
        doc_indices = self.owners(window_ids)
        starts = self._first_words(window_ids)
        is_boundary = np.ones(len(window_ids) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > self.window_words) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        return (
            doc_indices[is_first],
            starts[is_first],
            starts[is_last] + self.window_words,
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return alternating word start and end byte offsets. `data` must end in whitespace."""
    boundaries, prev_is_space = [], True
    for chunk in iter_cache_sized_slices(data):
        is_space = (data[chunk] == 0x20) | (data[chunk] >= 0x09) & (data[chunk] <= 0x0D)
        transitions = np.flatnonzero(np.diff(is_space, prepend=prev_is_space))
        boundaries.append(transitions.astype(np.int32) + chunk.start)
        prev_is_space = is_space[-1]
    return np.concatenate(boundaries)


def _hash_word_ends(
    uint64_view: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last 8 bytes. `uint64_view` holds the 8 bytes at every byte offset."""
    lengths = ends - starts
    hashes = uint64_view[starts.astype(np.intp)] & _BYTE_PREFIX_MASKS.take(
        lengths, mode="clip"
    )
    long_words = np.flatnonzero(lengths > 8)
    suffixes = uint64_view[ends[long_words].astype(np.intp) - 8] + lengths[
        long_words
    ].astype(np.uint64)
    hashes[long_words] += mix_bits(suffixes)
    return mix_bits(hashes)


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, end) into one array."""
    offsets = sizes_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
