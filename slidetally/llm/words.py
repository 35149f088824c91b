"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slidetally.llm.arrays import bytes_array, offsets_of, segment_indices, segment_sums

# Word delimiters: space, tab, and line feed through carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes. Each ``seed`` gives an independent hash."""
    num_windows = max(len(hashes) - width + 1, 0)
    base = mix64(np.array([seed + 1], np.uint64))[0] | np.uint64(1)
    windows = hashes[:num_windows].copy()
    for step in range(1, width):
        windows *= base
        windows += hashes[step : step + num_windows]
    return mix64(windows)


class Words:
    """The whitespace-delimited words of ``texts``, in order. Null texts have no words.

    ``data`` concatenates all texts, each followed by one space, and ``borders`` holds their byte
    offsets. Word ``n`` is ``data[starts[n]:ends[n]]``, and ``offsets`` delimit each text's words.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        if isinstance(padded, pa.ChunkedArray):
            padded = padded.combine_chunks()
        self.borders = offsets_of(pc.binary_length(padded).to_numpy())
        self.data = np.frombuffer(padded.buffers()[2] or b"", np.uint8)[
            : self.borders[-1]
        ]
        self._inside = self.word_bytes(self.data)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.borders)
        self.counts = np.diff(self.offsets)

    @staticmethod
    def word_bytes(data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a word."""
        return (data != 0x20) & ((data < 0x09) | (data > 0x0D))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` words that fits within one text."""
        num_windows = max(len(self) - width + 1, 0)
        return np.flatnonzero(self.text_of[:num_windows] == self.text_of[width - 1 :])

    def letters(self) -> np.ndarray:
        """Return the concatenated bytes of all words, without delimiters."""
        return self.data[self._inside]

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        return bytes_array(
            self.letters(), offsets_of(self.ends - self.starts), pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            chunk_bytes = uint64_view[starts] << (64 - 8 * np.minimum(remaining, 8))
            return mix64(chunk_bytes ^ (remaining * _GOLDEN_RATIO_64))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        long_word_idx, chunk_idx = segment_indices(extra_chunk_counts)
        word_idx = long_words[long_word_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunk_hashes = hash_chunks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_words] += segment_sums(chunk_hashes, offsets_of(extra_chunk_counts))
        return hashes
