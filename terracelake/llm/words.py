"""Vectorized tokenization of text batches into flat arrays, avoiding a Python object per token."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedBatch:
    """A batch of texts split on ASCII ``separators``, with ASCII letters lowercased. Null texts have no tokens.

    Tokens are indexed across the whole batch; text ``i`` spans the token range ``bounds[i]:bounds[i + 1]``.
    ``starts`` and ``text_starts`` are byte offsets into ``utf8``, and ``codes`` are indices into ``vocabulary``.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.utf8 = b"\n".join([b"", *encoded, b""])
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        normalized = self.utf8.translate(
            bytes.maketrans(separators, b" " * len(separators)).lower()
        )
        in_token = np.frombuffer(normalized, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        self.starts = boundaries[::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        offsets = np.concatenate([[0], np.cumsum(boundaries[1::2] - self.starts)])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(normalized.translate(None, b" ")),
        ]
        dict_array = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        self.vocabulary = dict_array.dictionary
        self.codes = dict_array.indices.to_numpy()

    def __len__(self) -> int:
        return len(self.codes)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of tokens from each token (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token."""
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.codes]

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram starting at each token, truncated at the end of its text."""
        ngrams = self.hashes.copy()
        for offset in range(1, n):
            extended = mix_hashes(ngrams[:-offset]) + self.hashes[offset:]
            np.copyto(
                ngrams[:-offset], extended, where=self.remaining[:-offset] > offset
            )
        return ngrams

    def shingle_sets(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's sorted, distinct n-gram hashes, and the offsets delimiting each text.

        A text with fewer than ``n`` tokens uses its full token sequence as a single shingle.
        """
        is_shingle = self.remaining >= np.minimum(self.counts, n)[self.owners]
        shingles = self.gram_hashes(n)[is_shingle]
        doc_indices = self.owners[is_shingle]
        bounds = np.searchsorted(doc_indices, np.arange(len(self.bounds)))
        for start, stop in zip(bounds, bounds[1:]):
            shingles[start:stop].sort()
        is_distinct = np.ones(len(shingles), bool)
        is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        return shingles[is_distinct], np.searchsorted(
            doc_indices[is_distinct], np.arange(len(self.bounds))
        )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit hashes."""
    product = hashes * _ODD_MULTIPLIER
    return product ^ (product >> np.uint64(32))
