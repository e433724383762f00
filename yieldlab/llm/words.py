"""Whitespace tokenization, as column expressions and as vectorized batch operations in a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, sha2, unhex

from yieldlab.llm.arrays import (
    GOLDEN_RATIO,
    from_bytes_and_offsets,
    hash_bytes,
    mix64,
    to_bytes_and_offsets,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def split_words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def encode_utf8(text: Column) -> Column:
    """Encode text as UTF-8, returning empty bytes for null."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest, used as the key to join results back to all rows with the text."""
    return unhex(sha2(encode_utf8(text), 256))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split the texts into words, lowercasing ASCII letters first if ``lower`` is set."""
        data, text_offsets = to_bytes_and_offsets(texts)
        # Pad the buffer so that an eight-byte read from the start of any word stays in bounds.
        data = np.concatenate([data, np.full(8, SPACE, np.uint8)])
        if lower:
            data += (data - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))
        is_word_byte = (data != SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.append(False, is_word_byte[1:] & is_word_byte[:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word)
        ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, determined solely by the word's full contents."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts

        def read_block(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offset, 8)]
            return uint64_view[self.starts[word_indices] + offset] & mask

        hashes = mix64(
            read_block(slice(None), 0) + lengths.view(np.uint64) * GOLDEN_RATIO
        )
        for offset in range(8, _LONG_WORD_BYTES, 8):
            active_indices = np.flatnonzero(lengths > offset)
            hashes[active_indices] = mix64(
                hashes[active_indices] + read_block(active_indices, offset)
            )
        for index in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            hashes[index] = hash_bytes(self.data[self.starts[index] : self.ends[index]])
        return hashes

    def spelled(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of the selected words, or of all words by default."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        words_and_gaps = from_bytes_and_offsets(self.data, offsets)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)[selection])

    def numbered(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the selected words and return their ids and the vocabulary."""
        encoded = self.spelled(selection).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
