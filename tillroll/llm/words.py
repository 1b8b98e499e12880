"""Vectorised word tokenisation. Word-level properties are computed once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillroll.llm.tasks import lengths_to_offsets, flatten_bytes, segment_sums


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace, in input order.

    Attributes:
        vocabulary: the distinct words.
        codes: for each word, its index in the vocabulary.
        owners: for each word, the index of its text.
        texts: the number of texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Null texts are treated as empty."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(np.int64)
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        text_indices = pc.list_parent_indices(tokens).to_numpy()
        return cls(
            encoded.dictionary, codes[is_word], text_indices[is_word], len(texts)
        )

    def count(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words in each text, optionally restricted to ``selection``."""
        return np.bincount(self.owners[selection], minlength=self.texts)

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum a count or flag, given per vocabulary entry, over the words of each text."""
        weights = np.asarray(vocab_values, np.float64)[self.codes]
        return np.bincount(self.owners, weights, self.texts).astype(np.int64)

    def distinct(
        self, vocab_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text value counts of a word property as (text indices, values, counts)."""
        value_codes, values = pd.factorize(vocab_values)
        stride = max(len(values), 1)
        keys, counts = np.unique(
            self.owners * stride + value_codes[self.codes], return_counts=True
        )
        return keys // stride, values[keys % stride], counts

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of each shingle of ``length`` words, and the per-text offsets.

        A shorter text yields one shingle, or none if it has no words.
        """
        hashes = hash_strings(self.vocabulary)[self.codes]
        counts = self.count()
        words_left = lengths_to_offsets(counts)[self.owners + 1] - np.arange(
            len(hashes)
        )
        shingle_hashes = hashes
        for offset in range(1, length):
            shingle_hashes = mix_hashes(shingle_hashes)
            shingle_hashes[:-offset] += hashes[offset:] * (
                words_left[:-offset] > offset
            )
        is_start = words_left >= np.minimum(counts, length)[self.owners]
        return mix_hashes(shingle_hashes[is_start]), lengths_to_offsets(
            self.count(is_start)
        )

    def in_repeated_triple(self) -> np.ndarray:
        """Flag each word that is part of a trigram occurring more than once in its text."""
        vocab_size = len(self.vocabulary)
        codes = self.codes
        starts = np.flatnonzero(self.owners[:-2] == self.owners[2:])
        bigrams, _ = pd.factorize(codes[starts] * vocab_size + codes[starts + 1])
        trigrams = (
            bigrams * vocab_size + codes[starts + 2]
        ) * self.texts + self.owners[starts]
        repeated_starts = starts[pd.Index(trigrams).duplicated(keep=False)]
        is_repeated = np.zeros(len(codes), bool)
        for offset in range(3):
            is_repeated[repeated_starts + offset] = True
        return is_repeated


def count_characters(strings: pa.Array, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each string."""
    is_target_byte = np.zeros(256, bool)
    is_target_byte[list(characters.encode("ascii"))] = True
    data, offsets = flatten_bytes(strings)
    return segment_sums(is_target_byte[data], offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)
