"""Dense features for toxicity classification. Most are normalised by text length."""

import re
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.tasks import to_numpy_mask, to_list_array, lengths_to_offsets
from tillroll.llm.words import Words, count_characters, hash_strings

# Thresholds on term strength, which ranges from 0 (corpus base rate) to 1 (certain to be toxic).
STRENGTHS = (0.2, 0.33, 0.5, 0.7, 0.85)
STEM_LENGTH = 5
PROXIMITY_WINDOW = 4

# Cap on the hit count: one hit may be noise, but beyond a few it adds no signal over hit density.
_REPEAT_THRESHOLD = 3

# Second-person forms in English, French, German and Spanish.
SECOND_PERSON = (
    *("you", "you're", "your", "yours", "yourself", "u", "ur"),
    *("tu", "toi", "ton", "tes", "vous", "votre", "vos"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tú", "tus", "usted", "ustedes", "vosotros", "eres"),
)

# Maps digits and symbols to the letters they resemble.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_STRIP_CHARS = string.punctuation + "«»“”‘’„¡¿…"
_ELONGATION_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = rf"\pL[013457@$!.*_-]|[013457]\pL|{_ELONGATION_PATTERN}"


@dataclass(frozen=True)
class Terms:
    """The words of a batch of texts, with the vocabulary lower-cased, trimmed and deobfuscated."""

    words: Words
    plain: pa.Array
    is_disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Split and normalise texts so that ``1d10t``, ``i.d.i.o.t`` and ``IDIOOOT!`` all match."""
        words = Words.of(texts)
        normalised = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _STRIP_CHARS)
        is_obfuscated = pc.match_substring_regex(normalised, _OBFUSCATION_PATTERN)
        deobfuscated = pa.array(
            map(_deobfuscate, normalised.filter(is_obfuscated).to_pylist()),
            normalised.type,
        )
        normalised = pc.replace_with_mask(normalised, is_obfuscated, deobfuscated)
        return cls(words, normalised, to_numpy_mask(is_obfuscated))

    def hashes(self) -> list[np.ndarray]:
        """Return the whole-word hash and the stem hash of each vocabulary entry."""
        stems = pc.utf8_slice_codeunits(self.plain, 0, STEM_LENGTH).dictionary_encode()
        stem_hashes = ~hash_strings(stems.dictionary)[stems.indices.to_numpy()]
        return [hash_strings(self.plain).view(np.int64), stem_hashes.view(np.int64)]

    def per_text(self) -> list[pa.Array]:
        """Return the distinct word hashes and distinct stem hashes of each text."""
        distinct_terms = (self.words.distinct(hashes) for hashes in self.hashes())
        return [
            to_list_array(
                terms,
                lengths_to_offsets(np.bincount(text_ids, minlength=self.words.texts)),
            )
            for text_ids, terms, _ in distinct_terms
        ]


class Lexicon:
    """A mapping from the hashes of toxicity-associated terms to their strengths."""

    def __init__(self, strengths: Mapping[int, float]):
        self._terms = pd.Index(np.fromiter(strengths, np.int64))
        self._strengths = np.array([*strengths.values(), 0.0])

    def items(self) -> list[tuple[int, float]]:
        """Return (term hash, strength) pairs."""
        return list(
            zip(self._terms.tolist(), self._strengths[:-1].tolist(), strict=True)
        )

    def features(self, terms: Terms) -> np.ndarray:
        """Return a feature matrix with one row per text.

        Features cover lexicon hits, second-person forms, all-caps, punctuation and obfuscation.
        """
        words = terms.words
        vocabulary = terms.words.vocabulary
        word_strength, stem_strength = (
            self._strengths[self._terms.get_indexer(h)] for h in terms.hashes()
        )
        strength = np.maximum(word_strength, stem_strength)
        hits = np.flatnonzero((strength >= STRENGTHS[0])[words.codes])
        hit_codes = words.codes[hits]
        is_second_person = to_numpy_mask(pc.is_in(terms.plain, pa.array(SECOND_PERSON)))
        second_person_positions = np.flatnonzero(is_second_person[words.codes])
        is_long = pc.utf8_length(vocabulary).to_numpy() > 2
        is_all_caps = is_long & to_numpy_mask(pc.utf8_is_upper(vocabulary))
        counts = [
            *(
                words.count(hits[strengths[hit_codes] >= threshold])
                for strengths in (word_strength, strength)
                for threshold in STRENGTHS
            ),
            words.count(second_person_positions),
            words.count(hits[_is_near(hits, second_person_positions, words.owners)]),
            words.total(is_all_caps),
            words.total(count_characters(vocabulary, "!?")),
            words.total(count_characters(vocabulary, string.punctuation)),
            words.total(terms.is_disguised),
            words.count(hits[terms.is_disguised[hit_codes]]),
        ]
        max_strength = np.zeros(words.texts)
        np.maximum.at(max_strength, words.owners[hits], strength[hit_codes])
        rates = np.column_stack(counts) / np.maximum(words.count(), 1)[:, None]
        return np.column_stack(
            [rates, max_strength, np.minimum(words.count(hits), _REPEAT_THRESHOLD)]
        )


def _deobfuscate(word: str) -> str:
    letters = re.sub(r"[.*_-]", "", word.translate(_LEETSPEAK_TABLE))
    return re.sub(r"(.)\1{2,}", r"\1", letters)


def _is_near(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Flag the positions within ``PROXIMITY_WINDOW`` words of a target in the same text."""
    # Offset each text so that the proximity window never crosses a text boundary.
    positions, targets = (
        idx + PROXIMITY_WINDOW * text_ids[idx] for idx in (positions, targets)
    )
    window_start = np.searchsorted(targets, positions - PROXIMITY_WINDOW)
    return window_start < np.searchsorted(
        targets, positions + PROXIMITY_WINDOW, "right"
    )
