"""Batch tokenisation that deduplicates pre-tokens and encodes only the distinct ones."""

import os
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.tasks import to_binary_array, lengths_to_offsets, flatten_bytes

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

MAX_CACHE_BYTES = 48 << 20
_MAX_WORD_LENGTH = 64
_CHUNK_SIZE = 4096

# Most tokenizers start a new token where one of these follows a letter.
_PUNCTUATION = '!"#$%&()*,./:;?'
# Covers each kind of word separator. It must encode to the same ids whole and as pre-tokens.
_PROBE_TEXT = (
    "It's one,  two.\n\nThree \t4\u00a0 five   \r\n caf\u00e9 e\u0301 \u0301! "
)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PreTokens:
    """Texts split at boundaries no token can span: before whitespace or punctuation after a word.

    Attributes:
        strings: the pre-tokens of all texts, flattened into one array.
        ids: the token ids of each pre-token, packed as bytes.
        offsets: the index of each text's first pre-token, followed by the total pre-token count.
    """

    strings: pa.Array
    ids: pa.Array
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the character count and token count of each pre-token."""
        token_counts = pc.binary_length(self.ids).to_numpy() // TOKEN_ID_DTYPE.itemsize
        return np.column_stack([pc.utf8_length(self.strings).to_numpy(), token_counts])

    def token_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        data, offsets = flatten_bytes(self.ids)
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[self.offsets] // TOKEN_ID_DTYPE.itemsize,
        )


class Encoder:
    """A tokenizer loaded from a ``tokenizers`` file, with a bounded cache of encoded pre-tokens.

    Raises:
        ValueError: if a token can span the boundary between a word and the following whitespace.
    """

    def __init__(self, path: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.table(
            {"string": pa.array([], pa.string()), "ids": _pack_token_ids([])}
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                *added_tokens,
                *(f"so{char}on{char}{char}" for char in _PUNCTUATION),
            ]
        )
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        for punctuation in (_PUNCTUATION, ""):
            self._marks = punctuation
            if self.encode(pa.array([probe])).token_ids()[0].tolist() == expected_ids:
                return
        raise ValueError(f"{path} does not start a new token where white space starts")

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> PreTokens:
        """Encode texts without special tokens. A null text has no tokens."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for boundaries in (
            text_offsets,
            _find_whitespace_starts(data),
            _find_punctuation_after_letters(data, self._marks),
        ):
            is_boundary[boundaries] = True
        boundaries = np.flatnonzero(is_boundary)
        strings = to_binary_array(data, boundaries).view(pa.string())
        dict_encoded = strings.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return PreTokens(strings, ids, np.searchsorted(boundaries, text_offsets))

    def _ids_of(self, strings: pa.Array) -> pa.Array:
        hit_indices = pc.index_in(self._known["string"], strings)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null()
        is_miss = np.ones(len(strings), bool)
        is_miss[hit_indices.to_numpy()] = False
        misses = strings.filter(is_miss)
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = (
            encode(misses[i : i + _CHUNK_SIZE].tolist())
            for i in range(0, len(misses), _CHUNK_SIZE)
        )
        new_ids = _pack_token_ids(
            [encoding.ids for encoding in chain.from_iterable(encodings)]
        )
        self._remember(pa.table([misses, new_ids], schema=self._known.schema))
        order = np.empty(len(strings), np.int64)
        order[np.concatenate([hit_indices.to_numpy(), np.flatnonzero(is_miss)])] = (
            np.arange(len(strings))
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _remember(self, encoded: pa.Table) -> None:
        """Cache short pre-tokens if they fit. Common words appear early, so nothing is evicted."""
        words = encoded.filter(
            pc.less_equal(pc.binary_length(encoded["string"]), _MAX_WORD_LENGTH)
        )
        if len(words) and self._known.nbytes + words.nbytes <= MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, words]).combine_chunks()


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """Return a cached encoder shared by all tasks in this worker process."""
    return Encoder(path)


def _pack_token_ids(ids: list[list[int]]) -> pa.Array:
    flat = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)
    return to_binary_array(flat, lengths_to_offsets(list(map(len, ids)))).cast(
        pa.large_binary()
    )


def _find_punctuation_after_letters(data: np.ndarray, punctuation: str) -> np.ndarray:
    """Return the positions of ``punctuation`` characters that follow an ASCII letter.

    All characters in ``punctuation`` must sort before ``A``.
    """
    positions = 1 + np.flatnonzero((data[1:] > 0x20) & (data[1:] < ord("A")))
    prev_lower = data[positions - 1] | 0x20
    follows_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return positions[
        follows_letter & np.isin(data[positions], list(punctuation.encode()))
    ]


def _find_whitespace_starts(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces and newlines that follow a known non-whitespace character.

    Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    """
    positions = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1, prev2, prev3 = (data[np.maximum(positions - lag, 0)] for lag in (1, 2, 3))
    return positions[
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]
