"""Batch tokenization of texts using a ``tokenizers`` definition file."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from candlemill.llm.batches import binary_array, flatten_binary

_CACHE_BYTES = 20 << 20
_WORDS_PER_CALL = 500
# Covers the UTF-8 lead byte of every whitespace character.
_WHITE_SPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class CachingTokenizer:
    """A tokenizer that caches frequent words and matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE never merges across the space before a word, into the punctuation after it, or across a single
    newline. Texts can therefore be split at those boundaries and each word looked up in the cache. Other tokenizer
    types receive unsplit texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        in_added_token = _build_byte_mask(
            "".join(token.content for token in added_tokens).encode()
        )
        self._may_cut = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not in_added_token[list(b" \n")].any()
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self._starts_word = ~_build_byte_mask(
            _WHITE_SPACE_LEAD_BYTES
            + b"".join(token.content.encode()[:1] for token in added_tokens)
        )
        self._ends_word = _build_byte_mask(
            (string.ascii_letters + string.digits).encode()
        )
        self._is_mark = _build_byte_mask(string.punctuation.encode()) & ~in_added_token
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, text_offsets = flatten_binary(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int32)
        is_boundary = (
            self._safe_cuts(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        inner = data[1:-1]
        spaces, newlines, punctuation = (
            1 + np.flatnonzero(mask)
            for mask in (inner == 32, inner == 10, self._is_mark[inner])
        )
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[punctuation] = self._ends_word[data[punctuation - 1]]
        newlines = newlines[
            (self._ends_word | self._is_mark)[data[newlines - 1]]
            & self._starts_word[data[newlines + 1]]
        ]
        is_boundary[newlines] = is_boundary[newlines + 1] = True
        return is_boundary

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        batch_size = _WORDS_PER_CALL if self._may_cut else 1
        encoded = (
            self._encode(new_words.slice(start, batch_size))
            for start in range(0, len(new_words), batch_size)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *encoded])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Evict the least frequently used third of the cache, oldest entries first on ties.
            retained = np.sort(
                np.argsort(self._uses, kind="stable")[len(self._uses) // 3 + 1 :]
            )
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )
        return ids

    def _encode(self, words: pa.Array) -> pa.ListArray:
        # Unlike batch encoding, pre-tokenized input returns a single encoding and starts no extra threads in the task.
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
