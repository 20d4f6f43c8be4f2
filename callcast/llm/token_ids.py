"""Encode batches of text as token ids, using a cache to tokenize each distinct word only once."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from callcast.llm.arrays import (
    cut,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    split_rows_by_size,
)
from callcast.llm.words import is_space

_MAX_CACHE_BYTES = 2**25
_ENCODE_CHUNK_BYTES = 2**12


class TextEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, with special tokens treated as text.

    A plain byte-level BPE always starts a new token at the last whitespace before a word and at punctuation after a
    letter. Texts are therefore split at those boundaries, and the token ids of each distinct segment are cached.
    Other tokenizer types encode each text without splitting.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._by_words = _is_plain_byte_level(json.loads(definition))
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        if not self._by_words:
            token_ids = self._one_by_one(texts)
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _is_space_before_word(data[:-1], data[1:])
        is_boundary[offsets[1:] - 1] = False
        is_boundary[1:-1] |= _in_byte_range(data[:-1], "a", "z") & _in_byte_range(
            data[1:], "!", "/"
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = cut(data, boundaries, pa.string()).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        n_cached = len(self._words)
        words = pa.concat_arrays([self._words, distinct_words]).dictionary_encode()
        self._words, self._ids = words.dictionary, pa.concat_arrays(
            [self._ids, self._ask(words.dictionary[n_cached:])]
        )
        return self._ids.take(words.indices[n_cached:])

    def _ask(self, words: pa.Array) -> pa.ListArray:
        """Tokenize ``words``, concatenating those with leading whitespace to save calls without changing their ids."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        joinable = (np.diff(offsets) > 1) & _is_space_before_word(
            data[starts], data[np.minimum(starts + 1, len(data) - 1)]
        )
        token_ids = pa.concat_arrays(
            [
                self._one_by_one(words.filter(~joinable)),
                self._joined(words.filter(joinable)),
            ]
        )
        return token_ids.take(np.argsort(np.argsort(joinable, kind="stable")))

    def _joined(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        chunk_starts = [
            chunk.start
            for chunk in split_rows_by_size(np.diff(offsets), _ENCODE_CHUNK_BYTES)
        ]
        ids = self._one_by_one(
            cut(data, offsets[[*chunk_starts, len(words)]], pa.string())
        ).values.to_numpy()
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(list(map(len, ids))),
        )


def _is_space_before_word(data: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of whitespace bytes whose next byte cannot start another whitespace character.

    Control bytes and four UTF-8 lead bytes (0xC2 and 0xE1-0xE3) are excluded because they may start whitespace.
    """
    return (
        is_space(data)
        & (next_bytes > 0x20)
        & (next_bytes != 0xC2)
        & ~_in_byte_range(next_bytes, "\xe1", "\xe3")
    )


def _in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and all(token["special"] for token in definition["added_tokens"])
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )
