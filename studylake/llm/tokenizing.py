"""Tokenize text using a `tokenizers` file, caching token ids to avoid re-encoding repeated words."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from studylake.llm.arrays import to_binary_array, to_flat_bytes

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ALPHANUMERIC = _byte_mask(bytes(code for code in range(128) if chr(code).isalnum()))
# Control characters, the space, and the UTF-8 leading bytes of all other whitespace.
_MAYBE_SPACE = _byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


class Encoder:
    """Caching encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer never merges across the whitespace before a word or the comma or
    period after one. Texts are split at those boundaries, and each word's ids go in a bounded cache.
    Whitespace before an added token merges as it would at the end of a text, so it is not split.
    Any other kind of tokenizer receives unsplit texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_between_words(json.loads(definition))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._starts_word = ~(
            _MAYBE_SPACE
            | _byte_mask(b"".join(token.content.encode()[:1] for token in added_tokens))
        )
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        content, text_offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            is_boundary[
                _find_word_boundaries(content, is_boundary, self._starts_word)
            ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(content, boundaries).dictionary_encode()
        encoded = pa.array(
            self._encode_words(words.dictionary.to_pylist()), pa.large_binary()
        )
        ids, word_offsets = to_flat_bytes(encoded.take(words.indices))
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._remembered.get, words))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            [encoding] = self._tokenizer.encode_batch_fast(
                [word.decode()], add_special_tokens=False
            )
            encoded[index] = np.array(encoding.ids, "<u4").tobytes()
            if (
                len(word) <= _MAX_CACHED_WORD_LENGTH
                and len(self._remembered) < _MAX_CACHED_WORDS
            ):
                self._remembered[word] = encoded[index]
        return encoded


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's single-threaded encoder, whose word cache persists across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def vocabulary_size(definition: str) -> int:
    """Return the tokenizer's largest token id plus one."""
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


def _find_word_boundaries(
    content: np.ndarray, is_text_start: np.ndarray, is_word_start: np.ndarray
) -> np.ndarray:
    spaces = np.flatnonzero(
        ((content == ord(" ")) | (content == ord("\n"))) & ~is_text_start[1:]
    )
    punctuation = (
        np.flatnonzero((content[1:] == ord(",")) | (content[1:] == ord("."))) + 1
    )
    return np.concatenate(
        [
            spaces[is_word_start[content[spaces + 1]]],
            punctuation[_ALPHANUMERIC[content[punctuation - 1]]],
        ]
    )


def _splits_between_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n,.")
            for token in definition.get("added_tokens", ())
        )
    )
