"""Encode a task's texts as token ids using a serialised `tokenizers` definition.

The library spends most of its time on normalisation and pre-tokenization. A tokenizer that lowercases and discards
whitespace handles words independently, so each distinct word is tokenized once and plain words are passed directly
to the model. A probe text determines whether this fast path applies. Other tokenizers encode each text in full.
"""

import re
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from frostline.llm.text import (
    WHITESPACE,
    CachedMap,
    to_binary_array,
    split_chunks,
    get_bytes_and_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Latin and Cyrillic letters whose normalisation and pre-tokenization do not depend on adjacent characters.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+")
_NORMALISATION_TABLE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE)).lower()
_PROBE_TEXT = " It's  Two\n\nlines,\t4.2 \r\x0b\x0cÉtés. WORDS.,! unheardof "


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode`, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.by_word = False
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            return

        def normalise_letter(letter: str) -> str:
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            return "".join(part for part, _ in parts)

        letters = filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(ord("я") + 1)))
        self._spellings = {ord(" "): None} | {
            ord(letter): normalise_letter(letter) for letter in letters
        }
        self._reserved = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        punctuation = set(string.punctuation.encode()).difference(*self._reserved)
        self._word_ends = np.zeros((256, 256), bool)
        self._word_ends[:, list(WHITESPACE)] = True
        self._word_ends[
            np.ix_(list(string.ascii_letters.encode()), list(punctuation))
        ] = True
        self._known_words = CachedMap(self._encode_words, pa.binary())
        probe = pa.array([_PROBE_TEXT])
        self.by_word = np.array_equal(
            self._word_by_word(probe)[0], self._text_by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        data, offsets = (
            self._word_by_word(texts) if self.by_word else self._text_by_text(texts)
        )
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _text_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return get_bytes_and_offsets(
            pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(texts)
        normalised = data.tobytes().translate(_NORMALISATION_TABLE)
        # Added tokens are matched before lowercasing, so lowercasing here could create or remove a match.
        if not any(token in normalised for token in self._reserved):
            texts = to_binary_array(np.frombuffer(normalised, np.uint8), offsets)
        words, word_offsets = split_chunks(texts, self._word_ends)
        data, offsets = get_bytes_and_offsets(self._known_words(words))
        return data, offsets[word_offsets]

    def _encode_text(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        is_plain = _PLAIN_WORD_PATTERN.fullmatch
        translation_table = self._spellings
        for word in words:
            if is_plain(word):
                yield _pack_ids(
                    [token.id for token in tokenize(word.translate(translation_table))]
                )
            else:
                yield self._encode_text(word)
