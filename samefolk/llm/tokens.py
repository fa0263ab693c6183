"""Token ids from a vocabulary file of the ``tokenizers`` library, inside a task."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Whitespace

TOKEN_ID_DTYPE = np.dtype("<u4")

_SENTENCE_ENDS = (".", "!", "?")
# The letters of ASCII and Latin-1.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = " ".join(
    [
        "A probe,\tof  2 lines:\r\nit's \x0b\x0c déjà vu.",
        *(f"a{letter}b" for letter in _LETTERS),
        *(f"Word{mark}{mark}" for mark in string.punctuation),
    ]
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encode_distinct(
    values: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    distinct = values.dictionary_encode()
    return encode(distinct.dictionary).take(distinct.indices)


def _encode_each(texts: pa.Array, ids_of: Callable[[str], list[int]]) -> pa.Array:
    ids, ends = array("I"), [0]
    for text in texts.to_numpy(zero_copy_only=False):
        ids.fromlist(ids_of(text))
        ends.append(len(ids))
    buffers = np.array(ends, np.int32) * TOKEN_ID_DTYPE.itemsize, np.array(
        ids, TOKEN_ID_DTYPE
    )
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )


class Encoder:
    """Gives the ids that the tokenizer gives, without adding special tokens.

    Some tokenizers drop white space, ignore case and part letters from punctuation. A probe finds
    that out, and then each distinct word is encoded only once, and plain words go straight to the
    tokenizer's model. That is many times faster. Other tokenizers get the whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level model knows a letter by the stand-ins of its bytes.
        split = (self._tokenizer.pre_tokenizer or Whitespace()).pre_tokenize_str
        self._spelling = {ord(letter): split(letter)[0][0] for letter in _LETTERS}
        probe = pa.array([_PROBE_TEXT])
        self.by_word = self._word_by_word(probe).equals(self._whole(probe))

        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        self._ends_sentence = np.zeros(max(vocabulary.values()) + 2, bool)
        for token, number in vocabulary.items():
            self._ends_sentence[number] = token.removesuffix(suffix).endswith(
                _SENTENCE_ENDS
            )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """The places after the tokens that end in a full stop, exclamation or question mark."""
        return np.flatnonzero(self._ends_sentence.take(ids, mode="clip")) + 1

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as an array of ``ID_TYPE``. A null text has none."""
        encode = self._word_by_word if self.by_word else self._whole
        return encode(texts.fill_null("")).to_pylist()

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return _encode_each(
            texts, lambda text: encode(text, add_special_tokens=False).ids
        )

    def _plain(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        spelling = self._spelling

        def ids_of(word: str) -> list[int]:
            return [
                t.id
                for t in tokenize(word if word.isascii() else word.translate(spelling))
            ]

        return _encode_each(words, ids_of)

    def _words(self, words: pa.Array) -> pa.Array:
        """A plain word is letters and perhaps punctuation after them. Others are all ``rest``."""
        rest = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(rest, string.punctuation), "")
        letters = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), ""
        )
        rest = pc.if_else(is_plain, rest, words)
        parts = _encode_distinct(letters, self._plain), _encode_distinct(
            rest, self._whole
        )
        return pc.binary_join_element_wise(*parts, b"")

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        split = pc.ascii_split_whitespace(texts)
        ids = _encode_distinct(split.flatten(), self._words)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"")
