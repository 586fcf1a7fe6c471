"""Encode full texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

import os
import string
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.functions.arrow import to_numpy
from footfall.llm.batches import Words, split_words

# Token ids are serialized as little-endian uint32.
TOKEN = np.dtype("<u4")

_MEMORY_BYTES = 32 << 20
_SENTENCE_MARKS = ".,;:!?"
# Latin, Greek and Cyrillic letters, excluding combining characters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, (*range(0xC0, 0x250), *range(0x386, 0x482))))
)
_PROBES = [
    " It's 2  words,\tthen\nMORE?!\r\n(x)\x0b́y\x0c'll ΟΔΟΣ . ",
    f"{_LETTERS} {'. '.join(_LETTERS)}",
    " ".join(map("".join, pairwise(_LETTERS))),
]


class TextEncoder:
    """Encodes texts within one task, without special tokens or truncation.

    If a tokenizer lowercases, discards whitespace and splits off punctuation, texts can be encoded
    word by word. Each distinct word is then tokenized only once, and words of plain letters go
    directly to the tokenizer's model, which is several times faster. This fast path is enabled only
    if it matches the tokenizer's output on the probe texts. Otherwise, full texts are encoded.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._spellings = {}
        for letter in (
            _LETTERS if tokenizer.normalizer and tokenizer.pre_tokenizer else ""
        ):
            normalized = tokenizer.normalizer.normalize_str(letter)
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            if len(parts) == 1:
                self._spellings[ord(letter)] = parts[0][0]
        self._plain_letters = "".join(map(chr, self._spellings))
        self._forget()
        self.by_word = self._by_word(pa.array(_PROBES)).equals(self._whole(_PROBES))

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        encoded = (
            self._by_word(texts) if self.by_word else self._whole(texts.to_pylist())
        )
        ids = to_numpy(encoded.values)
        return [
            ids[start:stop] for start, stop in pairwise(encoded.offsets.to_pylist())
        ]

    def _whole(self, texts: list[str]) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        return _to_list_array(
            encode([text], add_special_tokens=False)[0].ids for text in texts
        )

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        stripped = pc.ascii_lower(pc.ascii_rtrim(words.vocabulary, _SENTENCE_MARKS))
        punctuation = pc.utf8_ltrim(words.vocabulary, self._plain_letters)
        separated = pc.binary_join_element_wise(stripped, punctuation, " ")
        parts = split_words(
            pc.if_else(self._is_plain(stripped), separated, words.vocabulary)
        )
        ids_by_word = _concat_token_ids(
            self._recall(parts.vocabulary), parts, len(words.vocabulary)
        )
        return _concat_token_ids(ids_by_word, words, len(texts))

    def _is_plain(self, words: pa.Array) -> pa.Array:
        return pc.equal(pc.utf8_ltrim(words, self._plain_letters), "")

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up token ids for distinct words in a size-bounded cache, tokenizing any misses."""
        if self._known.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        merged = pa.concat_arrays([self._known, words]).dictionary_encode()
        misses = merged.dictionary[len(self._known) :]
        indices = merged.indices[len(self._known) :]
        is_plain = to_numpy(self._is_plain(misses))
        tokenize = self._tokenizer.model.tokenize
        plain_words = misses.filter(is_plain).to_pylist()
        normalized = (
            word if word.isascii() else word.translate(self._spellings)
            for word in plain_words
        )
        fallback_ids = self._whole(misses.filter(~is_plain).to_pylist())
        plain_ids = _to_list_array(
            [token.id for token in tokenize(word)] for word in normalized
        )
        new_ids = pa.concat_arrays([fallback_ids, plain_ids])
        ordered_ids = new_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))
        self._known, self._ids = merged.dictionary, pa.concat_arrays(
            [self._ids, ordered_ids]
        )
        return self._ids.take(indices)

    def _forget(self) -> None:
        self._known, self._ids = pa.array([], pa.string()), _to_list_array([])


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(ids, np.uint32)
    )


def _concat_token_ids(ids: pa.ListArray, words: Words, num_texts: int) -> pa.ListArray:
    """Assemble each text's token ids from the ``ids`` of the vocabulary words."""
    gathered_ids = ids.take(words.ids)
    offsets = to_numpy(gathered_ids.offsets)[
        np.searchsorted(words.rows, np.arange(num_texts + 1))
    ]
    return pa.ListArray.from_arrays(offsets, gathered_ids.values)
