"""Word shingling of full texts and the Jaccard similarity rule for near duplicates."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from footfall.llm.batches import split_words
from footfall.llm.numerics import hash_rows, sorted_distinct


@dataclass(frozen=True)
class SimilarityRule:
    """Links two texts if the Jaccard similarity of their shingle sets is at least ``percent``%.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. Shingles are the distinct
    n-grams of ``shingle_words`` words. A shorter text has one shingle, or none if it has no words.
    """

    shingle_words: int = 5
    percent: int = 85

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: str) -> set[bytes]:
        """Return the exact shingle set of a text."""
        words = text.encode().lower().split()
        shifted = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether two sets meet the similarity threshold. Empty sets never match."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def hashed_shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as 64-bit hashes in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[words.ids]
        padded = np.pad(word_hashes, (0, self.shingle_words))
        shingle_hashes = hash_rows(sliding_window_view(padded, self.shingle_words), 0)
        for start, stop in pairwise(
            np.searchsorted(words.rows, np.arange(len(texts) + 1))
        ):
            if stop - start >= self.shingle_words:
                yield sorted_distinct(
                    shingle_hashes[start : stop - self.shingle_words + 1]
                )
            else:
                yield hash_rows(word_hashes[None, start:stop], 0)[: stop - start]
