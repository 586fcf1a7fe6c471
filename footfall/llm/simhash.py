"""SimHash fingerprints of word windows and multi-index hashing, as built-in column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, combinations, pairwise, product

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.columns import sum_columns, array_literal

BITS = 60
MAX_FEATURES = 63

_EVERY_THIRD_BIT = sum(1 << bit for bit in range(0, BITS, 3))
_EVERY_SIXTH_BIT = sum(1 << bit for bit in range(0, BITS, 6))


def prefix_fingerprints(
    features: Sequence[Column], prefix_lengths: Sequence[int]
) -> list[Column]:
    """Return the SimHash (Charikar, 2002) of the leading ``features`` for each prefix length.

    A bit is set if more than half of the prefix's features set it. ``prefix_lengths`` must be
    ascending, and none may exceed ``MAX_FEATURES``.

    Vote counts accumulate across prefixes, so each feature is added once. Multiple counters are
    packed into a long so that one addition updates them all: batches of seven features use 3-bit
    counters, which are then summed into 6-bit counters. The expression has no higher-order
    functions, so Spark generates code for all of it, and each sum is a common subexpression with
    its own generated method.
    """
    votes, fingerprints = [F.lit(0)] * 6, []
    for start, length in pairwise([0, *prefix_lengths]):
        for batch, shift in product(batched(features[start:length], 7), range(3)):
            batch_votes = sum_columns(
                F.shiftright(feature, shift).bitwiseAND(_EVERY_THIRD_BIT)
                for feature in batch
            )
            for offset in (0, 3):
                votes[shift + offset] += F.shiftright(batch_votes, offset).bitwiseAND(
                    7 * _EVERY_SIXTH_BIT
                )
        # Bias each counter so that its top bit is set exactly when it has a majority.
        bias = (31 - length // 2) * _EVERY_SIXTH_BIT
        majority_bits = (
            F.shiftright(total + bias, 5 - bit).bitwiseAND(_EVERY_SIXTH_BIT << bit)
            for bit, total in enumerate(votes)
        )
        fingerprints.append(
            reduce(lambda acc, bits: acc.bitwiseOR(bits), majority_bits)
        )
    return fingerprints


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


@dataclass(frozen=True)
class MultiIndex:
    """Equi-join keys that find all fingerprint pairs within ``radius`` (Norouzi et al., 2012).

    Each fingerprint is split into ``blocks``. If two differ in at most ``radius`` bits, at least
    one block differs in at most ``radius // blocks`` bits. The indexed side therefore emits every
    value within that distance of each block, and the probe side looks up only its exact blocks.
    """

    radius: int = 7
    blocks: int = 4

    def __post_init__(self):
        if self.radius < 0 or not 2 <= self.blocks <= BITS:
            raise ValueError(f"need a radius of 0 or more and 2 to {BITS} blocks")

    def keys(self, fingerprint: Column, namespace: Column) -> Column:
        """Return an array with one key per block. Keys in different namespaces never match."""
        return F.array(
            *(
                F.shiftleft(namespace.cast("long") * self.blocks + block, 32)
                + F.shiftright(fingerprint, low).bitwiseAND((1 << high - low) - 1)
                for block, (low, high) in enumerate(self._bounds())
            )
        )

    def nearby_keys(self, fingerprint: Column, namespace: Column) -> Column:
        """Return all keys under which to index a fingerprint."""
        keys = self.keys(fingerprint, namespace)

        def apply_masks(block: int, masks: list[int]) -> Column:
            return F.transform(
                array_literal(masks), lambda mask: keys[block].bitwiseXOR(mask)
            )

        return F.concat(
            *(apply_masks(block, masks) for block, masks in enumerate(self._flips()))
        )

    @property
    def keys_per_fingerprint(self) -> int:
        """The length of ``nearby_keys``."""
        return sum(map(len, self._flips()))

    def _bounds(self) -> list[tuple[int, int]]:
        return list(
            pairwise(BITS * block // self.blocks for block in range(self.blocks + 1))
        )

    def _flips(self) -> list[list[int]]:
        """Return, for each block, all XOR masks with at most ``radius // blocks`` bits set."""
        return [
            [
                sum(1 << bit for bit in bits)
                for count in range(self.radius // self.blocks + 1)
                for bits in combinations(range(high - low), count)
            ]
            for low, high in self._bounds()
        ]
