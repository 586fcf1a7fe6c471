"""A Bloom filter as a table of bounded size, built and probed with built-in functions only.

Each row of the table is a block of eight 64-bit words (Putze et al., 2007). A key chooses one block
and sets one bit in each of its words, so a probe is a single lookup in a broadcast join.
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.randomness import random_bits, random_index
from footfall.plans.checkpoints import checkpoint

_WORDS = 8
# At the first load about one absent key in a thousand passes, and at the second one in three.
_KEYS_PER_BLOCK, MAX_KEYS_PER_BLOCK = 32, 128


class BloomSplit(NamedTuple):
    """The rows whose key may be in a set, and those whose key certainly is not."""

    possible: DataFrame
    absent: DataFrame


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, count: int, max_blocks: int
) -> BloomSplit:
    """Divide ``rows``, without shuffling them, by a filter over ``count`` values of ``key``.

    The filter is broadcast, and has at most ``max_blocks`` rows however many keys there are.
    """
    blocks = min(math.ceil(count / _KEYS_PER_BLOCK), max_blocks)
    block = random_index(blocks, "block", "key").alias("_block")
    masks = {f"_word{word}": _bit_mask(word) for word in range(_WORDS)}
    table = keys.groupBy(block).agg(
        *(F.bit_or(mask).alias(name) for name, mask in masks.items())
    )

    probed = rows.select("*", block).join(
        F.broadcast(checkpoint(table)), "_block", "left"
    )
    are_set = (F.col(name).bitwiseAND(mask) != 0 for name, mask in masks.items())
    passes = F.coalesce(reduce(and_, are_set), F.lit(False))
    return BloomSplit(
        *(probed.filter(side).drop("_block", *masks) for side in (passes, ~passes))
    )


def _bit_mask(word: int) -> Column:
    """The one bit that a key sets in this word of its block."""
    place = F.shiftright(random_bits("bit", "key"), 6 * word).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)
