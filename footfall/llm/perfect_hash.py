"""A sharded digest index backed by minimal perfect hash functions, built and probed per shard."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.numerics import hash_rows
from footfall.plans.checkpoints import checkpoint

DIGEST_BYTES = 32
SHARD_DIGESTS = 16_384


class PerfectHash(NamedTuple):
    """Maps n distinct digests one-to-one onto slots 0 to n - 1, using about 3.3 bits per digest.

    Each level hashes the remaining digests into a bit array. Collision-free digests set their bit,
    and the rest move to the next level. A digest's slot is the rank of its bit (Limasset et al.,
    2017). Unknown digests map to arbitrary slots, so lookups must verify the stored digest.
    """

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, digests: pa.Array) -> "PerfectHash":
        """Build the hash function for a non-empty array of distinct digests."""
        if len(digests.unique()) < len(digests):
            raise ValueError("a perfect hash needs distinct digests")
        keys, levels = _digests_to_uint64(digests), []
        while len(keys):
            size = 2 * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            levels.append(is_singleton)
            keys = keys[~is_singleton[positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes(),
        )

    def slots(self, digests: pa.Array) -> np.ndarray:
        """Return the single candidate slot for each digest."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        keys = _digests_to_uint64(digests)
        pending = np.arange(len(digests))
        slots = np.zeros(len(digests), np.int64)
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(keys[pending], level, size)
            hit = bits[positions]
            slots[pending[hit]] = ranks[positions[hit]]
            pending, offset = pending[~hit], offset + size
        return slots


@dataclass(frozen=True)
class DigestIndex:
    """Maps each digest to the first document with that digest.

    ``shards`` is a regular DataFrame that can be saved and reloaded. Each row holds a perfect hash
    function and its ``slots``, each with a full ``digest`` and its document's key (``winner``).
    """

    shards: DataFrame

    @classmethod
    def build(
        cls, entries: DataFrame, shard_digests: int = SHARD_DIGESTS
    ) -> "DigestIndex":
        """Index (``digest``, ``winner``) rows with distinct digests. Scans ``entries`` twice."""
        num_shards = max(1, math.ceil(entries.count() / shard_digests))
        unsorted_shards = entries.groupBy(
            _hash_bucket(num_shards, "shard").alias("shard")
        ).agg(F.collect_list(F.struct("digest", "winner")).alias("slots"))
        schema = (
            f"{unsorted_shards.schema.toDDL()}, level_sizes array<long>, bits binary"
        )
        shards = unsorted_shards.mapInArrow(_build_shards, schema)
        return cls(checkpoint(shards.withColumn("shard_count", F.lit(num_shards))))

    def lookup(
        self, digests: DataFrame, batch_digests: int = SHARD_DIGESTS
    ) -> DataFrame:
        """Return ``digest`` and ``winner`` for each input digest found in the index.

        ``digests`` must be distinct and is scanned twice. Each shard is probed in batches of about
        ``batch_digests``, however small the index is.
        """
        num_shards = self.shards.agg(F.max("shard_count")).first()[0] or 1
        batches_per_shard = max(
            1, math.ceil(digests.count() / (num_shards * batch_digests))
        )
        batches = digests.groupBy(
            _hash_bucket(num_shards, "shard").alias("shard"),
            _hash_bucket(batches_per_shard, "batch"),
        )
        probes = batches.agg(F.collect_list("digest").alias("probes")).select(
            "shard", "probes"
        )
        joined = probes.join(self.shards, "shard")
        return joined.mapInArrow(
            _probe_shards, self.shards.schema["slots"].dataType.elementType
        )


def _build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            entries = batch["slots"][row].values
            perfect_hash = PerfectHash.build(entries.field("digest"))
            slots = entries.take(
                np.argsort(perfect_hash.slots(entries.field("digest")))
            )
            yield pa.record_batch(
                {
                    "shard": batch["shard"][row : row + 1],
                    "slots": pa.ListArray.from_arrays(
                        [0, len(slots)], slots, batch["slots"].type
                    ),
                    "level_sizes": [perfect_hash.level_sizes],
                    "bits": [perfect_hash.bits],
                }
            )


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            perfect_hash = PerfectHash(
                batch["level_sizes"][row].as_py(), batch["bits"][row].as_py()
            )
            probes = batch["probes"][row].values
            candidates = batch["slots"][row].values.take(perfect_hash.slots(probes))
            matches = candidates.filter(pc.equal(candidates.field("digest"), probes))
            yield pa.RecordBatch.from_struct_array(matches)


def _hash_bucket(num_buckets: int, salt: str) -> Column:
    """Hash distinct digests uniformly into ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(F.lit(salt), "digest"), F.lit(num_buckets))


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(
        -1, DIGEST_BYTES // 8
    )


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (hash_rows(keys, level) % np.uint64(size)).astype(np.int64)
