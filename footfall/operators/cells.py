"""A hierarchical vector index that lets a search prune or count whole cells of items.

Each level is a table that holds the subcells of every cell in the level above, along with their
extents. A query descends with one join per level and visits only the cells that their score bounds
cannot resolve. The index has at least two levels and adds more when the fan-out would be too high,
so leaf cells stay the same size as the catalogue grows. Only the top-level cells, at most
``_MAX_PARTS`` of them, are ever collected to the driver.

Centroids are fitted on samples. They affect performance but not correctness: every item is assigned
to a cell, and the bounds cover all items.

Pruning is ineffective for uniformly distributed high-dimensional vectors. A search therefore runs
a few pilot queries first, and falls back to a full block scan unless ``pays_off`` returns True.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.arrow import (
    from_matrix,
    scatter_add_rows,
    to_matrix,
    to_numpy,
    with_columns,
)
from footfall.functions.randomness import DEFAULT_SEED, random_fraction
from footfall.operators.geometry import EUCLIDEAN, INNER_PRODUCT, Extents, Geometry
from footfall.operators.ordering import union_by_name
from footfall.operators.scan import FLOOR, SEEN_SCORE
from footfall.operators.tiles import CELL, map_blocks, map_cell_tiles, strips
from footfall.plans.checkpoints import checkpoint
from footfall.schemas import DOUBLE, LONG, VECTOR, struct
from footfall.session import get_max_block_values, get_shuffle_partitions
from footfall.sources.files import join_path, require_inputs
from footfall.sources.tables import write_table

# The product, across levels, of a cell's 1-based rank among its siblings for a given query.
REMOTENESS = "_remoteness"
# A count query's score threshold, and the number of items known to exceed it from bounds alone.
BAR = "_bar"
ENCLOSED = "_enclosed"

_MIN_LEVELS = 2
_MAX_PARTS = 1024
_MIN_CELLS = 128
_CELLS_PER_BLOCK = 8
_SAMPLES_PER_PART = 24
_CLUSTERING_STEPS = 8
_PAIRS_AT_ONCE = 1 << 15
_SCOUTS = 500
# An indexed search may replicate queries this many times as much as a scan, as it scores less.
_SCORING_WEIGHT = 3

_EXTENTS = {
    "radius": F.max,
    "reach": F.max,
    "angle": F.max,
    "shortest": F.min,
    "longest": F.max,
}
_CENTRES = struct(**{CELL: LONG}, part=LONG, vec=VECTOR)

# Maps the rows of one cell, together with its subcells, to the rows of the next level.
_CellKernel = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]


class RoutedQueries(NamedTuple):
    """Query rows per leaf cell to search (``searched``) and resolved by bounds (``settled``)."""

    searched: DataFrame
    settled: DataFrame


def is_pilot_query(queries: int, *key: str) -> Column:
    """Return a predicate that samples a few hundred of ``queries`` rows to test an index with."""
    return random_fraction(DEFAULT_SEED, *key) * queries < _SCOUTS


@dataclass(frozen=True)
class CellIndex:
    """An index of ``items`` with their leaf ``CELL``, plus its ``levels`` from coarsest to finest.

    A level has one row per subcell (``part``) of each ``CELL``, with its centroid (``vec``),
    ``size`` and extents. Cell 0 is the root, and each subcell is a cell of the next level.
    """

    items: DataFrame
    levels: tuple[DataFrame, ...]

    @classmethod
    def build(
        cls, items: DataFrame, count: int, dim: int, cell_items: int | None = None
    ) -> "CellIndex":
        """Index ``count`` rows of ``item_id`` and ``vec`` in cells of about ``cell_items`` items.

        Routing a query to a cell costs as much as scoring thousands of items, so by default each
        cell of a large catalogue takes up a sizeable fraction of a block.
        """
        spark = items.sparkSession
        block_rows = get_max_block_values(spark) // dim
        cell_items = max(
            cell_items or min(block_rows / _CELLS_PER_BLOCK, count / _MIN_CELLS), 1
        )
        max_fanout = min(max(block_rows // _SAMPLES_PER_PART, _MIN_CELLS), _MAX_PARTS)
        depth = max(
            math.ceil(math.log(max(count / cell_items, 1), max_fanout)), _MIN_LEVELS
        )

        members = items.select("item_id", "vec", F.lit(0).cast("long").alias(CELL))
        assigned_schema = struct(*members.schema, **dict.fromkeys(_EXTENTS, DOUBLE))
        members_with_size = members.withColumn("size", F.lit(count))
        levels = []
        for level in range(depth):
            fanout = F.ceil(F.pow(F.col("size") / cell_items, 1 / (depth - level)))
            centroids = checkpoint(
                _fit_centroids(members_with_size, F.least(fanout, F.lit(max_fanout)))
            )
            assigned = checkpoint(
                _map_with_subcells(
                    members,
                    "item_id",
                    centroids,
                    level,
                    _assign_to_cells,
                    assigned_schema,
                )
            )
            extents = assigned.groupBy(F.col(CELL).alias("part")).agg(
                F.count("*").alias("size"),
                *(agg_fn(c).alias(c) for c, agg_fn in _EXTENTS.items()),
            )
            members = assigned.drop(*_EXTENTS)
            cells = checkpoint(centroids.join(extents, "part"))
            members_with_size = members.join(
                cells.select(F.col("part").alias(CELL), "size"), CELL
            )
            levels.append(cells)
        return cls(members, tuple(levels))

    def save(self, folder: str) -> None:
        """Write the index to ``folder`` so that later searches of the same items can reuse it."""
        levels = (
            cells.withColumn("level", F.lit(n)) for n, cells in enumerate(self.levels)
        )
        write_table(self.items, folder, "items")
        write_table(union_by_name(*levels), folder, "cells")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CellIndex":
        """Load an index written by ``save``."""
        paths = [join_path(folder, name) for name in ("items", "cells")]
        require_inputs(spark, *paths)
        items, cells = map(spark.read.parquet, paths)
        depth = (cells.agg(F.max("level")).first()[0] or 0) + 1
        return cls(
            items,
            tuple(cells.filter(f"level = {n}").drop("level") for n in range(depth)),
        )

    def locate(self, pairs: DataFrame | None) -> DataFrame | None:
        """Add the item's leaf cell to each user-item pair."""
        if pairs is None:
            return None
        return checkpoint(pairs.join(self.items.select("item_id", CELL), "item_id"))

    def pairs_in(self, probes: DataFrame) -> int:
        """Count the query-item pairs that must be scored to search the cells in ``probes``."""
        sizes = self.levels[-1].select(F.col("part").alias(CELL), "size")
        return probes.select(CELL).join(sizes, CELL).agg(F.sum("size")).first()[0] or 0

    def pays_off(self, probes: DataFrame, total_pairs: int) -> bool:
        """Return whether searching the probed cells is cheaper than scanning ``total_pairs``.

        An indexed search replicates a query once per probed cell; a scan does so once per block.
        """
        return self.pairs_in(probes) * _CELLS_PER_BLOCK <= total_pairs * _SCORING_WEIGHT

    def promising(
        self,
        users: DataFrame,
        max_rank_product: float = math.inf,
        geometry: Geometry = INNER_PRODUCT,
    ) -> DataFrame:
        """Return one row per user and candidate cell whose scores could reach the user's ``FLOOR``.

        Cells whose ``REMOTENESS`` exceeds ``max_rank_product`` are skipped. A null floor means no
        minimum score. A user's ``SEEN_SCORE`` may occur in any cell.
        """
        kernel = partial(
            _route_to_best_cells, geometry=geometry, limit=max_rank_product
        )
        root_queries = users.withColumn(REMOTENESS, F.lit(1).cast("long"))
        return self._descend(root_queries, "user_id", kernel).searched

    def around_bar(
        self, queries: DataFrame, key: str, geometry: Geometry
    ) -> RoutedQueries:
        """Route queries that count the items scoring strictly above their ``BAR`` threshold.

        Cells entirely above the threshold are counted as ``ENCLOSED`` in the ``settled`` rows, at
        the first level whose bounds prove it. Cells entirely below it are pruned. ``key`` is any
        column that distributes the queries evenly.
        """
        root_queries = queries.withColumn(ENCLOSED, F.lit(0).cast("long"))
        return self._descend(
            root_queries, key, partial(_route_by_threshold, geometry=geometry)
        )

    def _descend(
        self, queries: DataFrame, key: str, kernel: _CellKernel
    ) -> RoutedQueries:
        pending = queries.withColumn(CELL, F.lit(0).cast("long"))
        resolved = []
        schema = pending.schema.toNullable()
        for level, cells in enumerate(self.levels):
            routed = checkpoint(
                _map_with_subcells(pending, key, cells, level, kernel, schema)
            )
            pending = routed.filter(F.isnotnull(CELL))
            resolved.append(routed.filter(F.isnull(CELL)))
        return RoutedQueries(pending, union_by_name(*resolved))


def _map_with_subcells(
    df: DataFrame,
    key: str,
    parts: DataFrame,
    level: int,
    kernel: _CellKernel,
    schema: StructType,
) -> DataFrame:
    """Apply ``kernel`` to each cell's rows in bounded chunks, passing all of its subcells."""

    def apply_in_chunks(cell_rows: pa.Table, subcells: pa.Table) -> Iterator[pa.Table]:
        subcells = subcells.sort_by("part").combine_chunks()
        for chunk in (
            strips(len(cell_rows), len(subcells), _PAIRS_AT_ONCE)
            if len(subcells)
            else ()
        ):
            yield from kernel(cell_rows[chunk], subcells)

    if level:
        return map_cell_tiles(
            df, parts, lambda tile: apply_in_chunks(*tile[:2]), schema, query_key=key
        )
    root_subcells = parts.toArrow()

    def map_root_batches(batches):
        for batch in batches:
            for result in apply_in_chunks(pa.table(batch), root_subcells):
                yield from result.to_batches()

    return df.mapInArrow(map_root_batches, schema)


def _extents(parts: pa.Table) -> Extents:
    return Extents(
        to_matrix(parts["vec"]), *(to_numpy(parts[name]) for name in _EXTENTS)
    )


def _route_to_best_cells(
    users: pa.Table, parts: pa.Table, geometry: Geometry, limit: float
) -> Iterator[pa.Table]:
    bounds = geometry.bounds(to_matrix(users["vec"]), _extents(parts))
    parent_rank_product, seen_scores, min_scores = (
        to_numpy(users[c])[:, None] for c in (REMOTENESS, SEEN_SCORE, FLOOR)
    )
    rank_product = parent_rank_product * (
        np.argsort(np.argsort(-bounds.likely, kind="stable")) + 1
    )
    is_pruned = np.fmax(bounds.high, seen_scores) < min_scores
    user_idx, part_idx = np.nonzero((rank_product <= limit) & ~is_pruned)
    routing_cols = {
        CELL: parts["part"].take(part_idx),
        REMOTENESS: rank_product[user_idx, part_idx],
    }
    yield with_columns(users.take(user_idx), routing_cols)


def _route_by_threshold(
    queries: pa.Table, parts: pa.Table, geometry: Geometry
) -> Iterator[pa.Table]:
    bounds = geometry.bounds(to_matrix(queries["vec"]), _extents(parts))
    thresholds = to_numpy(queries[BAR])[:, None]
    above = bounds.low > thresholds
    below = bounds.high <= thresholds
    query_idx, part_idx = np.nonzero(~above & ~below)
    yield with_columns(queries.take(query_idx), {CELL: parts["part"].take(part_idx)})
    counts = above @ to_numpy(parts["size"])
    resolved = with_columns(
        queries, {ENCLOSED: counts, CELL: pa.nulls(len(counts), pa.int64())}
    )
    yield resolved.filter(counts > 0)


def _assign_to_cells(items: pa.Table, parts: pa.Table) -> Iterator[pa.Table]:
    vectors = to_matrix(items["vec"]).astype(float)
    centroids = to_matrix(parts["vec"])
    nearest = _nearest_centroids(vectors, centroids)
    extents = dict(zip(_EXTENTS, Extents.of(vectors, centroids[nearest])[1:]))
    yield with_columns(items, {CELL: parts["part"].take(nearest), **extents})


def _fit_centroids(members: DataFrame, parts: Column) -> DataFrame:
    """Fit up to ``parts`` centroids per cell, in a single task, on a sample of the cell's members.

    Each row of ``members`` must include the ``size`` of its cell.
    """
    random_value = random_fraction(DEFAULT_SEED, CELL, "item_id")
    random_sample = members.filter(
        random_value * F.col("size") < parts * _SAMPLES_PER_PART
    )
    # Always include one member per cell so that no sample is empty.
    min_item_ids = members.groupBy(CELL).agg(F.min("item_id").alias("item_id"))
    sample = union_by_name(
        random_sample, members.join(min_item_ids, "item_id", "left_semi")
    ).withColumn("parts", parts)

    def fit_cell(rows: pa.Table) -> pa.Table:
        rows, cell = rows.sort_by("item_id"), rows[CELL][0].as_py()
        centroids = _fit_kmeans(to_matrix(rows["vec"]), rows["parts"][0].as_py())
        ids = cell * _MAX_PARTS + np.arange(len(centroids))
        return pa.table(
            [np.full(len(ids), cell), ids, from_matrix(centroids)], _CENTRES.names
        )

    return map_blocks(
        sample, CELL, get_shuffle_partitions(members.sparkSession), fit_cell, _CENTRES
    )


def _fit_kmeans(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit up to ``count`` centroids with k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(DEFAULT_SEED)
    min_sq_dists = np.full(len(sample), np.inf)
    seed_indices = [0]
    while len(seed_indices) < count:
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(sample - sample[seed_indices[-1]]).sum(axis=1)
        )
        if not min_sq_dists.any():
            break
        seed_indices.append(
            rng.choice(len(sample), p=min_sq_dists / min_sq_dists.sum())
        )
    centroids = sample[seed_indices]
    for _ in range(_CLUSTERING_STEPS):
        nearest = _nearest_centroids(sample, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids = (
            scatter_add_rows(sample, nearest, len(centroids))[sizes > 0]
            / sizes[sizes > 0, None]
        )
    return centroids


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = strips(len(vectors), len(centroids))
    return np.concatenate(
        [EUCLIDEAN.scores(vectors[chunk], centroids.T).argmax(1) for chunk in chunks]
    )
