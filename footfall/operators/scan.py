"""Top-k search that scores each user against a set of items, tile by tile.

Most items score below a query's current top-k. They are scored in float32, in chunks that fit the
CPU cache, and pruned if they miss the threshold by more than the rounding error. The remaining
candidates are rescored in float64, so results are exact. Inner product queries are clustered by
direction, and items outside a cluster's ``Cone`` are skipped without scoring. For high-dimensional
vectors, both pruning steps use a ``Sketch``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.arrow import (
    to_contiguous_array,
    concat_ranges,
    row_wise,
    to_matrix,
    to_numpy,
    nonzero_indices,
)
from footfall.operators.cones import Cone, cluster_by_direction
from footfall.operators.geometry import INNER_PRODUCT, Geometry
from footfall.operators.groups import top_n_per_group
from footfall.operators.sketch import Sketch, fit_sketches
from footfall.operators.tiles import (
    CELL,
    CellSize,
    Tile,
    map_cell_tiles,
    map_sweeps,
    strips,
)
from footfall.schemas import BOOLEAN, DOUBLE, INT, struct

# Internal columns that control the search and are not part of a list's key.
SEEN_SCORE = "_seen_score"
FLOOR = "_floor"
PRODUCT = "_product"
_SORT_KEY = "_sort_key"

_LANES = 256
_PIECE_ITEMS, _PIECE_SCORES = 1024, 1 << 18
# Maximum consecutive duplicate queries (e.g. one user under several policies) that share scores.
_MAX_TWINS = 24
# Target cluster size. Queries are clustered by direction only if both sides are large enough.
_GROUP_QUERIES = 96
_MIN_GROUPED_QUERIES = 2048
_MIN_GROUPED_ITEMS = 8192
_LOWEST = np.finfo(float).min
# Products of vectors with larger norms could overflow float32.
_MAX_ROUGH_LENGTH = 1e18
_IDS = {"query_key": "user_id", "item_key": "item_id"}


@dataclass(frozen=True)
class Scoring:
    """Settings for converting inner products to scores and comparing them.

    ``squash`` applies ``tanh`` to the product. With ``decimals``, scores that round to the same
    value tie; ``slack`` is then the maximum difference between two tied products. With another
    ``geometry``, its scores replace the inner products.
    """

    squash: bool = False
    decimals: int | None = None
    slack: float = 0.0
    geometry: Geometry = INNER_PRODUCT

    @property
    def has_cones(self) -> bool:
        """Whether norms and angles bound the scores, which allows cone pruning."""
        return self.geometry.paired is INNER_PRODUCT.paired

    def scores(self, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and their sort keys."""
        scores = (np.tanh(products) if self.squash else products) + 0.0
        return scores, (
            scores if self.decimals is None else scores.round(self.decimals) + 0.0
        )


def list_keys(users: DataFrame) -> list[str]:
    """Return the key columns of ``users`` that identify a top-k list."""
    return [
        name for name in users.columns if name not in ("vec", SEEN_SCORE, FLOOR, CELL)
    ]


def should_prune_in_task(size: CellSize, scoring: Scoring, cores: int) -> bool:
    """Return whether each scan task has enough queries to prune items by direction."""
    return scoring.has_cones and size.queries >= cores * _MIN_GROUPED_QUERIES


def scan(
    users: DataFrame,
    items: DataFrame,
    k: int,
    seen: DataFrame | None,
    scoring: Scoring,
    cell: str | None = None,
    sizes: list[CellSize] | None = None,
) -> DataFrame:
    """Return the top ``k`` items for each row of ``users``.

    A row's ``SEEN_SCORE``, unless null, overrides the product of its ``seen`` pairs. If a row has
    a ``FLOOR``, products below that threshold are omitted.
    """
    kernel, schema = _make_top_k_kernel(users, items, k, scoring)
    return map_sweeps(
        users,
        items,
        kernel,
        schema,
        **_IDS,
        kept=3 * k,
        pairs=seen,
        cell=cell,
        sizes=sizes,
    )


def scan_cells(
    users: DataFrame, items: DataFrame, k: int, seen: DataFrame | None, scoring: Scoring
) -> DataFrame:
    """Like ``scan``, but return the top ``k`` items per tile within each ``CELL`` of an index."""
    kernel, schema = _make_top_k_kernel(users, items, k, scoring)
    return map_cell_tiles(
        users,
        items,
        lambda tile: kernel([tile]),
        schema,
        **_IDS,
        kept=3 * k,
        pairs=seen,
    )


def merge_lists(candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Merge per-tile candidates into the top ``k`` for each key."""
    return top_n_per_group(candidates, keys, [F.desc(_SORT_KEY), "item_id"], k)


def _make_top_k_kernel(
    users: DataFrame, items: DataFrame, k: int, scoring: Scoring
) -> tuple[Callable[[Iterable[Tile]], Iterator[pa.Table]], StructType]:
    keys = list_keys(users)
    schema = struct(
        **{name: users.schema[name].dataType for name in keys},
        rank=INT,
        item_id=items.schema["item_id"].dataType,
        score=DOUBLE,
        seen=BOOLEAN,
        **{PRODUCT: DOUBLE, _SORT_KEY: DOUBLE},
    )
    return partial(_scan_tiles, keys=keys, k=k, scoring=scoring), schema


class _Items(NamedTuple):
    """A tile's items, sorted by descending sketch norm.

    ``places`` holds their indices into the sorted item ids currently in memory. ``rough`` holds
    the float32 sketches, ``by_place`` its transpose, and ``lengths`` the sketch norms.
    """

    places: np.ndarray
    vectors: np.ndarray
    rough: np.ndarray
    by_place: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, id_indices: np.ndarray, items: pa.Table, sketch: Sketch
    ) -> tuple["_Items", np.ndarray]:
        """Return the sorted items and the new position of each row of ``items``."""
        vectors = to_matrix(items["vec"]).astype(float, copy=False)
        sketched = sketch(vectors)
        norms = np.linalg.norm(sketched, axis=1)
        order = np.argsort(norms)[::-1]
        vectors = vectors.take(order, axis=0)
        sketched_f32 = sketched.astype(np.float32).take(order, axis=0)
        return cls(
            id_indices[order],
            vectors,
            sketched_f32,
            sketched_f32.T.copy(),
            norms[order],
        ), np.argsort(order)


class _TopKLists:
    """Running top-k lists for a batch of queries, with entries sorted by query row and rank.

    ``leads`` is false for a query whose vector duplicates the previous query's.
    """

    def __init__(
        self,
        queries: pa.Table,
        is_run_start: np.ndarray,
        sketch: Sketch,
        k: int,
        scoring: Scoring,
    ):
        self.queries = queries
        self.k = k
        self.scoring = scoring
        self.points = to_matrix(queries["vec"]).astype(float, copy=False)
        self.sketched = sketch(self.points)
        self.cone = Cone.around(self.sketched) if scoring.has_cones else None
        self.leads = is_run_start
        self.leaders = is_run_start.cumsum() - 1
        self.seen_scores = to_numpy(queries[SEEN_SCORE])
        self.floors = np.full(len(queries), _LOWEST)
        if FLOOR in queries.column_names:
            self.floors = np.fmax(self.floors, to_numpy(queries[FLOOR]))
        self.rows = np.empty(0, np.int32)
        self.places = np.empty(0, int)
        self.products = np.empty(0)
        self.seen = np.empty(0, bool)
        self.met = 0

    def meet(
        self, items: _Items, seen_rows: np.ndarray, seen_columns: np.ndarray
    ) -> None:
        """Score ``items`` and merge those that qualify into the top-k lists."""
        query_vectors = self.points
        geometry = self.scoring.geometry
        queries_f32 = self.sketched[self.leads].astype(np.float32)
        error_bounds = _float32_error_bounds(self.sketched, items, geometry)
        seen_flat_indices = seen_rows * len(items.vectors) + seen_columns
        has_override = ~np.isnan(self.seen_scores[seen_rows])
        override_rows = seen_rows[has_override]
        override_columns = seen_columns[has_override]
        pending, num_pending = [], 0

        def merge_pending() -> None:
            rows, columns = map(np.concatenate, zip(*pending))
            seen = np.isin(
                rows * len(items.vectors) + columns,
                seen_flat_indices,
                assume_unique=True,
            )
            slices = strips(len(rows), query_vectors.shape[1], _PIECE_SCORES // 8)
            exact_scores = [
                geometry.paired(query_vectors[rows[s]], items.vectors[columns[s]])
                for s in slices
            ]
            self._admit(rows, items.places[columns], np.concatenate(exact_scores), seen)

        for chunk in self._pieces(items):
            offsets = np.searchsorted(chunk, override_columns)
            is_in_chunk = chunk.take(offsets, mode="clip") == override_columns
            overrides = override_rows[is_in_chunk], offsets[is_in_chunk]
            items_f32 = items.rough.take(chunk, axis=0).T
            candidate_rows, is_open = self._screen(
                queries_f32, items_f32, error_bounds, overrides
            )
            if len(candidate_rows):
                rows, columns = self._candidates(
                    candidate_rows, is_open, query_vectors, items, chunk, overrides
                )
                pending.append((rows, chunk[columns]))
                num_pending += len(rows)
            if num_pending >= self.k * len(query_vectors):
                merge_pending()
                pending, num_pending = [], 0
        if num_pending:
            merge_pending()

    def table(self, keys: list[str], item_ids: pa.Array) -> pa.Table:
        """Return the lists as an Arrow table with one row per entry."""
        scores, sort_keys = self.scoring.scores(self.products)
        result = {
            **{name: self.queries[name].take(self.rows) for name in keys},
            "rank": _ranks(self.rows),
            "item_id": item_ids.take(self.places),
            "score": scores,
            "seen": self.seen,
            PRODUCT: self.products,
            _SORT_KEY: sort_keys,
        }
        return pa.table(result)

    def _pieces(self, items: _Items) -> Iterator[np.ndarray]:
        """Yield chunks of item indices to score, pruning lazily against the current thresholds."""
        chunk_size = max(
            min(_PIECE_SCORES // len(self.points), 4 * _PIECE_ITEMS), _PIECE_ITEMS
        )
        cone = self.cone if items.lengths[0] < _MAX_ROUGH_LENGTH else None
        start = 0
        while start < len(items.lengths):
            stop = min(start + max(self.met, _PIECE_ITEMS), len(items.lengths))
            if cone and (self.floors > np.fmax(self.seen_scores, 0)).all():
                block = items.by_place[:, start:stop], items.lengths[start:stop]
                indices = start + cone.reached_by(*block, self.floors)
            else:
                indices = np.arange(start, stop)
            yield from (
                indices[offset : offset + chunk_size]
                for offset in range(0, len(indices), chunk_size)
            )
            start, self.met = stop, self.met + stop - start

    def _screen(
        self,
        query_vectors: np.ndarray,
        piece: np.ndarray,
        error_bounds: np.ndarray,
        overrides: tuple,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows whose threshold a float32 chunk may reach, and an item mask for each."""
        approx_scores = self.scoring.geometry.scores(query_vectors, piece)
        thresholds, (rows, columns) = (self.floors - error_bounds).astype(
            np.float32
        ), overrides
        has_candidates = ~(approx_scores.max(axis=1)[self.leaders] < thresholds)
        override_passes = ~(self.seen_scores[rows] < self.floors[rows])
        has_candidates[rows[override_passes]] = True
        candidate_rows = np.flatnonzero(has_candidates)
        applies = has_candidates[rows]
        is_open = ~(
            approx_scores[self.leaders[candidate_rows]]
            < thresholds[candidate_rows, None]
        )
        is_open[np.searchsorted(candidate_rows, rows[applies]), columns[applies]] = (
            override_passes[applies]
        )
        return candidate_rows, is_open

    def _candidates(
        self,
        candidate_rows: np.ndarray,
        is_open: np.ndarray,
        query_vectors: np.ndarray,
        items: _Items,
        piece: np.ndarray,
        overrides: tuple,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the candidates that ``is_open`` marks in a chunk.

        Rows with many candidates, such as those whose list is still empty, keep only their best.
        """
        counts = np.bitwise_count(np.packbits(is_open, axis=1)).sum(axis=1)
        exceeds_limit = counts > 4 * self.k
        is_open[exceeds_limit] = False
        rows, columns = np.divmod(nonzero_indices(is_open), len(piece))
        rows = candidate_rows[rows]
        dense_rows = candidate_rows[exceeds_limit]
        if not len(dense_rows):
            return rows, columns
        is_dense = np.bincount(dense_rows, minlength=len(query_vectors)) > 0
        products = self.scoring.geometry.scores(
            query_vectors[dense_rows], items.vectors[piece].T
        )
        seen_rows, seen_columns = (
            indices[is_dense[overrides[0]]] for indices in overrides
        )
        products[np.searchsorted(dense_rows, seen_rows), seen_columns] = (
            self.seen_scores[seen_rows]
        )
        top_indices = _top_k_candidates(
            products, items.places[piece], self.k, self.scoring.slack
        )
        return np.append(rows, dense_rows[top_indices[0]]), np.append(
            columns, top_indices[1]
        )

    def _admit(
        self,
        rows: np.ndarray,
        id_indices: np.ndarray,
        products: np.ndarray,
        seen: np.ndarray,
    ) -> None:
        """Merge candidates into the lists, and raise the threshold of each full list."""
        override_scores = self.seen_scores[rows]
        products = np.where(
            seen & ~np.isnan(override_scores), override_scores, products
        )
        meets_threshold = products >= self.floors[rows]
        existing = self.rows, self.places, self.products, self.seen
        incoming = rows, id_indices, products, seen
        rows, id_indices, products, seen = (
            np.append(a, b[meets_threshold]) for a, b in zip(existing, incoming)
        )
        # Sorting on one packed integer key is several times faster than sorting on three keys.
        score_ranks = np.unique(-self.scoring.scores(products)[1], return_inverse=True)[
            1
        ]
        order = np.argsort(
            (rows * len(rows) + score_ranks) * (id_indices.max(initial=0) + 1)
            + id_indices
        )
        ranks = _ranks(rows[order])
        top_indices = order[ranks <= self.k]
        kth_indices = order[ranks == self.k]
        self.rows, self.places = (
            rows[top_indices].astype(np.int32),
            id_indices[top_indices],
        )
        self.products, self.seen = products[top_indices], seen[top_indices]
        np.maximum.at(
            self.floors, rows[kth_indices], products[kth_indices] - self.scoring.slack
        )


def _scan_tiles(
    tiles: Iterable[Tile], keys: list[str], k: int, scoring: Scoring
) -> Iterator[pa.Table]:
    """Yield the top-k lists for the queries shared by all ``tiles``.

    Only items that are in a list are retained from one tile to the next.
    """
    batches: list[tuple[slice, _TopKLists]] = []
    for tile in tiles:
        tile_item_ids = to_contiguous_array(tile.items["item_id"])
        if not batches:
            with np.errstate(over="ignore", invalid="ignore"):
                queries, groups, query_sketch, item_sketch = _group_and_sketch(
                    tile, scoring
                )
                batches = _init_top_k_lists(queries, groups, query_sketch, k, scoring)
            item_ids = tile_item_ids[:0]
        tile = tile._replace(queries=queries)
        is_in_top_k = np.zeros(len(item_ids), bool)
        for _, lists in batches:
            is_in_top_k[lists.places] = True
        item_ids = pa.concat_arrays([item_ids.filter(is_in_top_k), tile_item_ids])
        order = to_numpy(pc.sort_indices(item_ids))
        item_ids = item_ids.take(order)
        id_indices = np.argsort(order)
        old_to_new = id_indices[is_in_top_k.cumsum() - 1]
        seen_rows, seen_columns, _ = tile.marked_cells("user_id", "item_id")
        with row_wise(), np.errstate(over="ignore", invalid="ignore"):
            items, columns = _Items.of(
                id_indices[-len(tile_item_ids) :], tile.items, item_sketch
            )
            for query_slice, lists in batches:
                seen_slice = slice(
                    *np.searchsorted(seen_rows, [query_slice.start, query_slice.stop])
                )
                lists.places = old_to_new[lists.places]
                lists.meet(
                    items,
                    seen_rows[seen_slice] - query_slice.start,
                    columns[seen_columns[seen_slice]],
                )
    for _, lists in batches:
        yield lists.table(keys, item_ids)


def _group_and_sketch(
    tile: Tile, scoring: Scoring
) -> tuple[pa.Table, np.ndarray, Sketch, Sketch]:
    """Return the queries sorted by cluster, their cluster ids, and the query and item sketches.

    Clustering and sketching are skipped when they would not be worth the cost.
    """
    num_queries = len(tile.queries)
    is_large = (
        num_queries >= _MIN_GROUPED_QUERIES and len(tile.items) >= _MIN_GROUPED_ITEMS
    )
    if not (is_large and scoring.has_cones):
        return tile.queries, np.zeros(num_queries, int), Sketch(), Sketch()
    query_vectors = to_matrix(tile.queries["vec"]).astype(float, copy=False)
    query_sketch, item_sketch = fit_sketches(
        query_vectors, to_matrix(tile.items["vec"])
    )
    groups = (
        cluster_by_direction(query_sketch(query_vectors), num_queries // _GROUP_QUERIES)
        + 1
    )
    order = np.argsort(groups, kind="stable")
    return tile.queries.take(order), groups[order], query_sketch, item_sketch


def _init_top_k_lists(
    queries: pa.Table, groups: np.ndarray, sketch: Sketch, k: int, scoring: Scoring
) -> list[tuple[slice, _TopKLists]]:
    """Batch queries by cluster, capping distinct vectors per batch, and create their empty lists."""
    query_vectors = to_matrix(queries["vec"])
    is_run_start = _ranks(groups) % _MAX_TWINS == 1
    is_run_start[1:] |= (query_vectors[1:] != query_vectors[:-1]).any(axis=1)
    is_batch_start = _ranks(groups[is_run_start]) % (_PIECE_SCORES // _PIECE_ITEMS) == 1
    starts = np.flatnonzero(is_run_start)[is_batch_start].tolist()
    slices = (slice(*bounds) for bounds in pairwise([*starts, len(queries)]))
    return [
        (s, _TopKLists(queries[s], is_run_start[s], sketch, k, scoring)) for s in slices
    ]


def _ranks(rows: np.ndarray) -> np.ndarray:
    """Return each entry's 1-based position within its row. ``rows`` must be sorted ascending."""
    counts = np.bincount(rows)
    return concat_ranges(np.ones_like(counts), counts)


def _float32_error_bounds(
    query_vectors: np.ndarray, items: _Items, geometry: Geometry
) -> np.ndarray:
    """Return a per-query upper bound on the float32 score error, including underflow."""
    norms = np.linalg.norm(query_vectors, axis=1)
    width = query_vectors.shape[1]
    float32_info = np.finfo(np.float32)
    max_item_norm = items.lengths[0]
    magnitudes = geometry.magnitude(norms, max_item_norm, width)
    norm_sums = norms + max_item_norm
    error_bounds = (width + 4) * (
        float32_info.eps * magnitudes + float32_info.tiny * (1 + norm_sums)
    )
    return np.where(norm_sums < _MAX_ROUGH_LENGTH, error_bounds, np.inf)


def _top_k_candidates(
    products: np.ndarray, id_indices: np.ndarray, k: int, slack: float
):
    """Return row and column indices, in row-major order, of a superset of each row's top ``k``.

    Long rows are split into strided lanes. At least ``k`` items, and usually few more, reach the
    ``k``-th largest lane maximum, which is much cheaper to find than the ``k``-th largest item.
    """
    num_rows, num_columns = products.shape
    num_lanes = max(_LANES, 4 * k)
    lane_maxima = products
    if num_columns >= 2 * num_lanes:
        lane_maxima = (
            products[:, : num_columns - num_columns % num_lanes]
            .reshape(num_rows, -1, num_lanes)
            .max(axis=1)
        )
    kth_index = max(lane_maxima.shape[1] - k, 0)
    thresholds = np.partition(lane_maxima, kth_index, axis=1)[:, kth_index, None]
    is_candidate = products >= np.maximum(thresholds - slack, _LOWEST)
    if np.count_nonzero(is_candidate) > 4 * k * num_rows:
        # Among exact ties (e.g. for a zero vector), only the k lowest item ids can make the top k.
        dense_rows = np.flatnonzero(is_candidate.sum(axis=1) > 4 * k)
        ties = products[dense_rows] == thresholds[dense_rows]
        order = np.argsort(id_indices)
        is_surplus = ties.take(order, axis=1).cumsum(axis=1) > k
        is_candidate[dense_rows] &= ~(ties & is_surplus.take(np.argsort(order), axis=1))
    return np.divmod(np.flatnonzero(is_candidate), num_columns)
