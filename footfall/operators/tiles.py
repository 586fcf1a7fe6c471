"""Blocked matrix operations between a table of query vectors and a table of item vectors.

Some results depend on every item, such as ranks, full-catalogue losses and top-k scores. Both
tables are split into blocks of bounded size. Each task multiplies a query block by an item block
and reduces the product locally. Individual query-item pairs are never materialized as rows, and
neither table is broadcast or collected.
"""

import gc
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from footfall.functions.arrow import concat_ranges, iter_sorted_groups, to_numpy
from footfall.functions.columns import array_literal
from footfall.operators.bundles import map_with_streamed_table
from footfall.operators.ordering import union_by_name
from footfall.plans.checkpoints import checkpoint
from footfall.session import get_max_block_values

# Column identifying the cell (group of items) that a row belongs to or is routed to.
CELL = "_cell"

# Scores per tile: the minimum that justifies a separate task, and the maximum before splitting.
_MIN_TILE_SCORES = 1 << 21
_MAX_TILE_SCORES = 1 << 30
_MAX_PARTITIONS = 100_000
_BLOCKS_PER_COPIER = 4
_MAX_SCANNED_BLOCKS = 8
# Memory budget, in blocks, for a sweep's queries and their per-query state.
_SWEEP_BLOCKS = 4
# Materializing a sweep's items costs a job, so it must avoid replicating this many blocks.
_SPARED_BLOCKS = 4
# Above this dimension, a cell holds too few vectors to justify routing a query to it.
_MAX_INDEXED_WIDTH = 512
_STRIP_SCORES = 1 << 20

# A kernel can yield a large result in chunks instead of returning a single table.
Result = pa.Table | Iterable[pa.Table]


def strips(
    num_rows: int, num_columns: int, scores: int = _STRIP_SCORES
) -> Iterator[slice]:
    """Split a score matrix into row slices small enough to fit in the CPU cache."""
    step = max(scores // num_columns, 2)
    return (slice(start, start + step) for start in range(0, num_rows, step))


class Tile(NamedTuple):
    """A query block, an item block, and the query-item pairs that belong to them."""

    queries: pa.Table
    items: pa.Table
    pairs: pa.Table | None

    def marked_cells(self, query_key: str, item_key: str) -> tuple[np.ndarray, ...]:
        """Return each pair's row indices in ``queries`` (ascending), ``items`` and ``pairs``.

        If several queries share a key, each of them matches all pairs with that key.
        """
        if not self.pairs:
            return (np.empty(0, int),) * 3

        def encode(ids, known_ids):
            return to_numpy(pc.index_in(ids, known_ids).fill_null(-1)).astype(int)

        unique_keys = pc.unique(self.queries[query_key])
        codes = encode(self.queries[query_key], unique_keys)
        item_idx = encode(self.pairs[item_key], self.items[item_key].combine_chunks())
        pair_codes = np.where(
            item_idx < 0, -1, encode(self.pairs[query_key], unique_keys)
        )
        order = np.argsort(pair_codes)
        start, end = (
            np.searchsorted(pair_codes[order], codes, side)
            for side in ("left", "right")
        )
        pair_idx = order[concat_ranges(start, end - start)]
        return (
            np.repeat(np.arange(len(codes)), end - start),
            item_idx[pair_idx],
            pair_idx,
        )


class TileResults(NamedTuple):
    """Kernel output for all tiles. If ``is_final``, each query had all its items in one tile."""

    rows: DataFrame
    is_final: bool


class CellSize(NamedTuple):
    """The query count, item count and vector dimension of one cell."""

    cell: int
    queries: int
    items: int
    width: int

    def is_worth_indexing(self, spark: SparkSession) -> bool:
        """Return whether the cell is too large for a full scan and narrow enough to index."""
        is_large = self.items * self.width > _MAX_SCANNED_BLOCKS * get_max_block_values(
            spark
        )
        return is_large and self.width <= _MAX_INDEXED_WIDTH


class _Grid(NamedTuple):
    """The query and item block counts per cell, and the total number of partitions.

    ``copied`` holds the total number of vector values on each side after replication.
    """

    query_blocks: list[int]
    item_blocks: list[int]
    partitions: int
    copied: Counter


class _CellLayout(NamedTuple):
    """Column expressions for the first tile ID and the block counts of a row's cell."""

    first_tile: Column
    queries: Column
    items: Column


def map_blocks(
    df: DataFrame,
    block: str,
    num_partitions: int,
    kernel: Callable[[pa.Table], Result],
    schema: StructType,
    one_per_partition: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to the rows of each ``block`` ID. The caller must bound the block size.

    Blocks are assigned to partitions round-robin, because hash partitioning a few equally sized
    blocks would cause skew. Unlike grouped ``applyInArrow`` in Spark 4.1, this does not leak an
    off-heap buffer per task, which would accumulate over a long training run. Set
    ``one_per_partition`` if the block IDs are in ``[0, num_partitions)`` to skip the sort.

    Null arrays are passed to the kernel as empty arrays. Spark takes quadratic time to transfer
    consecutive null arrays to Python, and a union of different row types produces such runs.
    """

    def apply_kernel(blocks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for table in blocks:
            yield from _pieces(kernel(table))

    return _map_runs(
        df, block, 1, num_partitions, apply_kernel, schema, one_per_partition
    )


def find_partition_keys(spark: SparkSession, parts: int) -> np.ndarray:
    """Return one integer key that hashes to each of the ``parts`` partitions."""
    keys = spark.range(64 * parts).selectExpr("int(id) AS key")
    min_keys = (
        keys.groupBy(F.pmod(F.hash("key"), F.lit(parts))).agg(F.min("key")).collect()
    )
    return np.array([key for _, key in sorted(min_keys)], np.int32)


def map_copartitioned(
    dfs: Sequence[DataFrame],
    parts: int,
    kernel: Callable[[pa.Table], Result],
    schema: StructType,
) -> DataFrame:
    """Co-partition ``dfs`` by ``part`` and apply ``kernel`` to each non-empty partition.

    ``part`` must hold keys from ``find_partition_keys``. Each DataFrame is shuffled separately,
    so one that is reused in every iteration of a loop is shuffled only once per job.
    """

    def process_partition(batches):
        freeze_worker_gc()
        if non_empty_batches := list(filter(len, batches)):
            for chunk in _pieces(kernel(pa.Table.from_batches(non_empty_batches))):
                yield from chunk.to_batches()

    # Spark skips the final shuffle when the union preserves its inputs' partitioning.
    combined = union_by_name(*(df.repartition(parts, "part") for df in dfs))
    return combined.repartition(parts, "part").mapInArrow(process_partition, schema)


def _map_runs(
    df: DataFrame,
    block: str,
    length: int,
    num_partitions: int,
    kernel: Callable[[Iterator[pa.Table]], Iterator[pa.Table]],
    schema: StructType,
    one_per_partition: bool = False,
) -> DataFrame:
    """Like ``map_blocks``, but ``kernel`` iterates over runs of ``length`` consecutive blocks."""

    def process_partition(batches):
        freeze_worker_gc()
        blocks = iter_sorted_groups(batches, block)
        runs = groupby(
            blocks, lambda table: length == 1 or table[block][0].as_py() // length
        )
        for _, run in runs:
            for chunk in kernel(run):
                yield from chunk.to_batches()

    num_tasks = min(num_partitions, _MAX_PARTITIONS)
    partitioned = df.repartitionById(
        num_tasks, F.expr(f"int(pmod(`{block}` DIV {length}, {num_tasks}))")
    )
    ordered = (
        partitioned
        if one_per_partition and num_tasks == num_partitions
        else partitioned.sortWithinPartitions(block)
    )
    if array_cols := [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]:
        ordered = ordered.withColumns(
            {name: F.coalesce(name, F.array()) for name in array_cols}
        )
    return ordered.mapInArrow(process_partition, schema)


def freeze_worker_gc() -> None:
    """Exclude a Python worker's loaded modules from future garbage collections.

    A reused worker runs a full collection after every task, and traversing NumPy, pandas and
    Arrow takes longer than a short task itself. Freezes only once, so garbage cannot accumulate.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def collect_cell_sizes(
    queries: DataFrame, items: DataFrame, cell: str | None = None
) -> list[CellSize]:
    """Collect the size of each cell that has both queries and items. Assumes few cells."""
    return list(
        map(CellSize._make, _cell_sizes(queries, items, _cell_number(cell)).collect())
    )


def map_tiles(
    queries: DataFrame,
    items: DataFrame,
    kernel: Callable[[Tile], pa.Table],
    schema: StructType,
    *,
    query_key: str,
    item_key: str,
    pairs: DataFrame | None = None,
    cell: str | None = None,
    sizes: list[CellSize] | None = None,
) -> TileResults:
    """Apply ``kernel`` to tiles that cover every query-item combination exactly once.

    Both tables need a ``vec`` column. ``pairs`` has both keys, and each of its rows is routed to
    the tile containing that query and item. If ``cell`` names a column of small non-negative
    integers in all inputs, queries are matched only with items in the same cell. Pass ``sizes``
    to reuse an existing result of ``collect_cell_sizes``.
    """
    spark = queries.sparkSession
    sizes = collect_cell_sizes(queries, items, cell) if sizes is None else sizes
    grid = _plan_grid(
        sizes, get_max_block_values(spark), spark.sparkContext.defaultParallelism
    )
    tiled_df = _assign_grid_tiles(
        queries, items, pairs, {"queries": query_key, "items": item_key}, cell, grid
    )
    return TileResults(
        _apply_tile_kernel(tiled_df, grid.partitions, kernel, schema),
        max(grid.item_blocks) <= 1,
    )


def map_sweeps(
    queries: DataFrame,
    items: DataFrame,
    kernel: Callable[[Iterator[Tile]], Iterator[pa.Table]],
    schema: StructType,
    *,
    query_key: str,
    item_key: str,
    kept: int,
    pairs: DataFrame | None = None,
    cell: str | None = None,
    sizes: list[CellSize] | None = None,
) -> DataFrame:
    """Like ``map_tiles``, but ``kernel`` iterates over all tiles of one query block (a sweep).

    Each task holds its queries in memory, with ``kept`` state values per query, and streams the
    items block by block. Each query is shuffled once, with no partial results to shuffle and merge.
    Large item tables are written once and read by all tasks, so disk use is linear in both tables.
    """
    spark = queries.sparkSession
    arrow_schema = to_arrow_schema(schema)
    sizes = collect_cell_sizes(queries, items, cell) if sizes is None else sizes
    grid = _plan_sweeps(
        sizes, kept, get_max_block_values(spark), spark.sparkContext.defaultParallelism
    )
    keys = {"queries": query_key, "items": item_key}
    replication_overhead = grid.copied["items"] - sum(
        size.items * size.width for size in sizes
    )
    if replication_overhead > _SPARED_BLOCKS * get_max_block_values(spark) * len(sizes):
        results = []
        for size in sizes:
            in_cell, num_blocks = (
                _cell_number(cell) == size.cell,
                grid.query_blocks[size.cell],
            )
            inputs = (
                None if df is None else df.where(in_cell)
                for df in (queries, items, pairs)
            )
            results.append(
                _sweep_stored(*inputs, keys, num_blocks, size.width, kernel, schema)
            )
        return union_by_name(*results)
    tiled_df = _assign_grid_tiles(
        queries, items, pairs, keys, cell, grid, queries_stay=True
    )

    def run_sweep(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        tiles = (
            Tile(*(_unpack(table, role) for role in Tile._fields)) for table in tables
        )
        first = next(tiles)
        if len(query_block := first.queries):
            sweep_tiles = (
                tile._replace(queries=query_block)
                for tile in chain([first], tiles)
                if tile.items
            )
            yield from (
                chunk.select(arrow_schema.names).cast(arrow_schema)
                for chunk in kernel(sweep_tiles)
            )

    return _map_runs(
        tiled_df, "tile", max(grid.item_blocks), grid.partitions, run_sweep, schema
    )


def _sweep_stored(
    queries: DataFrame,
    items: DataFrame,
    pairs: DataFrame | None,
    keys: Mapping[str, str],
    blocks: int,
    width: int,
    kernel: Callable[[Iterator[Tile]], Iterator[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Run one cell's sweeps, with all query blocks reading the same stored copy of its items."""
    num_tasks = min(blocks, _MAX_PARTITIONS)
    arrow_schema = to_arrow_schema(schema)
    item_key = keys["items"]
    task_id = (
        F.pmod(F.xxhash64(keys["queries"]), F.lit(num_tasks)).cast("int").alias("task")
    )
    df = queries.select(task_id, *_role_columns(queries, "queries"))
    if pairs is not None:
        pairs = _cast_key_types(pairs, keys, queries, items)
        empty_vector = (
            F.array().cast(queries.schema["vec"].dataType).alias("queries_vec")
        )
        df = union_by_name(
            df, pairs.select(task_id, *_role_columns(pairs, "pairs"), empty_vector)
        )

    def run_sweep(
        table: pa.Table, item_blocks: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        freeze_worker_gc()
        query_block = _unpack(table, "queries")
        task_pairs = _unpack(table, "pairs")

        def build_tile(block: pa.Table) -> Tile:
            if task_pairs is None:
                return Tile(query_block, block, None)
            return Tile(
                query_block,
                block,
                task_pairs.filter(pc.is_in(task_pairs[item_key], block[item_key])),
            )

        if len(query_block):
            for chunk in kernel(map(build_tile, item_blocks)):
                yield chunk.select(arrow_schema.names).cast(arrow_schema)

    rows_per_block = max(get_max_block_values(queries.sparkSession) // max(width, 1), 1)
    return map_with_streamed_table(
        df.repartitionById(num_tasks, "task"), items, rows_per_block, run_sweep, schema
    )


def _assign_grid_tiles(
    queries: DataFrame,
    items: DataFrame,
    pairs: DataFrame | None,
    keys: Mapping[str, str],
    cell: str | None,
    grid: _Grid,
    queries_stay: bool = False,
) -> DataFrame:
    limit = get_max_block_values(queries.sparkSession)
    tiles_per_cell = (q * i for q, i in zip(grid.query_blocks, grid.item_blocks))
    lookups = [0, *accumulate(tiles_per_cell)], grid.query_blocks, grid.item_blocks
    layout = _CellLayout(
        *(F.get(array_literal(values), _cell_number(cell)) for values in lookups)
    )

    def prepare(df: DataFrame, role: str) -> DataFrame:
        filtered = df.where(layout.queries > 0)
        # A small table has few partitions, so repartition it to parallelize the replication.
        num_partitions = min(
            grid.copied[role] // (_BLOCKS_PER_COPIER * limit), grid.partitions
        )
        return (
            filtered.repartition(num_partitions, keys[role])
            if num_partitions > 1
            else filtered
        )

    return _deal(queries, items, pairs, keys, layout, prepare, queries_stay)


def map_cell_tiles(
    queries: DataFrame,
    items: DataFrame,
    kernel: Callable[[Tile], Result],
    schema: StructType,
    *,
    query_key: str,
    item_key: str | None = None,
    kept: int = 0,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Like ``map_tiles``, but applied within each ``CELL``, for any number of cells.

    The block counts per cell stay in a DataFrame and are joined to the inputs. Cells with more
    queries get proportionally more tiles, and items in cells without queries are skipped.
    Without an ``item_key``, each tile contains all items of its cell. The ``kept`` state values
    that the kernel holds per query count towards the block size.
    """
    spark = queries.sparkSession
    limit = get_max_block_values(queries.sparkSession)
    sizes = checkpoint(_cell_sizes(queries, items, F.col(CELL)))
    query_blocks, item_blocks = (
        F.ceil(F.col(side) * (F.col("width") + state_size) / limit) if key else F.lit(1)
        for side, key, state_size in (
            ("queries", query_key, kept),
            ("items", item_key, 0),
        )
    )
    replicated_values = (
        F.col("queries") * item_blocks + F.col("items") * query_blocks
    ) * F.col("width")
    max_cell_id, total_values = (
        sizes.agg(F.max(CELL), F.sum(replicated_values)).fillna(0).first()
    )
    grid = sizes.select(
        CELL, query_blocks.alias("_query_cuts"), item_blocks.alias("_item_cuts")
    )
    stride = 2**62 // (max_cell_id + 1) - 1 | 1
    layout = _CellLayout(
        F.col(CELL) * stride, F.col("_query_cuts"), F.col("_item_cuts")
    )
    keys = {"queries": query_key, "items": item_key or CELL}
    tiled_df = _deal(
        queries, items, pairs, keys, layout, lambda df, _: df.join(grid, CELL)
    )
    return _apply_tile_kernel(
        tiled_df,
        max(total_values // limit, spark.sparkContext.defaultParallelism),
        kernel,
        schema,
    )


def _cell_sizes(queries: DataFrame, items: DataFrame, cell_id: Column) -> DataFrame:
    return (
        queries.select(cell_id.alias(CELL), F.lit(None).cast("int").alias("width"))
        .union(items.select(cell_id, F.array_size("vec")))
        .groupBy(CELL)
        .agg(F.count_if(F.isnull("width")), F.count("width"), F.max("width"))
        .toDF(CELL, "queries", "items", "width")
        .where("queries > 0 AND items > 0")
    )


def _deal(
    queries: DataFrame,
    items: DataFrame,
    pairs: DataFrame | None,
    keys: Mapping[str, str],
    layout: _CellLayout,
    prepare: Callable[[DataFrame, str], DataFrame],
    queries_stay: bool = False,
) -> DataFrame:
    """Replicate each row to every ``tile`` that needs it, as a struct and vector named by role.

    If ``queries_stay``, each query is assigned only to its first tile.
    """

    def assign_tiles(df: DataFrame, role: str) -> DataFrame:
        """On each side, hash a row to one block if it has that key, or replicate it to all."""
        assigned = prepare(df, role)
        for (side, key), num_blocks in zip(
            keys.items(), (layout.queries, layout.items)
        ):
            hashed = F.pmod(F.xxhash64(key), num_blocks)
            replicated = F.explode(F.sequence(F.lit(0), num_blocks - 1))
            replicated = F.lit(0) if queries_stay and role == "queries" else replicated
            assigned = assigned.withColumn(
                f"_{side}_block", hashed if role in (side, "pairs") else replicated
            )
        tile_id = (
            layout.first_tile
            + F.col("_queries_block") * layout.items
            + F.col("_items_block")
        )
        return assigned.select(tile_id.alias("tile"), *_role_columns(df, role))

    tiled_dfs = [assign_tiles(queries, "queries"), assign_tiles(items, "items")]
    if pairs is not None:
        tiled_dfs.append(
            assign_tiles(_cast_key_types(pairs, keys, queries, items), "pairs")
        )
    return union_by_name(*tiled_dfs)


def _role_columns(df: DataFrame, role: str) -> list[Column]:
    vector_cols = [] if role == "pairs" else [F.col("vec").alias(f"{role}_vec")]
    return [F.struct(*df.drop("vec").columns).alias(role), *vector_cols]


def _cast_key_types(
    pairs: DataFrame, keys: Mapping[str, str], queries: DataFrame, items: DataFrame
) -> DataFrame:
    """Cast the keys of ``pairs`` to the query and item key types, since hashes depend on type."""
    key_dfs = zip(keys.values(), (queries, items))
    return pairs.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key, df in key_dfs}
    )


def _apply_tile_kernel(
    tiled_df: DataFrame,
    num_partitions: int,
    kernel: Callable[[Tile], Result],
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def apply_kernel(table: pa.Table) -> Iterator[pa.Table]:
        tile = Tile(*(_unpack(table, role) for role in Tile._fields))
        if len(tile.queries) and len(tile.items):
            yield from (
                chunk.select(arrow_schema.names).cast(arrow_schema)
                for chunk in _pieces(kernel(tile))
            )

    return map_blocks(tiled_df, "tile", num_partitions, apply_kernel, schema)


def _pieces(result: Result) -> Iterable[pa.Table]:
    return [result] if isinstance(result, pa.Table) else result


def _unpack(table: pa.Table, role: str) -> pa.Table | None:
    if role not in table.column_names:
        return None
    rows = pa.Table.from_struct_array(table[role].combine_chunks().drop_null())
    if role == "pairs":
        return rows
    return rows.append_column(
        "vec", table[f"{role}_vec"].filter(table[role].is_valid())
    )


def _cell_number(cell: str | None) -> Column:
    return F.col(cell).cast("int") if cell else F.lit(0)


def _plan_sweeps(sizes: list[CellSize], kept: int, limit: int, num_cores: int) -> _Grid:
    """Plan as few query blocks as memory and ``num_cores`` allow, since each receives all items."""
    total_scores = sum(size.queries * size.items for size in sizes)
    scores_per_task = max(math.ceil(total_scores / num_cores), _MIN_TILE_SCORES)

    num_cells = max((size.cell for size in sizes), default=0) + 1
    query_blocks = [0] * num_cells
    item_blocks = 1
    replicated_values = Counter()
    for cell, num_queries, num_items, width in sizes:
        item_blocks = max(
            item_blocks, min(math.ceil(num_items * width / limit), num_items)
        )
        blocks_for_compute = math.ceil(num_queries * num_items / scores_per_task)
        blocks_for_memory = num_queries * (width + kept) / (_SWEEP_BLOCKS * limit)
        query_blocks[cell] = min(
            blocks_for_compute * math.ceil(blocks_for_memory / blocks_for_compute),
            num_queries,
        )
        replicated_values["items"] += num_items * width * query_blocks[cell]
    return _Grid(
        query_blocks,
        [item_blocks] * num_cells,
        max(sum(query_blocks), 1),
        replicated_values,
    )


def _plan_grid(sizes: list[CellSize], limit: int, num_cores: int) -> _Grid:
    """Plan blocks of at most ``limit`` values, with enough tiles to keep ``num_cores`` busy."""
    total_scores = sum(size.queries * size.items for size in sizes)
    scores_per_tile = min(
        max(math.ceil(total_scores / num_cores), _MIN_TILE_SCORES), _MAX_TILE_SCORES
    )

    num_cells = max((size.cell for size in sizes), default=0) + 1
    query_blocks = [0] * num_cells
    item_blocks = [0] * num_cells
    replicated_values = Counter()
    for cell, num_queries, num_items, width in sizes:
        rows_per_block = max(limit // max(width, 1), 1)
        item_blocks[cell] = math.ceil(num_items / rows_per_block)
        blocks_for_compute = (
            num_queries * num_items / item_blocks[cell] / scores_per_tile
        )
        query_blocks[cell] = math.ceil(
            max(num_queries / rows_per_block, blocks_for_compute)
        )
        replicated_values["queries"] += num_queries * width * item_blocks[cell]
        replicated_values["items"] += num_items * width * query_blocks[cell]
    num_tiles = sum(q * i for q, i in zip(query_blocks, item_blocks))
    target_partitions = math.ceil(
        max(total_scores / scores_per_tile, replicated_values.total() / limit)
    )
    return _Grid(
        query_blocks,
        item_blocks,
        max(min(target_partitions, num_tiles, _MAX_PARTITIONS), 1),
        replicated_values,
    )
