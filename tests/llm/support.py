"""Helpers for the corpus tests. All texts are synthetic."""

import os
import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from footfall.llm.rows import BROADCAST_ROWS
from footfall.llm.tables import SCHEMAS
from tests.support import LOW_LIMITS_CONF, arrow_table, sql_connection

DOCS_SCHEMA = "doc_id long, text string"
NO_BROADCAST_CONF = {**LOW_LIMITS_CONF, BROADCAST_ROWS: 0}

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "digest",
    "size",
    "node",
    "words",
    "winner",
    "count",
    "token",
    "a.b",
)


def words(seed: object, count: int) -> list[str]:
    """Generate ``count`` random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    lengths = (rng.randint(2, 8) for _ in range(count))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def random_text(seed: object, count: int) -> str:
    """Generate a string of ``count`` space-separated random words."""
    return " ".join(words(seed, count))


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the words at ``positions`` with ``mark`` followed by the word index."""
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def add_conflicting_columns(df, *extra_columns: str):
    """Add columns whose names collide with the operators' internal and output columns."""
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def collect_by_id(df, column: str = "doc_id") -> dict:
    """Collect the rows into a dict keyed by ``column``."""
    return {row[column]: row for row in df.collect()}


def write_corpus(folder: Path, **tables) -> str:
    """Write all corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = arrow_table(tables.get(name, []), StructType.fromDDL(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_corpus_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables of a dataset."""
    with sql_connection() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                os.path.join(folder, f"{name}.parquet")
            ).create_view(name)
        return pa.table(connection.sql(sql))


def run_sql_on_dataframes(sql: str, **dataframes) -> pa.Table:
    """Run DuckDB SQL over small DataFrames."""
    with sql_connection() as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))
