"""Helpers for parsing delimited strings and serializing maps to JSON."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from footfall.functions.columns import ColumnOrName

LIST_SEPARATOR = ", "


def delimited_list(text: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Split ``text`` on ``separator`` without trimming. An empty string yields one empty token."""
    return F.split(text, re.escape(separator), -1)


def token_count(text: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Count the tokens produced by ``delimited_list``, returning 0 for null."""
    return F.coalesce(F.array_size(delimited_list(text, separator)), F.lit(0))


def first_token(text: ColumnOrName, separator: str = LIST_SEPARATOR) -> Column:
    """Return the text before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def map_as_json(mapping: ColumnOrName) -> Column:
    """Serialize a map to compact JSON, sorting keys so that equal maps give identical strings."""
    return F.to_json(F.map_from_entries(F.sort_array(F.map_entries(mapping))))


def maps_as_json(df: DataFrame) -> DataFrame:
    """Serialize every map column in ``df`` with ``map_as_json``."""
    map_cols = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    return (
        df.withColumns({name: map_as_json(name) for name in map_cols})
        if map_cols
        else df
    )
