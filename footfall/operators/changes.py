"""Versions of keyed records, and the differences between two states of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.groups import top_rows


def last_versions(records: DataFrame, key: str) -> DataFrame:
    """For each ``key`` the record written last, with its ``line_no`` as ``source_line``."""
    newest = top_rows(records, [key], [F.desc("line_no")], 1, "_age")
    return newest.drop("_age").withColumnRenamed("line_no", "source_line")


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The rows that differ, with ``change``: ``added``, ``removed`` or ``updated``.

    ``key`` is unique and not null. Elsewhere null equals null. A removed row shows its old values.
    """
    values = [name for name in new.columns if name != key]
    before, after = F.col("before"), F.col("after")
    both = old.select(key, F.struct(*values).alias("before")).join(
        new.select(key, F.struct(*values).alias("after")), key, "full"
    )
    change = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("updated")
    )
    return (
        both.filter(~before.eqNullSafe(after))
        .select(key, F.coalesce(after, before).alias("shown"), change.alias("change"))
        .select(key, "shown.*", "change")
    )
