"""Review, user and business retention across a sequence of filter stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.ordering import union_by_name

_COUNTED = ("reviews", "users", "businesses")


def retention_by_stage(reviews: DataFrame, stage_flags: list[Column]) -> DataFrame:
    """Return one row per stage (numbered from 1) comparing its input with its output.

    ``stage_flags[0]`` marks the reviews in the first stage's input and ``stage_flags[s]`` marks
    those in the output of stage ``s``. All stages are computed in one pass: rows are counted per
    stage for each user and each business, then aggregated into a single row of totals.
    """
    entity_keys = F.inline(
        F.array(
            F.struct(F.lit(True).alias("is_user"), F.col("user_id").alias("owner")),
            F.struct(
                F.lit(False).alias("is_user"), F.col("business_id").alias("owner")
            ),
        )
    )
    stages = range(len(stage_flags))
    entity_counts = (
        reviews.select(
            entity_keys, *(flag.alias(f"in_{s}") for s, flag in enumerate(stage_flags))
        )
        .filter("owner IS NOT NULL OR NOT is_user")
        .groupBy("is_user", "owner")
        .agg(*(F.expr(f"count_if(in_{s}) AS rows_{s}") for s in stages))
    )
    totals = entity_counts.selectExpr(*(_stage_totals(s) for s in stages))
    stage_structs = ", ".join(
        f"struct({s} AS stage, totals_{s - 1} AS before, totals_{s} AS after)"
        for s in stages[1:]
    )
    return totals.selectExpr(f"inline(array({stage_structs}))").selectExpr(
        "stage",
        *(
            f"{side}.{name} AS {name}_{side}"
            for name in _COUNTED
            for side in ("before", "after")
        ),
        *(
            f"try_divide(100D * after.{name}, before.{name}) AS {name}_pct"
            for name in _COUNTED
        ),
        "before.mean_length AS mean_length_before",
        "after.mean_length AS mean_length_after",
        "after.max_length",
        "after.min_length",
    )


def _stage_totals(stage: int) -> str:
    count_col = f"rows_{stage}"
    length_expr = f"if(is_user AND {count_col} > 0, {count_col}, NULL)"
    return f"""struct(
        coalesce(sum(if(is_user, 0, {count_col})), 0) AS reviews,
        count({length_expr}) AS users,
        count_if(NOT is_user AND owner IS NOT NULL AND {count_col} > 0) AS businesses,
        avg({length_expr}) AS mean_length,
        max({length_expr}) AS max_length,
        min({length_expr}) AS min_length
    ) AS totals_{stage}"""


def retention_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a single row of retention metrics comparing any two sets of reviews."""
    combined = union_by_name(
        before.select("user_id", "business_id", F.lit(False).alias("kept")),
        after.select("user_id", "business_id", F.lit(True).alias("kept")),
    )
    return retention_by_stage(combined, [~F.col("kept"), F.col("kept")]).drop("stage")
