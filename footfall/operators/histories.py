"""Build sequences, model examples, cohorts and training targets from user visit histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.sequences import (
    SEQUENCE_LENGTH,
    masked_pair_count,
    non_pad_mask,
    pad_sequence,
)
from footfall.operators.groups import OrderedGroups, ordered_list, top_n_per_group
from footfall.operators.splits import split_by_position
from footfall.plans.checkpoints import checkpoint
from footfall.schemas import SPLITS
from footfall.session import get_shuffle_partitions

# Splits available to the model as user history at test time.
KNOWN_SPLITS = ("train", "validation")
COLD_START_SHARE = 0.15

# Target weights for history items (lambda) and label items (delta), and the label smoothing
# fraction that is distributed uniformly over the catalogue.
HISTORY_WEIGHT = 1.0
LABEL_WEIGHT = 4.0
SMOOTHING = 0.03

# Encoded values are offset by 1 to reserve 0 for padding.
_CODED_ENTRY = "struct(line_no, item_id + 1 AS item, frequency + 1 AS count)"


def filter_splits(visits: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return visits.filter(F.col("split").isin(*splits))


def known_visits(visits: DataFrame) -> DataFrame:
    """Return the train and validation visits."""
    return filter_splits(visits, *KNOWN_SPLITS)


def history_entries(
    visits: DataFrame,
    splits: Sequence[str] = KNOWN_SPLITS,
    length: int = SEQUENCE_LENGTH,
    keep: str = "first",
) -> DataFrame:
    """Return up to ``length`` visits per user as model input, with a zero-based ``position``.

    Histories follow the order of ``splits``, then ``line_no``. ``keep`` selects whether longer
    histories are truncated to their ``first`` or ``last`` entries.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    order = [F.array_position(F.lit(list(splits)), F.col("split")), F.col("line_no")]
    entries = filter_splits(visits, *splits)
    if keep == "last":
        entries = top_n_per_group(
            entries, ["user_id"], [key.desc() for key in order], length, "position"
        )
    ranked = top_n_per_group(entries, ["user_id"], order, length, "position")
    return ranked.withColumn("position", F.col("position") - 1)


def history_lengths(visits: DataFrame) -> DataFrame:
    """Count each user's visits across all splits."""
    return visits.groupBy("user_id").agg(F.count("*").alias("history_length"))


def history_length_distribution(visits: DataFrame) -> DataFrame:
    """Return each user's history length and the number of users with that length."""
    lengths = history_lengths(visits)
    histogram = lengths.groupBy("history_length").agg(
        F.count("user_id").alias("users_with_length")
    )
    # Safe to broadcast: n visits produce fewer than sqrt(2n) distinct lengths.
    return lengths.join(F.broadcast(histogram), "history_length").select(
        "user_id", "history_length", "users_with_length"
    )


def cold_start_cohort(visits: DataFrame, share: float = COLD_START_SHARE) -> DataFrame:
    """Select the ``share`` of users with the shortest histories, breaking ties by lowest id."""
    lengths = checkpoint(history_lengths(visits))
    order = ["history_length", "user_id"]
    return split_by_position(lengths, order, F.col(order[0]), {"cohort": share}).part(
        "cohort"
    )


def cohort_slice(
    visits: DataFrame, cohort: DataFrame, split: str = "test"
) -> DataFrame:
    """Return the cohort's visits in one split, joined with the cohort's columns."""
    return filter_splits(visits, split).join(cohort, "user_id")


def _sequences_by_split(visits: DataFrame) -> DataFrame:
    """Pivot to one row per user, with an array column of ``item`` and ``count`` codes per split."""
    agg_exprs = (
        f"sort_array(collect_list(if(split = '{split}', {_CODED_ENTRY}, NULL))) AS {split}"
        for split in SPLITS
    )
    return visits.groupBy("user_id").agg(*map(F.expr, agg_exprs))


def user_sequences(visits: DataFrame) -> DataFrame:
    """Return full item and count code sequences per user and split, empty if it has no visits."""
    keys = ["user_id", "split"]
    encoded = visits.select(*keys, F.expr(_CODED_ENTRY).alias("entry")).select(
        *keys, "entry.*"
    )
    sequences = OrderedGroups.of(encoded, keys, ["line_no"]).lists("item", "count")
    spine = (
        visits.select("user_id")
        .distinct()
        .withColumn("split", F.explode(F.lit(list(SPLITS))))
    )
    codes = (
        f"coalesce(entries.{name}, array()) AS {name}_codes"
        for name in ("item", "count")
    )
    return spine.join(sequences, keys, "left").selectExpr(*keys, *codes)


def user_sequence_pages(
    visits: DataFrame, page_size: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Paginate the non-empty ``user_sequences``, for histories too long to fit in one row."""
    keys = ["user_id", "split"]
    numbered = OrderedGroups.of(visits, keys, ["line_no"]).with_position().rows
    pages = numbered.groupBy(*keys, F.expr(f"position DIV {page_size} AS page")).agg(
        F.expr(f"sort_array(collect_list({_CODED_ENTRY})) AS codes")
    )
    return pages.selectExpr(
        *keys, "page", "codes.item AS item_codes", "codes.count AS count_codes"
    )


def sequence_examples(visits: DataFrame) -> DataFrame:
    """Build two examples per user, each with ``inputs``, ``counts`` and ``labels``.

    The ``training`` example predicts validation from train; the ``evaluation`` example predicts
    test from both.
    """
    phases_expr = """inline(array(
        struct('training' AS phase, train.item AS inputs,
               validation.count AS counts, validation.item AS labels),
        struct('evaluation' AS phase, concat(train.item, validation.item) AS inputs,
               concat(train.count, validation.count) AS counts, test.item AS labels)
    ))"""
    return _sequences_by_split(visits).selectExpr("user_id", phases_expr)


def padded_examples(visits: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Return ``sequence_examples`` truncated or padded to ``length``, with their masks.

    Entries beyond ``length`` cannot appear in the result, so they are dropped before the shuffle.
    """
    truncated = top_n_per_group(visits, ["user_id", "split"], ["line_no"], length)
    # Padding makes rows much larger, so avoid coalescing them into a few partitions first.
    repartitioned = truncated.repartition(
        get_shuffle_partitions(visits.sparkSession), "user_id"
    )
    input_length = F.least(F.array_size("inputs"), F.lit(length))
    return sequence_examples(repartitioned).select(
        "user_id",
        "phase",
        *(
            pad_sequence(name, length).alias(name)
            for name in ("inputs", "counts", "labels")
        ),
        input_length.alias("input_length"),
        non_pad_mask(input_length, length).alias("non_pad"),
        masked_pair_count(input_length, length).alias("masked_pairs"),
    )


def history_subgraph(
    entries: DataFrame, degrees: DataFrame, true_diagonal: bool = False
) -> DataFrame:
    """Compute each user's normalised co-visitation weights between positions ``p`` and ``q``.

    All items in a history are connected through that user, so the weights depend only on the
    degrees. The self-loop weight of ``q`` is added to every row, or only where ``p = q`` if
    ``true_diagonal`` is set. Each user's matrix is bounded by the model's input length.
    """
    degree_lists = (
        entries.join(degrees, "item_id")
        .repartition(get_shuffle_partitions(entries.sparkSession), "user_id")
        .groupBy("user_id")
        .agg(
            ordered_list("position", "degree")["degree"]
            .cast("array<double>")
            .alias("degrees")
        )
    )
    self_weight = "if(p = q, 1 / q_degree, 0)" if true_diagonal else "1 / q_degree"
    return (
        degree_lists.selectExpr(
            "user_id", "posexplode(degrees) AS (p, p_degree)", "degrees"
        )
        .selectExpr("user_id", "p", "p_degree", "posexplode(degrees) AS (q, q_degree)")
        .selectExpr(
            "user_id",
            "p",
            "q",
            f"1 / sqrt(p_degree * q_degree) + {self_weight} AS weight",
        )
    )


def target_items(visits: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Return the items in each user's training example; ``is_label`` flags validation items."""
    truncated = top_n_per_group(
        known_visits(visits), ["user_id", "split"], ["line_no"], length
    )
    is_label = F.bool_or(F.col("split") == "validation").alias("is_label")
    return truncated.groupBy("user_id", "item_id").agg(is_label)


def soft_labels(
    visits: DataFrame,
    history_weight: float = HISTORY_WEIGHT,
    label_weight: float = LABEL_WEIGHT,
) -> DataFrame:
    """Compute ``y`` for ``target_items``. An item in both history and labels counts as a label."""
    y = F.when(F.col("is_label"), float(label_weight)).otherwise(float(history_weight))
    return target_items(visits).select("user_id", "item_id", y.alias("y"))


def soft_targets(
    visits: DataFrame,
    history_weight: float = HISTORY_WEIGHT,
    label_weight: float = LABEL_WEIGHT,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return ``soft_labels`` with a label-smoothed ``target`` column.

    User-item pairs missing from the result have an implicit target of ``smoothing / items``.
    """
    baseline = F.try_divide(
        F.lit(smoothing), visits.agg(F.count_distinct("item_id")).scalar()
    )
    target = F.col("y") * (1 - smoothing) + (1 - F.col("y")) * baseline
    return soft_labels(visits, history_weight, label_weight).withColumn(
        "target", target
    )
