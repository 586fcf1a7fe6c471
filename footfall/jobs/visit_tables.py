"""Tables derived from split visits: the co-visitation graph, cohorts, examples and batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.randomness import DEFAULT_SEED
from footfall.operators import histories
from footfall.operators.covisitation import (
    adjacency_links,
    covisitation,
    new_links,
    packed_adjacency,
)
from footfall.operators.sampling import training_batches
from footfall.plans.stages import content_fingerprint, materialize
from footfall.schemas import BOOLEAN, LONG, struct
from footfall.sources.delimited import write_tsv
from footfall.sources.files import join_path
from footfall.sources.tables import (
    append_batch,
    list_committed_batches,
    read_batches,
    read_table,
    write_table,
)
from footfall.sources.triples import VISIT_COLUMNS, read_triples

COVISITATION = "covisitation_words"
COHORT = "cold_start_cohort"

_MERGED_LINKS = struct(src=LONG, dst=LONG, added=BOOLEAN)


def load_or_build_adjacency(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load the packed graph of train and validation visits, building it if missing or stale."""
    visits = read_triples(spark, input_dir, histories.KNOWN_SPLITS).select(
        "user_id", "item_id"
    )
    build_fn = partial(packed_adjacency, visits)
    return materialize(
        spark, output_dir, COVISITATION, build_fn, content_fingerprint(visits)
    )


def build_covisitation(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the co-visitation graph as adjacency bitmaps and return its links.

    Two items are linked if they share a visitor in the train or validation split. An existing
    table is reused if it is complete and was built from the same visits.
    """
    return adjacency_links(load_or_build_adjacency(spark, input_dir, output_dir))


def merge_covisitation(
    existing_visits: DataFrame, new_visits: DataFrame, store_dir: str
) -> DataFrame:
    """Incrementally update the stored links of ``existing_visits`` with ``new_visits``.

    The table is built first if it does not exist. Only missing links are appended, flagged as
    ``added``, so the merge is idempotent. Returns the full table.
    """
    spark = existing_visits.sparkSession
    table_path = join_path(store_dir, "merged_covisitation")
    if not list_committed_batches(spark, table_path):
        append_batch(
            covisitation(existing_visits).withColumn("added", F.lit(False)), table_path
        )
    missing_links = new_links(
        read_batches(spark, table_path, _MERGED_LINKS), existing_visits, new_visits
    )
    append_batch(missing_links.withColumn("added", F.lit(True)), table_path)
    return read_batches(spark, table_path, _MERGED_LINKS)


def load_or_build_cohort(visits: DataFrame, output_dir: str) -> DataFrame:
    """Load the cold-start cohort from ``output_dir``, rebuilding it if ``visits`` has changed."""
    build_fn = partial(histories.cold_start_cohort, visits)
    fingerprint = content_fingerprint(visits.select("user_id"))
    return materialize(visits.sparkSession, output_dir, COHORT, build_fn, fingerprint)


def export_cold_start(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the test visits of the 15% of users with the shortest histories, in line order.

    Returns those visits with their zero-based ``position`` in the full test file.
    """
    visits = read_triples(spark, input_dir, ordered=True)
    cohort_visits = histories.cohort_slice(
        visits, load_or_build_cohort(visits, output_dir)
    )
    write_tsv(
        cohort_visits, output_dir, "cold_start_test.tsv", VISIT_COLUMNS, ["line_no"]
    )
    return cohort_visits.selectExpr(
        "line_no - 1 AS position", *VISIT_COLUMNS, "history_length"
    )


def export_examples(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write fixed-length sequence-model training and evaluation examples, partitioned by phase."""
    examples = histories.padded_examples(read_table(spark, input_dir, "visits"))
    return write_table(examples, output_dir, "examples", partition_by="phase")


def export_batches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    size: int = 32,
    epochs: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write training batches of all users, reshuffled every epoch and partitioned by epoch."""
    visits = read_table(spark, input_dir, "visits")
    batches = training_batches(visits, "user_id", size, epochs, seed)
    return write_table(batches, output_dir, "batches", partition_by="epoch")
