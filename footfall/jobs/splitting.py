"""Jobs that split and encode curated check-ins for model training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.curate import checkin_path, read_checkins
from footfall.operators import encoding
from footfall.operators.checkins import TIME_ORDER
from footfall.operators.ids import CHECKIN_NODES, node_id_mapping
from footfall.operators.ordering import Numbered
from footfall.operators.splits import split_checkins
from footfall.plans.checkpoints import checkpoint
from footfall.plans.stages import run_concurrently
from footfall.sources.delimited import sanitize_csv_name, write_csv, write_dictionary
from footfall.sources.files import join_path, require_inputs
from footfall.sources.tables import write_table
from footfall.sources.triples import split_paths, write_splits

TRIPLES = "triples"

_SPLIT_FILES = ("train", "test")


def split_csv_paths(base_dir: str) -> list[str]:
    """Return the paths of the train and test CSVs written by ``split``."""
    return [join_path(base_dir, sanitize_csv_name(name)) for name in _SPLIT_FILES]


def dictionary_file(kind: str) -> str:
    """Return the file name of the index-to-id mapping for a node type."""
    return f"{kind}_ids.tsv"


def encoded_paths(base_dir: str) -> list[str]:
    """Return all output paths written by ``encode``."""
    names = [TRIPLES, *map(dictionary_file, CHECKIN_NODES)]
    return [*split_paths(base_dir), *(join_path(base_dir, name) for name in names)]


def write_node_dictionaries(nodes: Numbered, output_dir: str) -> None:
    """Write the index-to-id mappings for users and businesses."""

    def write(kind: str) -> None:
        id_mapping = node_id_mapping(nodes, kind)
        write_dictionary(
            id_mapping, output_dir, dictionary_file(kind), f"{kind}_idx", f"{kind}_id"
        )

    run_concurrently(
        nodes.rows.sparkSession, *(partial(write, kind) for kind in CHECKIN_NODES)
    )


def write_split(checkins: DataFrame, output_dir: str) -> DataFrame:
    """Split any check-in DataFrame and write the train and test CSVs. See ``split``."""
    labelled_df = checkpoint(split_checkins(checkins))

    def write(name: str) -> None:
        split_df = labelled_df.filter(F.col("split") == name).drop("split")
        write_csv(split_df, output_dir, name, TIME_ORDER)

    run_concurrently(
        checkins.sparkSession, *(partial(write, name) for name in _SPLIT_FILES)
    )
    return labelled_df


def split(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Split ``checkin.csv`` by time into ``train.csv`` and ``test.csv``, sorted chronologically.

    Train keeps positive check-ins; test keeps check-ins of users seen in train. Returns these
    rows with a ``split`` column, plus test-period rows excluded from both files, labelled ``cold``.
    """
    return write_split(read_checkins(spark, checkin_path(input_dir)), output_dir)


def encode(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Encode ``train.csv`` and ``test.csv`` as three split files of integer-indexed triples.

    Also writes the user and business id mappings and the ``triples`` table, which holds both
    indices and original ids. Returns that table.
    """
    paths = split_csv_paths(input_dir)
    require_inputs(spark, *paths)
    train_df, test_df = (read_checkins(spark, path) for path in paths)
    encoded_df, nodes = encoding.encode_split_triples(checkpoint(train_df), test_df)
    triples = write_table(encoded_df, output_dir, TRIPLES)
    columns = ["user_idx", "business_idx", "frequency"]
    run_concurrently(
        spark,
        partial(write_splits, triples, output_dir, columns, ["position"]),
        partial(write_node_dictionaries, nodes, output_dir),
    )
    return triples


def export_knowledge_graph(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Export ``checkin.csv`` as knowledge-graph split files with a shared entity id space.

    The three split files list user, business and frequency chronologically; ``entities.tsv`` and
    ``relations.tsv`` map names to indices. Returns the encoded triples.
    """
    graph = encoding.kg_triples(read_checkins(spark, checkin_path(input_dir)))
    triples = write_table(graph.triples, output_dir, TRIPLES)
    relations = spark.range(1, numPartitions=1).select(
        F.lit(encoding.REVIEW_RELATION).alias("rel"),
        F.lit(encoding.REVIEW_RELATION_NAME).alias("name"),
    )
    columns = ["user_id", "business_id", "frequency"]
    run_concurrently(
        spark,
        partial(write_splits, triples, output_dir, columns, encoding.VISIT_ORDER),
        partial(
            write_dictionary,
            graph.entities,
            output_dir,
            "entities.tsv",
            "entity",
            "name",
        ),
        partial(
            write_dictionary, relations, output_dir, "relations.tsv", "rel", "name"
        ),
    )
    return triples.select(
        "split", "head", "rel", "tail", "head_name", "tail_name", "date", "frequency"
    )
