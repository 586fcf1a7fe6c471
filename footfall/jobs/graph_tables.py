"""Jobs that write node and edge tables for graph models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.splitting import write_node_dictionaries
from footfall.models.text import embed_words, title_texts
from footfall.operators import graphs
from footfall.operators.checkins import review_texts, to_checkins
from footfall.operators.features import identity_features
from footfall.operators.ids import encode_edges, number_nodes
from footfall.plans.stages import run_concurrently
from footfall.schemas import RATINGS, TITLES
from footfall.sources.delimited import read_csv
from footfall.sources.files import join_path, require_inputs
from footfall.sources.reports import publish_report
from footfall.sources.tables import read_table, write_table


def build_checkin_nodes(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write users and businesses as indexed ``nodes`` with sparse identity features."""
    nodes = graphs.checkin_nodes(to_checkins(read_table(spark, input_dir, "reviews")))
    return write_table(identity_features(nodes), output_dir, "nodes")


def build_checkin_edges(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write positive check-ins as bidirectional ``edges``, using the node table's indices."""
    checkins = to_checkins(read_table(spark, input_dir, "reviews"))
    edges = graphs.checkin_edges(checkins, graphs.checkin_nodes(checkins))
    return write_table(edges, output_dir, "edges")


def build_labelled_graph(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write each check-in as an edge labelled with its star rating, indexing nodes in id order."""
    reviews = read_table(spark, input_dir, "reviews")
    checkins = to_checkins(reviews).select("review_id", "user_id", "business_id")
    nodes = number_nodes(checkins)
    labelled_df = graphs.attach_edge_labels(
        encode_edges(checkins, nodes), review_texts(reviews)
    )
    edges = labelled_df.select(*checkins.columns, "user_idx", "business_idx", "label")
    output_df, _ = run_concurrently(
        spark,
        partial(write_table, edges, output_dir, "labelled_edges"),
        partial(write_node_dictionaries, nodes, output_dir),
    )
    return output_df


def build_title_vectors(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write each title's embedding, an IDF-weighted random projection of its words."""
    vectors = embed_words(
        title_texts(read_table(spark, input_dir, "titles")), "title_id"
    )
    return write_table(vectors, output_dir, "title_vectors")


def build_rating_graph(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Build nodes with features and labelled edges from ``titles.csv`` and ``ratings.csv``.

    Ratings of titles missing from the catalogue are quarantined and counted. Returns the edges.
    """
    title_path, rating_path = (
        join_path(input_dir, name) for name in ("titles.csv", "ratings.csv")
    )
    require_inputs(spark, title_path, rating_path)
    graph = graphs.rating_graph(
        read_csv(spark, title_path, TITLES, multiline=True),
        read_csv(spark, rating_path, RATINGS),
    )

    def report_unmatched_ratings() -> None:
        unmatched_df = write_table(graph.unknown_ratings, output_dir, "unknown_ratings")
        counts = unmatched_df.agg(
            F.count("*").alias("ratings"), F.count_distinct("title_id").alias("titles")
        )
        publish_report(counts, output_dir, "unknown_titles")

    edges, *_ = run_concurrently(
        spark,
        partial(write_table, graph.edges, output_dir, "edges"),
        partial(write_table, graph.titles, output_dir, "title_nodes"),
        partial(write_table, graph.users, output_dir, "user_nodes"),
        report_unmatched_ratings,
    )
    return edges
