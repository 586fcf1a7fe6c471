"""Queries that build check-in, rating and co-visitation graphs and their features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.randomness import DEFAULT_SEED
from footfall.jobs import export, graph_tables, visit_tables
from footfall.models import propagation, text
from footfall.operators import (
    covisitation,
    features,
    graphs,
    neighborhoods,
    sampling,
    splits,
)
from footfall.operators.histories import KNOWN_SPLITS, filter_splits, known_visits
from footfall.operators.ids import number_nodes
from footfall.plans.checkpoints import checkpoint, scratch_folder
from footfall.queries.inputs import (
    checkins,
    load_positive_edges,
    load_embeddings,
    load_visits,
)
from footfall.sources.tables import read_table


def _training_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.temporal_edge_split(load_positive_edges(spark, data_dir)).part(
        "train"
    )


def checkin_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-business graph's nodes, with contiguous indices per node type."""
    nodes = graph_tables.build_checkin_nodes(
        spark, data_dir, scratch_folder(spark, "graph")
    )
    feature_size = F.col("features.size").alias("feature_size")
    return nodes.select("node_type", "node_id", "idx", feature_size, "degree")


def checkin_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-business graph's indexed, timestamped positive edges in both directions."""
    return graph_tables.build_checkin_edges(
        spark, data_dir, scratch_folder(spark, "graph")
    )


def sorted_id_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one edge per check-in, labelled with its star rating, indexing nodes in ID order."""
    return graph_tables.build_labelled_graph(
        spark, data_dir, scratch_folder(spark, "graph")
    )


def rating_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating-graph job on the catalogue's CSV export and return the labelled edges."""
    source_dir = export.export_catalog(
        spark, data_dir, scratch_folder(spark, "catalog")
    )
    return graph_tables.build_rating_graph(
        spark, source_dir, scratch_folder(spark, "graph")
    )


def temporal_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent prior edges for each endpoint of every training edge."""
    train_edges = checkpoint(_training_edges(spark, data_dir))
    return neighborhoods.temporal_neighbors(train_edges, train_edges)


def evaluation_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's three-hop neighbourhood, using only edges before the test period."""
    edges = load_positive_edges(spark, data_dir)
    test_start = splits.start_of_test(splits.temporal_edge_split(edges))
    return neighborhoods.snapshot_subgraphs(edges.filter(F.col("date") < test_start))


def training_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of each training edge's point-in-time three-hop subgraph."""
    train_edges = checkpoint(_training_edges(spark, data_dir))
    return neighborhoods.temporal_subgraphs(train_edges, train_edges).drop("date")


def training_subgraph_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and latest date of each training edge's point-in-time three-hop subgraph."""
    train_edges = checkpoint(_training_edges(spark, data_dir))
    return neighborhoods.temporal_subgraph_sizes(train_edges, train_edges)


def negative_edges(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each positive training edge with two uniformly sampled negative edges."""
    train_edges = _training_edges(spark, data_dir).select(
        "review_id", "user_id", "business_id"
    )
    examples = sampling.negative_edges(
        train_edges, number_nodes(checkins(spark, data_dir)), seed=seed
    )
    return examples.select("review_id", "draw", "label", "user_id", "business_id")


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse user-item matrix of summed frequencies and its row-normalised variants."""
    return graphs.with_row_shares(
        graphs.interaction_matrix(known_visits(load_visits(spark, data_dir)))
    )


def covisitation_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the item pairs that share a visitor, from the exported visit triples."""
    source_dir = export.export_visits(
        spark, data_dir, scratch_folder(spark, "triples"), KNOWN_SPLITS
    )
    return visit_tables.build_covisitation(
        spark, source_dir, scratch_folder(spark, "links")
    )


def covisitation_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the validation visits into the co-visitation table built from the training visits."""
    train_visits, validation_visits = (
        filter_splits(load_visits(spark, data_dir), split) for split in KNOWN_SPLITS
    )
    return visit_tables.merge_covisitation(
        train_visits, validation_visits, scratch_folder(spark, "links")
    )


def normalized_covisitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-visitation graph with symmetric degree normalisation."""
    return covisitation.normalized_covisitation(
        known_visits(load_visits(spark, data_dir))
    )


def covisitation_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's exact co-visitation degree without materialising the graph."""
    return covisitation.covisitation_degrees(known_visits(load_visits(spark, data_dir)))


def approx_covisitation_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's co-visitation degree in time linear in the number of visits."""
    return covisitation.approx_covisitation_degrees(
        known_visits(load_visits(spark, data_dir))
    )


def propagate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node embeddings on the training graph with three supplied mean-aggregation layers."""
    nodes = propagation.propagate_features(
        *load_embeddings(spark, data_dir),
        filter_splits(load_visits(spark, data_dir), "train"),
        read_table(spark, data_dir, "layer_weights"),
    )
    return nodes.selectExpr("kind", "node_id", "posexplode(vec) AS (dim, value)")


def temporal_edge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training visit from its point-in-time neighbourhood using the supplied layers."""
    return propagation.temporal_edge_scores(
        *load_embeddings(spark, data_dir),
        filter_splits(load_visits(spark, data_dir), "train"),
        read_table(spark, data_dir, "layer_weights"),
    )


def title_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each title's first genre and its type."""
    return features.title_features(read_table(spark, data_dir, "titles"))


def title_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each title as an IDF-weighted random projection of its words."""
    return text.embed_words(
        text.title_texts(read_table(spark, data_dir, "titles")), "title_id"
    )


def user_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating and rating count as node features."""
    return features.user_rating_features(read_table(spark, data_dir, "ratings"))


def business_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    encoders: Mapping[str, features.Encoder] = features.BUSINESS_ENCODERS,
) -> DataFrame:
    """Build business feature vectors, by default from location, statistics and first category."""
    return features.business_features(
        read_table(spark, data_dir, "businesses"), encoders
    )


def random_graph_features(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Initialise the check-in graph's node and edge features with seeded standard-normal values."""
    return features.random_graph_features(checkins(spark, data_dir), seed=seed)
