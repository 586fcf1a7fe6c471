"""Feature vectors for nodes and edges, assembled from one encoder per column."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import lookup
from footfall.functions.randomness import DEFAULT_SEED, random_vector
from footfall.functions.text import first_token, token_count
from footfall.operators.ids import endpoints, sorted_ids
from footfall.operators.ordering import Numbered, number_rows

GENRE_SEPARATOR = ","

# An encoder is called as encoder(df, column, output). It returns df with the array column
# `output`, which has the same length in every row.
Encoder = Callable[[DataFrame, str, str], DataFrame]


def numeric(df: DataFrame, column: str, output: str) -> DataFrame:
    """Encode ``column`` as a single-element double array, preserving nulls."""
    return df.withColumn(output, F.array(F.col(column).cast("double")))


def one_hot(df: DataFrame, column: str, output: str) -> DataFrame:
    """One-hot encode ``column``, with categories in ascending order. Null encodes as all zeros."""
    vocabulary = sorted_ids(df.filter(F.isnotnull(column)), column, "_place")
    zeros = F.array_repeat(F.lit(0), vocabulary.total)
    indicators = F.transform(
        zeros, lambda _, idx: F.col("_place").eqNullSafe(idx).cast("int")
    )
    return df.join(vocabulary.rows, column, "left").select(
        *df.columns, indicators.alias(output)
    )


def assemble_features(
    df: DataFrame, encoders: Mapping[str, Encoder], output: str = "features"
) -> DataFrame:
    """Encode the given columns and concatenate the results into the ``output`` column."""
    encoded = df
    for column, encoder in encoders.items():
        encoded = encoder(encoded, column, f"_encoded_{column}")
    encoded_cols = (f"_encoded_{column}" for column in encoders)
    return encoded.select(*df.columns, F.concat(*encoded_cols).alias(output))


BUSINESS_ENCODERS = {
    "latitude": numeric,
    "longitude": numeric,
    "stars": numeric,
    "review_count": numeric,
    "is_open": numeric,
    "main_category": one_hot,
}


def business_features(
    businesses: DataFrame, encoders: Mapping[str, Encoder] = BUSINESS_ENCODERS
) -> DataFrame:
    """Build a feature vector per business from its columns, first category or category count."""
    enriched = businesses.withColumns(
        {
            "main_category": first_token("categories"),
            "category_count": token_count("categories"),
        }
    )
    return assemble_features(enriched, encoders).select(
        "business_id", "main_category", "category_count", "features"
    )


def title_features(titles: DataFrame) -> DataFrame:
    """Index titles in id order and one-hot encode their first genre, followed by their type."""
    attributes = titles.select(
        "title_id",
        first_token("genre", GENRE_SEPARATOR).alias("main_genre"),
        "type",
        "episodes",
    )
    indexed = number_rows(attributes, ["title_id"], "title_idx").rows
    encoded = assemble_features(indexed, {"main_genre": one_hot, "type": one_hot})
    return encoded.select("title_id", "title_idx", "main_genre", "episodes", "features")


def user_rating_features(ratings: DataFrame) -> DataFrame:
    """Index users in id order and compute the mean and count of their non-null ratings."""
    features = ratings.groupBy("user_id").agg(
        F.avg("rating").alias("mean_rating"), F.count("rating").alias("rating_count")
    )
    indexed = number_rows(features, ["user_id"], "user_idx").rows
    return indexed.select("user_id", "user_idx", "mean_rating", "rating_count")


def identity_features(nodes: Numbered) -> DataFrame:
    """Add ``features``, a sparse one-hot encoding of each node's index."""
    size = lookup("node_type", nodes.counts).alias("size")
    sparse_vector = F.struct(
        size, F.array("idx").alias("indices"), F.lit([1.0]).alias("values")
    )
    return nodes.rows.withColumn("features", sparse_vector)


def random_graph_features(
    checkins: DataFrame, dim: int = 32, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a seeded standard-normal ``vec`` for every user, business and edge."""
    edges = checkins.withColumnRenamed("review_id", "edge_id")
    elements = (
        endpoints(edges, types=("user", "business", "edge"))
        .distinct()
        .toDF("kind", "name")
    )
    return elements.withColumn("vec", random_vector(dim, seed, "kind", "name"))
