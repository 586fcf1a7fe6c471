"""Embeddings of catalogue texts, for use as item features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.randomness import DEFAULT_SEED, random_vector
from footfall.functions.vectors import l2_normalize, sum_vectors
from footfall.operators.groups import prepare_for_skew_join


def embed_words(
    texts: DataFrame, key_col: str, dim: int = 64, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Embed ``text`` as an L2-normalized ``vec`` per ``key_col``, by random projection of its words.

    Each word gets a seeded random vector weighted by its inverse document frequency (IDF), and a
    text's embedding is the sum over its distinct words. Texts that share words get similar vectors,
    but unlike a sentence model this captures no semantics. A text with no words gets a zero vector.
    """
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    words = texts.select(
        key_col, F.explode_outer(F.array_distinct(tokens)).alias("word")
    )
    idf = F.log1p(F.lit(texts.count()) / F.count("*")).alias("rarity")
    return (
        words.join(
            prepare_for_skew_join(words.groupBy("word").agg(idf)), "word", "left"
        )
        .fillna(0.0, ["rarity"])
        .withColumn("vec", random_vector(dim, seed, "word"))
        .groupBy(key_col)
        .agg(sum_vectors("vec", dim, "rarity").alias("vec"))
        .withColumn("vec", l2_normalize("vec"))
    )


def title_texts(titles: DataFrame) -> DataFrame:
    """Concatenate each title's name, genres and type into a single ``text`` column."""
    return titles.select(
        "title_id", F.concat_ws(". ", "name", "genre", "type").alias("text")
    )
