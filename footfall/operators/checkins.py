"""Check-ins: reviews projected to their user, business, timestamp and rating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import sum_columns
from footfall.schemas import CHECKINS, REVIEW_TEXTS, VOTE_COLUMNS

TIME_ORDER = ("date", "review_id")
POSITIVE_STARS = 4


def checkin_columns(reviews: DataFrame) -> DataFrame:
    """Select the check-in columns, dropping review text and votes."""
    return reviews.select(*CHECKINS.names)


def to_checkins(reviews: DataFrame) -> DataFrame:
    """Select the check-in columns of reviews with a non-null user and date."""
    return checkin_columns(reviews).filter(F.isnotnull("user_id") & F.isnotnull("date"))


def review_texts(reviews: DataFrame) -> DataFrame:
    """Return each review's text with ``reactions``, the sum of its three vote counts."""
    return reviews.withColumn("reactions", sum_columns(VOTE_COLUMNS)).select(
        *REVIEW_TEXTS.names
    )


def reshape_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into a narrow check-in table for modelling and a wide review text table."""
    return checkin_columns(reviews), review_texts(reviews)


def is_positive(rating_col: str = "stars", min_stars: float = POSITIVE_STARS) -> Column:
    """Return a predicate for ratings high enough to count as implicit positive feedback."""
    return F.col(rating_col) >= min_stars


def filter_positive(
    df: DataFrame, rating_col: str = "stars", min_stars: float = POSITIVE_STARS
) -> DataFrame:
    """Keep the rows with positive feedback; rows with a null rating are dropped."""
    return df.filter(is_positive(rating_col, min_stars))


def visit_frequency(checkins: DataFrame, *group_cols: str) -> DataFrame:
    """Count check-ins by ``group_cols``, user, business and timestamp."""
    grouped = checkins.groupBy(*group_cols, "user_id", "business_id", "date")
    return grouped.agg(F.count("*").alias("frequency"))
