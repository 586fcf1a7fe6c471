"""Schemas for the input tables and the intermediate files passed between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
STRING_MAP = MapType(STRING, STRING)
VECTOR = ArrayType(DOUBLE)
FLOAT_VECTOR = ArrayType(FloatType())

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
SPLITS = ("train", "validation", "test")

# Compliment types, each with its own count column in the users table.
COMPLIMENT_KINDS = (
    "hot",
    "more",
    "profile",
    "cute",
    "list",
    "note",
    "plain",
    "cool",
    "funny",
    "writer",
    "photos",
)
COMPLIMENT_COLUMNS = tuple(f"compliment_{kind}" for kind in COMPLIMENT_KINDS)
VOTE_COLUMNS = ("useful", "funny", "cool")


def struct(*base: StructField, **fields: DataType) -> StructType:
    """Build a schema from the ``base`` fields followed by one nullable field per keyword."""
    return StructType(
        [*base, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


REVIEWS = struct(
    review_id=STRING,
    user_id=STRING,
    business_id=STRING,
    stars=DOUBLE,
    useful=LONG,
    funny=LONG,
    cool=LONG,
    text=STRING,
    date=TIMESTAMP_NTZ,
)
BUSINESSES = struct(
    business_id=STRING,
    name=STRING,
    city=STRING,
    state=STRING,
    postal_code=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    stars=DOUBLE,
    review_count=LONG,
    is_open=INT,
    attributes=STRING_MAP,
    categories=STRING,
    hours=STRING_MAP,
)
USERS = struct(
    user_id=STRING,
    name=STRING,
    review_count=LONG,
    yelping_since=TIMESTAMP_NTZ,
    useful=LONG,
    funny=LONG,
    cool=LONG,
    elite=STRING,
    friends=STRING,
    fans=LONG,
    average_stars=DOUBLE,
    **dict.fromkeys(COMPLIMENT_COLUMNS, LONG),
)
PHOTOS = struct(photo_id=STRING, business_id=STRING, caption=STRING, label=STRING)
FEED_LINES = struct(line_no=LONG, feed=STRING, line=STRING)
VISITS = struct(line_no=LONG, split=STRING, user_id=LONG, item_id=LONG, frequency=LONG)
ITEM_VECTORS = struct(
    item_id=LONG, vec=VECTOR, graph_vec=VECTOR, attention_vec=VECTOR, conv_vec=VECTOR
)
NODE_VECTORS = struct(node_id=LONG, kind=STRING, vec=VECTOR)
LAYER_WEIGHTS = struct(layer=STRING, weight=VECTOR, bias=VECTOR)
FACTS = struct(head=LONG, rel=LONG, tail=LONG)
KG_FACTS = struct(*FACTS, split=STRING)
TITLES = struct(title_id=LONG, name=STRING, type=STRING, genre=STRING, episodes=STRING)
RATINGS = struct(user_id=LONG, title_id=LONG, rating=DOUBLE, rated_at=LONG)

CHECKINS = struct(
    review_id=STRING,
    user_id=STRING,
    business_id=STRING,
    stars=DOUBLE,
    date=TIMESTAMP_NTZ,
)
REVIEW_TEXTS = struct(
    review_id=STRING,
    user_id=STRING,
    business_id=STRING,
    text=STRING,
    stars=DOUBLE,
    reactions=LONG,
)

TABLES = {
    "reviews": REVIEWS,
    "businesses": BUSINESSES,
    "users": USERS,
    "photos": PHOTOS,
    "feed_lines": FEED_LINES,
    "visits": VISITS,
    "item_vectors": ITEM_VECTORS,
    "node_vectors": NODE_VECTORS,
    "layer_weights": LAYER_WEIGHTS,
    "kg_facts": KG_FACTS,
    "titles": TITLES,
    "ratings": RATINGS,
}

# Maps each record type in the review site's data dump to its target table.
DUMP_TABLES = {
    "review": "reviews",
    "photo": "photos",
    "business": "businesses",
    "user": "users",
}
