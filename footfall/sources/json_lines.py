"""Strict JSON Lines: one object per line, with each field type-checked against a schema.

Spark's built-in JSON reader is permissive and can mask corrupt data: it ignores text after the
first value, expands arrays into rows and coerces numbers to strings. Parsing into a variant keeps
each value's JSON type, so invalid lines can be rejected and invalid fields nulled within the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall import schemas
from footfall.functions.time import parse_time
from footfall.operators.ordering import number_rows
from footfall.plans.checkpoints import checkpoint
from footfall.sources.files import output_path
from footfall.sources.lines import read_lines

MALFORMED = "malformed"
MISSING_KEY = "missing_key"

# Maps each record type to its schema and required fields.
RECORD_KINDS = {
    "review": (schemas.REVIEWS, ("review_id", "business_id")),
    "business": (schemas.BUSINESSES, ("business_id",)),
    "user": (schemas.USERS, ("user_id",)),
    "photo": (schemas.PHOTOS, ("photo_id",)),
}

# The parser stops after the first value. To detect trailing content, wrap the line in an array
# with its hash as a sentinel: the hash is the second element only if nothing follows the value.
_PARSE_WRAPPED_LINE = "try_parse_json(concat('[', line, ',', xxhash64(line), ']'))"
_IS_SINGLE_OBJECT = r"""
    line RLIKE r'\A[ \t\r\n]*\{' AND try_variant_get(_parsed, '$[1]', 'bigint') <=> xxhash64(line)
"""


def parse_json_lines(
    lines: DataFrame, schema: StructType = StructType(), required: Sequence[str] = ()
) -> DataFrame:
    """Parse the ``line`` column, adding a rejection ``reason`` and the fields of ``schema``.

    ``reason`` is null for a valid line, ``malformed`` if the line is not exactly one strict
    JSON object, and ``missing_key`` if a ``required`` field is not a string. Missing or wrongly
    typed fields are null. Duplicate keys resolve to the last value, which requires
    ``spark.sql.variant.allowDuplicateKeys``; this function enables it on the session.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    has_keys = " AND ".join(
        [f"{_json_type_sql(name)} <=> 'STRING'" for name in required] or ["true"]
    )
    reason = f"""CASE WHEN NOT coalesce({_IS_SINGLE_OBJECT}, false) THEN '{MALFORMED}'
                      WHEN NOT ({has_keys}) THEN '{MISSING_KEY}' END AS reason"""
    # Using explode() stops the optimizer from inlining the parse into every downstream filter.
    parsed = lines.selectExpr("*", f"explode(array({_PARSE_WRAPPED_LINE})) AS _parsed")
    fields = [_extract_typed_field(field).alias(field.name) for field in schema]
    return parsed.select(
        *(f"`{name}`" for name in lines.columns), F.expr(reason), *fields
    )


def _field_value_sql(name: str, sql_type: str) -> str:
    return f"try_variant_get(_parsed, '$[0][\"{name}\"]', '{sql_type}')"


def _json_type_sql(name: str) -> str:
    return f"schema_of_variant({_field_value_sql(name, 'variant')})"


def _extract_typed_field(field: StructField) -> Column:
    """Extract a field's value, or null if its JSON type does not match the schema."""
    name = field.name
    json_type = _json_type_sql(field.name)
    value = _field_value_sql(name, field.dataType.simpleString())
    match field.dataType:
        case schemas.STRING:
            type_check = f"{json_type} = 'STRING'"
        case schemas.INT | schemas.LONG:
            type_check = f"{json_type} = 'BIGINT'"
        case schemas.DOUBLE:
            type_check = f"substring_index({json_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        case schemas.BOOLEAN:
            type_check = f"{json_type} = 'BOOLEAN'"
        case schemas.TIMESTAMP_NTZ:
            return parse_time(F.expr(_field_value_sql(name, "string")))
        case schemas.STRING_MAP:
            type_check = f"startswith({json_type}, 'OBJECT')"
            value = _string_map_sql(name)
        case other:
            raise ValueError(
                f"field {name!r} has the unsupported type {other.simpleString()}"
            )
    return F.expr(f"if({type_check}, {value}, NULL)")


def _string_map_sql(name: str) -> str:
    """Build SQL to parse an object as a map, with non-string, non-null values as JSON text."""
    entries = f"map_entries(from_json(line, '`{name}` map<string,string>').`{name}`)"
    return f"""map_from_entries(aggregate(
        {entries},
        cast(array() AS array<struct<key: string, value: string>>),
        (kept, entry) -> array_append(filter(kept, old -> old.key != entry.key), entry)
    ))"""


def checkpoint_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Checkpoint ``parse_json_lines`` output, keeping the raw text only for rejected lines."""
    return checkpoint(
        parsed.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_json_lines`` output, without their raw text."""
    return parsed.filter(F.col("reason").isNull()).drop("line", "reason")


def get_rejected_lines(parsed: DataFrame, *source_columns: str) -> DataFrame:
    """Return ``source_columns``, raw text and reason for lines rejected by ``parse_json_lines``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *source_columns, "line", "reason"
    )


def count_lines_by_feed(parsed: DataFrame) -> DataFrame:
    """Count ``accepted`` and ``rejected`` lines per ``feed``."""
    return parsed.groupBy("feed").agg(
        F.count_if(F.isnull("reason")).alias("accepted"),
        F.count("reason").alias("rejected"),
    )


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType, required: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read a JSON Lines file or directory and return its typed records and rejected lines.

    The parsed input is checkpointed, so reusing either DataFrame does not parse it again.
    """
    lines = read_lines(spark, path).select("file", "line")
    parsed = checkpoint_parsed_lines(parse_json_lines(lines, schema, required))
    return get_accepted_records(parsed).drop("file"), get_rejected_lines(parsed, "file")


def write_jsonl(df: DataFrame, folder: str, name: str) -> str:
    """Write UTF-8 JSON Lines that round-trips through ``read_jsonl``, and return the path."""
    path = output_path(folder, name)
    df.write.option("timestampNTZFormat", schemas.TIMESTAMP_FORMAT).json(
        path, mode="overwrite"
    )
    return path


def assign_shards(
    records: DataFrame, num_shards: int, order: Sequence[str]
) -> DataFrame:
    """Add ``position`` and a 1-based ``shard``, splitting rows into equal contiguous ranges.

    Any remaining rows go to the last shard.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered = number_rows(records, order)
    shard_size = numbered.total // num_shards
    shard = (
        F.expr(f"least(position DIV {shard_size} + 1, {num_shards})")
        if shard_size
        else F.lit(num_shards)
    )
    return numbered.rows.withColumn("shard", shard.cast("int"))
