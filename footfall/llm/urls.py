"""URL filtering with pattern rules that are indexed by their rarest literal token.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
its token that appears in the fewest URLs. Joining on a URL's tokens yields a few candidate rules,
and only their regular expressions are evaluated. Rules are a DataFrame, so there can be millions.
Both joins are salted to handle skew, since one token or address may account for most rows.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.functions.columns import ColumnOrName
from footfall.operators.groups import salted_join
from footfall.plans.checkpoints import checkpoint
from footfall.sources.tables import create_small_df

RULE_SCHEMA = "verdict string, host string, path string, priority int"

# Words in a host name that mark adult, gambling, drug-selling, spam and tracking sites.
UNWANTED_HOST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "escort",
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "spam",
    "warez",
    "ads",
    "adserver",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A rule token next to a wildcard may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Catch-all token added to every URL. Rules without a whole token are indexed under it.
_ANY_URL = ""


class Rule(NamedTuple):
    """Allow or block URLs on ``host`` or its subdomains whose path starts with ``path``.

    In both patterns, ``*`` matches any characters and ``^`` matches an alphanumeric token boundary.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


def keyword_rules(keywords: Iterable[str] = UNWANTED_HOST_WORDS) -> list[Rule]:
    """Build low-priority rules that block hosts with a keyword, unless a regular rule matches."""
    return [Rule("block", f"*^{keyword}^*", priority=-1) for keyword in keywords]


def rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a small list of rules."""
    return create_small_df(
        spark, (rule._asdict() for rule in rules), StructType.fromDDL(RULE_SCHEMA)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule``, its ``priority`` and the ``verdict``.

    The host follows the first ``://`` of ``url`` and has A-Z lower-cased; the path ends at ``?``
    or ``#``. The matching rule with the highest priority wins. Ties go to the longest rule, then to
    a block, then to the last in code point order. If no rule matches, the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. A rule's null host or path is
    also treated as empty. URLs are never truncated. All rows are returned, including duplicates,
    and existing columns are preserved unless they share an output's name. Inputs may be empty.
    """
    address = F.struct(
        _ascii_lower(_url_part(1)).alias("host"), _url_part(2).alias("path")
    ).alias("address")
    keyed_pages = pages.select(address, F.struct("*").alias("row"))
    host_and_path = F.concat("address.host", "address.path")
    tokens = F.array_union(
        F.regexp_extract_all(host_and_path, F.lit(_TOKEN_PATTERN), 0), F.lit([_ANY_URL])
    )
    address_counts = checkpoint(pages.select(address).groupBy("address").count())
    address_tokens = address_counts.select("address", F.explode(tokens).alias("token"))
    token_counts = checkpoint(address_tokens.groupBy("token").count())

    best_matches = (
        salted_join(
            address_tokens,
            _build_rule_index(rules, token_counts),
            "token",
            token_counts,
        )
        .filter(F.regexp_like(host_and_path, F.col("pattern")))
        .groupBy("address")
        .agg(
            F.max(F.struct("priority", F.length("rule"), "verdict", "rule")).alias(
                "best"
            )
        )
    )
    output_cols = {
        "host": F.col("address.host"),
        "path": F.col("address.path"),
        "rule": F.col("best.rule"),
        "priority": F.col("best.priority"),
        "verdict": F.coalesce("best.verdict", F.lit(default)),
    }
    row = F.col("row")
    for name, value in output_cols.items():
        row = row.withField(name, value)
    joined_df = salted_join(
        keyed_pages, checkpoint(best_matches), "address", address_counts, "left"
    )
    return joined_df.select(row.alias("row")).select("row.*")


def _build_rule_index(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex and its token that appears in the fewest URLs."""
    host = _ascii_lower(F.coalesce("host", F.lit("")))
    path = F.coalesce("path", F.lit(""))
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _pattern_to_regex(path, ".*"),
    )
    literal_tokens = F.regexp_extract_all(
        F.concat(host, F.lit("/"), path, F.lit("*")), F.lit(_WHOLE_TOKEN_PATTERN), 0
    )
    rule_tokens = rules.select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        pattern.alias("pattern"),
        F.explode_outer(literal_tokens).alias("token"),
    ).fillna({"token": _ANY_URL})
    rarest_token = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token"))
    rule_token_counts = rule_tokens.join(token_counts, "token", "left")
    rule_index = rule_token_counts.groupBy(
        "rule", "verdict", "priority", "pattern"
    ).agg(rarest_token.alias("token"))
    return checkpoint(rule_index)


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.+?$|(){}\[\]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY_PATTERN)),
        F.lit("*"),
        F.lit(wildcard_regex),
    )


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
