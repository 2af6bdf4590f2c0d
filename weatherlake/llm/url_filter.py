"""Allow or block URLs using pattern rules, without a cross join of rules and URLs.

Each rule is indexed by its rarest required token, i.e. one that every matching URL must contain.
URLs are joined to candidate rules on that token, and only the candidates' regexes are evaluated.
"""

import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    translate,
    when,
)

from weatherlake.operators.ranking import first_per_key
from weatherlake.operators.skew import salted_join
from weatherlake.session import materialize_table

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = r"[A-Za-z0-9]+"

# Exclude rule tokens adjacent to a wildcard, since they may be only a substring of the URL's token.
WHOLE_TOKEN_PATTERN = rf"(?<![A-Za-z0-9*]){TOKEN_PATTERN}(?![A-Za-z0-9*])"

# Added to every URL so that rules without a whole token still have a join key.
CATCH_ALL_TOKEN = ""


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (action, pattern) pairs, with patterns like ``example.org/news/*.pdf``."""
    parts = [(action, *pattern.partition("/")) for action, pattern in rules]
    rows = [
        {"action": action, "host": host, "path": slash + rest}
        for action, host, slash, rest in parts
    ]
    schema = pa.schema(dict.fromkeys(("action", "host", "path"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Match each page's ``url`` and return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path follows it, up to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``action`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. ``*`` matches any characters
    within the host or path, and a null or empty part matches everything. The longest matching rule takes
    precedence; ties prefer block rules, then code point order. If no rule matches, ``rule`` is null and
    ``verdict`` is ``default``. Rules with a null action are skipped; unknown actions raise an error.

    The output has one row per input row, even for null or duplicate ids. Other columns are ignored,
    and empty input returns no rows.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    parsed_urls = materialize_table(
        pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    )
    host_path = concat("host", "path")
    tokens = parsed_urls.select(
        "host", "path", _explode_tokens(host_path, TOKEN_PATTERN)
    )

    candidates = salted_join(
        tokens, materialize_table(build_rule_index(rules, tokens)), ["token"]
    )
    matches = candidates.filter(regexp_like(host_path, "regex")).select(
        "host", "path", "rule", "action"
    )
    best_matches = first_per_key(
        matches, ["host", "path"], [-length("rule"), col("action") != BLOCK, "rule"]
    )
    joined = salted_join(parsed_urls, best_matches, ["host", "path"], "left")
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("action", lit(default)).alias("verdict"),
    )


def build_rule_index(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each distinct ``rule``, ``action`` and ``regex`` with its literal ``token`` rarest in ``tokens``."""
    host = _ascii_lower(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    valid_action = when(col("action").isin(ALLOW, BLOCK), col("action"))
    host_regex = when(host == "", "[^/]*").otherwise(
        concat(lit(r"(?:[^/]*\.)?"), _glob_to_regex(host, "[^/]*"))
    )
    rule_tokens = rules.filter(col("action").isNotNull()).select(
        concat(host, path).alias("rule"),
        coalesce(
            valid_action, raise_error(f"a rule's action must be {ALLOW} or {BLOCK}")
        ).alias("action"),
        concat(
            lit("(?s)^"), host_regex, lit("(?![^/])"), _glob_to_regex(path, ".*")
        ).alias("regex"),
        _explode_tokens(concat(host, lit("/"), path, lit("*")), WHOLE_TOKEN_PATTERN),
    )
    counts = salted_join(
        rule_tokens, tokens.groupBy("token").count(), ["token"], "left"
    )
    # A token that appears in no URL has a null count, which sorts first.
    return first_per_key(
        counts, ["rule", "action", "regex"], ["count", -length("token"), "token"]
    ).drop("count")


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _explode_tokens(text: Column, pattern: str) -> Column:
    tokens = array_distinct(regexp_extract_all(text, lit(pattern), 0))
    return explode(array_append(tokens, CATCH_ALL_TOKEN)).alias("token")


def _glob_to_regex(pattern: Column, wildcard: str) -> Column:
    return replace(
        regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"), lit("*"), lit(wildcard)
    )
