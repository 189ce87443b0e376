"""URL allowlists and blocklists, applied to pages without a join.

Each URL has a few candidate keys: every parent domain combined with every path prefix whose length matches a rule's
path. Bloom filter cascades built over the keys of all pages determine exactly which keys are rules and which of those
rules block. Rule matching is then a projection, so skew (such as one host with a third of the pages) adds no cost.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    inline,
    left,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
)

from spoolwatch.llm.bloom_cascade import (
    MAX_LEVEL_BYTES,
    BloomFilterTooLargeError,
    build_cascade,
)
from spoolwatch.llm.rows import wrap_in_struct
from spoolwatch.llm.texts import lower_ascii, null_to_empty
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


def create_rule_table(
    spark: SparkSession, rules: list[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for :func:`apply_url_rules` from a short list of (verdict, host, path) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    rows = rows.cast("ARRAY<STRUCT<verdict STRING, host STRING, path STRING>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: Literal["allow", "block"] = ALLOW,
    max_level_bytes: int = MAX_LEVEL_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each page's ``url``, the matching ``rule`` and the ``verdict``.

    The host follows the first ``://`` and ends before ``/``, ``?`` or ``#``; its ASCII letters are lowercased. The
    path ends before ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if its
    path is a prefix of the URL's path. The longest rule (host plus path) takes precedence, with ties broken by the
    longer host. If no rule matches, ``rule`` is null and the verdict is ``default``. Conflicting verdicts resolve to
    block, a null path is treated as empty, and rules without a host or verdict are ignored.

    Falls back to a join, with the same result, if the rules do not fit in Bloom filters of ``max_level_bytes``.
    """
    rules = materialize(_distinct_rules(rules))
    max_labels, path_lengths = rules.agg(
        F.max("labels"), sort_array(collect_set("path_length"), asc=False)
    ).first()
    parsed = wrap_in_struct(
        pages.drop(*_OUTPUT_COLUMNS),
        host=lower_ascii(regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 1)),
        path=regexp_extract(null_to_empty("url"), _HOST_AND_PATH, 2),
    )
    keys = _candidate_rule_keys(max_labels or 1, path_lengths)
    try:
        rule_filter = build_cascade(
            rules.select("rule"),
            parsed.select(explode(keys)),
            max_level_bytes=max_level_bytes,
        )
        block_filter = build_cascade(
            rules.filter("blocks").select("rule"), rules.select("rule")
        )
    except BloomFilterTooLargeError:
        with_rules = _match_rules_by_join(parsed, keys, rules)
    else:
        with_rules = parsed.withColumn(
            "rule", _longest_rule(F.filter(keys, rule_filter.contains))
        )
        with_rules = with_rules.withColumn("blocks", block_filter.contains(col("rule")))
    verdict = (
        when(col("rule").isNull(), default).when(col("blocks"), BLOCK).otherwise(ALLOW)
    )
    return with_rules.withColumn("verdict", verdict).select("row.*", *_OUTPUT_COLUMNS)


def _distinct_rules(rules: DataFrame) -> DataFrame:
    """Normalise and deduplicate the rules, dropping invalid ones."""
    return (
        rules.select(
            "verdict",
            lower_ascii("host").alias("host"),
            null_to_empty("path").alias("path"),
        )
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .filter(
            "host != '' AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/'))"
        )
        .groupBy("host", "path")
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
        .selectExpr(
            "concat(host, path) AS rule",
            "blocks",
            "size(split(host, '[.]')) AS labels",
            "length(path) AS path_length",
        )
    )


def _candidate_rule_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Return all rule keys that could match the row's host and path, longest host first."""
    lengths = lit(path_lengths).cast("array<int>")
    paths = transform(lengths, lambda length: left("path", length))
    hosts = expr(
        f"transform(sequence({max_labels}, 1), n -> substring_index(host, '.', -n))"
    )
    return array_distinct(
        flatten(
            transform(hosts, lambda host: transform(paths, lambda p: concat(host, p)))
        )
    )


def _longest_rule(rules: Column) -> Column:
    """Return the longest string in an array (the first on ties), or null if the array is empty."""
    initial = lit(None).cast("string")
    return aggregate(
        rules,
        initial,
        lambda acc, rule: when(F.length(acc) >= F.length(rule), acc).otherwise(rule),
    )


def _match_rules_by_join(pages: DataFrame, keys: Column, rules: DataFrame) -> DataFrame:
    candidates = (
        pages.select("host", "path")
        .distinct()
        .select("*", posexplode(keys).alias("order", "rule"))
    )
    matches = (
        lookup_join(candidates, rules.select("rule", "blocks"), ["rule"])
        .groupBy("host", "path")
        .agg(expr("max(struct(length(rule), -order, rule, blocks)) AS winner"))
    )
    return lookup_join(
        pages,
        matches.select("host", "path", "winner.rule", "winner.blocks"),
        ["host", "path"],
        "left",
    )
