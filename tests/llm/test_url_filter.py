"""Tests that the Bloom filter cascade is exact over its key universe and the longest matching URL rule applies."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from spoolwatch.llm import queries
from spoolwatch.llm.bloom_cascade import MAX_LEVEL_BYTES, build_cascade
from spoolwatch.llm.url_filter import apply_url_rules, create_rule_table
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import with_conflicting_columns, write_input_tables

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.com/en/a?x=/y#z": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.b.c.example.com/en/": (
        "a.b.c.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "x://net/es/\n://com/": ("net", "/es/\n://com/", "net/es/", "block"),
    "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
    "http://a.net/fr": ("a.net", "/fr", None, "allow"),
    "http://a.net/fr/"
    + "a/" * 200_000: ("a.net", "/fr/" + "a/" * 200_000, "net/fr/", "block"),
    "file:///fr/": ("", "/fr/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(300_000).selectExpr(
        "nullif(string(id % 200000), '1') AS key"
    )
    cascade = build_cascade(
        spark.range(0, 250_000, 40).selectExpr("string(id)"), universe_df
    )
    assert (
        len(cascade.levels) >= 3
        and sum(8 * len(level.words) for level in cascade.levels) < 12_000
    )
    is_member = expr("(int(key) % 40) <=> 0")
    assert universe_df.filter(
        ~cascade.contains(col("key")).eqNullSafe(is_member)
    ).isEmpty()


@pytest.mark.parametrize(
    "max_level_bytes", [MAX_LEVEL_BYTES, 0], ids=["cascade", "join"]
)
def test_edge_case_urls_get_expected_verdicts(spark, max_level_bytes):
    pages_df = with_conflicting_columns(
        make_df(
            spark,
            "url STRING, host INT, verdict INT",
            [(url, 1, 1) for url in CASES] * 2,
        )
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_rule_table(spark, queries.URL_RULES),
        max_level_bytes=max_level_bytes,
    )
    expected = [
        (url, "mine", *expected_fields) for url, expected_fields in CASES.items()
    ] * 2
    assert_same_rows(
        verdicts_df.select("url", "blocks", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize(
    "max_level_bytes", [MAX_LEVEL_BYTES, 0], ids=["cascade", "join"]
)
def test_tied_and_conflicting_rules_match_brute_force(spark, max_level_bytes):
    rng = Random(2)

    def generate_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    host_path_pairs = {generate_host_and_path() for _ in range(2500)}
    expected = []
    for host, path in host_path_pairs:
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append((host, path, *max(matches, default=(0, 0, None, "block"))[2:]))
    invalid_rules = [
        (None, "a", "/xxxx"),
        ("allow", None, "/"),
        ("allow", "", ""),
        ("allow", "a", ".b"),
    ]
    rules_df = make_df(
        spark, "verdict STRING, host STRING, path STRING", rules + invalid_rules
    )
    pages_df = make_df(
        spark,
        "url STRING",
        [(f"http://{host}{path}",) for host, path in host_path_pairs],
    )
    assert_same_rows(
        apply_url_rules(
            pages_df, rules_df, default="block", max_level_bytes=max_level_bytes
        ).drop("url"),
        expected,
    )


def test_handles_empty_rules_and_empty_pages(spark):
    pages_df = make_df(spark, "url STRING", [("http://a.com/",)])
    assert_same_rows(
        apply_url_rules(pages_df, create_rule_table(spark, [])).select(
            "rule", "verdict"
        ),
        [(None, "allow")],
    )
    assert apply_url_rules(
        pages_df.limit(0), create_rule_table(spark, queries.URL_RULES)
    ).isEmpty()


def test_query_matches_sql_without_join_shuffle_or_python_udf(
    spark, sample_dir, tmp_path
):
    pages = pa.table({"page_id": range(len(CASES)), "url": list(CASES)})
    for data_dir in (sample_dir, write_input_tables(tmp_path, pages=pages)):
        verdicts_df = queries.url_verdicts(spark, data_dir)
        assert_matches_sql(verdicts_df, queries.URL_VERDICTS_SQL, data_dir)
        plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in ("Join", "Exchange", "EvalPython"))
