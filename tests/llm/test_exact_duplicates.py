"""Test that exact deduplication groups only byte-identical texts, even when hashes collide."""

import pytest
from pyspark.sql.functions import length

from spoolwatch.llm import queries
from spoolwatch.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from spoolwatch.scaling.lookup import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import make_document_table, make_documents_df, write_input_tables

LONG_TEXT = "long " * 400_000
ROWS = [
    (5, "ab"),
    (2, "ab"),
    (2, "ab"),
    (None, "ab"),
    (3, "Ab"),
    (4, "ab "),
    (7, None),
    (6, ""),
    (None, "é"),
]
ROWS += [(8, LONG_TEXT + "x"), (9, LONG_TEXT + "y"), (10, LONG_TEXT + "x")]

PARAMETRIZE_HASHES = pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda text: length(text) % 2], ids=["md5", "colliding"]
)


@PARAMETRIZE_HASHES
def test_assigns_duplicate_group_to_every_row(spark, content_hash):
    expected = [
        (5, 2, 4, False),
        (2, 2, 4, True),
        (2, 2, 4, True),
        (None, 2, 4, False),
        (3, 3, 1, True),
    ]
    expected += [
        (4, 4, 1, True),
        (7, 6, 2, False),
        (6, 6, 2, True),
        (None, None, 1, True),
    ]
    expected += [(8, 8, 2, True), (9, 9, 1, True), (10, 8, 2, False)]
    assert_same_rows(
        find_exact_duplicates(
            make_documents_df(spark, ROWS), content_hash=content_hash
        ),
        expected,
    )


@PARAMETRIZE_HASHES
def test_keeps_one_unmodified_row_per_text(spark, content_hash):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df, content_hash=content_hash)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == docs_df.dtypes and set(rows) <= set(
        docs_df.collect()
    )
    assert_same_rows(
        [row[:1] for row in rows], [(2,), (3,), (4,), (6,), (None,), (8,), (9,)]
    )


def test_salted_join_preserves_group_size_for_hot_key(spark, with_settings):
    docs_df = spark.range(0, 900, 1, 6).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    with with_settings({BROADCAST_BYTES_SETTING: 0, GROUP_ROWS_SETTING: 50}):
        result_df = find_exact_duplicates(docs_df, keep="largest").select(
            "doc_id", "keep_id", "group_size"
        )
    assert_same_rows(
        result_df, [(n, n, 1) if n % 3 else (n, 897, 300) for n in range(900)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
        and drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    for input_dir in (
        sample_dir,
        write_input_tables(tmp_path, documents=make_document_table(ROWS)),
    ):
        assert_matches_sql(
            queries.exact_duplicate_groups(spark, input_dir),
            queries.EXACT_DUPLICATE_GROUPS_SQL,
            input_dir,
        )
