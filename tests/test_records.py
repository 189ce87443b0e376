"""Tests for line parsing, file numbering and ingestion record limits."""

from random import Random

import pytest

from spoolwatch.operators.records import (
    engine_records,
    take_first_record_lines,
    parse_lines,
)
from tests import plain
from tests.builders import add_parquet_file, file, make_table_df, line, make_line_rows
from tests.comparison import assert_same_rows

# Synthetic test values: valid numeric literals, and invalid ones that only a lenient parser would accept.
FIELDS = [
    *[
        "1",
        "-0",
        "+2.5",
        ".5",
        "5.",
        "7.7",
        "-7.7",
        "1e3",
        "1E-2",
        "2147483647.9",
        "2147483648",
        "-2147483648.5",
    ],
    *[
        "1e999",
        "9" * 400,
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "2f",
        "0x1p3",
        "1_0",
        "1,5",
        "６４",
        "1 2",
        "1\x01",
    ],
    *[".", "-", "--1", "1-1", "1.2.3", "e", "1e", "e1", "1e1.5", " 1"],
]
SEPARATORS = [" ", " ", " ", "  ", "\t", "\r", "\n", "\f", "\v"]


def test_parse_lines_matches_strict_reference_parser(spark):
    rng = Random(5)
    lines = [
        "",
        " ",
        "\r",
        line(),
        *FIELDS,
        *(f" 1 {field} {field}  \r" for field in FIELDS),
    ]
    lines += [
        "".join(
            rng.choice(SEPARATORS) + rng.choice(FIELDS)
            for _ in range(rng.randint(1, 30))
        )
        for _ in range(300)
    ]
    parsed_df = parse_lines(make_table_df(spark, "raw_lines", make_line_rows(1, lines)))
    expected = [
        (1, line_no, *values)
        for line_no, values in enumerate(map(plain.parse_line, lines), 1)
        if values
    ]
    assert_same_rows(parsed_df, expected)


def test_engine_id_offsets_count_only_telemetry_files(spark):
    files_df = make_table_df(
        spark, "source_files", [file(9, "test"), file(1), file(2, "notes"), file(5)]
    )
    lines_df = make_table_df(
        spark,
        "raw_lines",
        [
            row
            for file_id in (1, 2, 9)
            for row in make_line_rows(file_id, [line(7), "x"])
        ],
    )
    records_df = engine_records(files_df, lines_df, stride=100).select(
        "file_id", "engine_id"
    )
    assert_same_rows(records_df, [(1, 7), (1, None), (9, 207), (9, None)])


@pytest.mark.parametrize("cap", [0, 4100, 6001, 10_000])
def test_record_limit_applies_in_file_and_line_order(spark, cap):
    files_df = make_table_df(
        spark, "source_files", [file(1, "notes"), file(2), file(5000), file(9000)]
    )
    rows = (
        make_line_rows(1, ["1"] * 5)
        + make_line_rows(2, ["1", "", "x"] * 3000)
        + make_line_rows(5000, ["1"] * 3)
    )
    rows += make_line_rows(9000, ["1"])
    record_keys = [
        (row["file_id"], row["line_no"])
        for row in rows
        if row["file_id"] > 1 and row["line"]
    ]
    limited_df = take_first_record_lines(
        files_df, make_table_df(spark, "raw_lines", reversed(rows)), cap
    )
    expected = [
        (record_no, *key) for record_no, key in enumerate(record_keys[:cap], start=1)
    ]
    assert_same_rows(limited_df.select("record_no", "file_id", "line_no"), expected)


@pytest.mark.parametrize(("cap", "last_read"), [(3, 16), (20, 144), (500, 200)])
def test_record_limit_skips_unneeded_files(spark, tmp_path, cap, last_read):
    for file_ids in (range(1, 17), range(17, 145), range(145, 201)):
        add_parquet_file(
            tmp_path,
            "raw_lines",
            [row for file_id in file_ids for row in make_line_rows(file_id, ["1"])],
        )
    guard_expr = f"IF(file_id > {last_read}, raise_error('read too far'), line) AS line"
    lines_df = spark.read.parquet(str(tmp_path)).selectExpr(
        "file_id", "line_no", guard_expr
    )
    assert take_first_record_lines(
        make_table_df(spark, "source_files", map(file, range(1, 201))), lines_df, cap
    ).count() == min(cap, 200)
