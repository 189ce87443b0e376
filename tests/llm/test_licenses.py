"""Test the seed-based license search against brute-force edit distance over all word spans."""

import re
from random import Random

import pytest

from spoolwatch.llm import queries
from spoolwatch.llm.licenses import NOTICES, Notice, NoticeScanner, license_scan
from spoolwatch.llm.texts import SLICE_BYTES
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    read_column_by_id,
    make_document_table,
    make_documents_df,
    generate_text,
    write_input_tables,
)

BASE_LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Synthetic license notices; some are intentionally misspelled.
TEXTS = {
    1: None,
    2: "",
    3: "CC-BY cc_by-NC; MIT\nLicense",
    4: "🙂 Under the GNU Genral Public Licence, v3.",
    5: "submit licenses, acc by, cc byé and an émit licensee",
    6: generate_text(1, 200_000) + " Apache License",
}


def summarise_exact_matches(doc_id, text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (position, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in BASE_LICENSE_PHRASES.items()
        )
        for position in range(len(words))
        if words[position : position + len(phrase)] == phrase
    ]
    positions = [position for position, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[j] + (source_char != target_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_base_columns_match_brute_force(spark, sample_dir, tmp_path):
    for input_dir in (
        sample_dir,
        write_input_tables(tmp_path, documents=make_document_table(TEXTS)),
    ):
        rows = queries.license_notices(spark, input_dir).collect()
        expected = [
            summarise_exact_matches(*document)
            for document in read_column_by_id(input_dir, "documents", "text").items()
        ]
        assert_same_rows([row[:6] for row in rows], expected)
        assert all(
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            for row in rows
        )
        assert all(
            0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in rows
        )


def test_match_offsets_refer_to_original_text(spark):
    docs_df = make_documents_df(spark, [*TEXTS.items(), (None, TEXTS[4])])
    matches_df = docs_df.select(
        "doc_id", "text", license_scan("text").alias("scan")
    ).selectExpr("*", "inline(scan.matches)")
    result_df = matches_df.selectExpr(
        "doc_id", "label", "substr(text, start + 1, end - start)", "edits"
    )
    expected = [
        (3, "cc-by", "CC-BY", 0),
        (3, "cc-by", "cc_by", 0),
        (3, "cc-by-nc", "cc_by-NC", 0),
    ]
    expected += [(3, "mit", "MIT\nLicense", 0), (6, "apache", "Apache License", 0)]
    assert_same_rows(
        result_df,
        expected
        + [(doc_id, "gpl", "GNU Genral Public Licence", 2) for doc_id in (4, None)],
    )


def test_min_edit_distance_matches_brute_force():
    rng = Random(4)
    for notice in NOTICES:
        scanner = NoticeScanner([notice])
        for _ in range(40):
            # Intentionally corrupt the notice with random edits.
            chars = list(notice.phrase)
            for i in rng.choices(
                [0, -1, *range(len(chars))], k=rng.randint(0, notice.max_edits + 1)
            ):
                chars[i] = rng.choice(["", "x", " ", chars[i] + "e", "e" + chars[i]])
            words = (
                rng.choice(["", "a ", "some "])
                + "".join(chars)
                + rng.choice(["", " e", " more"])
            ).split()
            spans = [
                " ".join(words[start:end])
                for start in range(len(words))
                for end in range(start + 1, len(words) + 1)
            ]
            candidates = [
                span
                for span in spans
                if abs(len(span) - len(notice.phrase)) <= notice.max_edits
            ]
            distances = [
                edits
                for span in candidates
                if (edits := edit_distance(span, notice.phrase)) <= notice.max_edits
            ]
            [(_, matches)] = scanner.scan_all([" ".join(words)])
            assert min((match[-1] for match in matches), default=None) == min(
                distances, default=None
            ), words


def test_handles_empty_inputs_and_rejects_invalid_notice(spark, tmp_path):
    assert queries.license_notices(
        spark, write_input_tables(tmp_path, documents=make_document_table([]))
    ).isEmpty()
    assert NoticeScanner([]).scan_all(["mit license"]) == [(2, [])]
    with pytest.raises(ValueError, match="more characters than edits"):
        license_scan("text", [Notice("ab", "any", 2)])


def test_finds_notices_across_slice_boundaries():
    repeats = SLICE_BYTES // 6
    text = (
        "MIT License " * repeats
        + "- " * 2 * SLICE_BYTES
        + "mit"
        + " " * 2 * SLICE_BYTES
        + "license"
    )
    ((n_words, matches),) = NoticeScanner([Notice("mit license", "mit")]).scan_all(
        [text]
    )
    assert n_words == 2 * repeats + 2 and [match[0] for match in matches] == list(
        range(0, n_words, 2)
    )
    assert matches[-1][1:3] == (text.rindex("mit"), len(text))
