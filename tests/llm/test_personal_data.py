"""Test identifier detection against a regex reference and evaluate the PII tagger on held-out texts.

All names, addresses, numbers and keys in this module are synthetic.
"""

import hashlib
import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest

from spoolwatch.llm import queries, token_graph
from spoolwatch.llm.identifiers import find_identifiers
from spoolwatch.llm.personal_data import (
    SPANS_TYPE,
    mask_pii,
    detect_pii_spans,
    train_tagger,
)
from spoolwatch.llm.seed_examples import generate_seed_examples
from spoolwatch.llm.skip_chain import SkipChainModel
from spoolwatch.llm.token_graph import GraphBuilder
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    read_column_by_id,
    make_document_table,
    make_documents_df,
    generate_text,
    write_input_tables,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SAMPLE_SECRETS = r'(?i)(?<=token = ")\w+|(?<=password=)\w+|\bAKIA\w{16}'
BUILDER = GraphBuilder()


@pytest.fixture(scope="module")
def model():
    return train_tagger()


def find_regex_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(digits[-1::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def extract_entities(model, text):
    return [
        (kind, text[start:end])
        for kind, start, end in model.tag(BUILDER.build([text]), 1)[0]
    ]


def test_identifiers_match_regex_reference_on_fuzzed_input():
    fragments = [
        "a",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "0",
        "25",
        "255",
        "256",
        "007",
        "b.c",
        "é",
        "1.2.3",
        "+1 555",
    ]
    fragments += ["4111 1111 1111 1111", "0100", "x@y.z"]
    rng, seen_kinds = Random(1), set()
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=14))
        assert find_identifiers(text) == (expected := find_regex_spans(text)), text
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(PATTERNS)


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 10**6} {'7' * 10**6} +{'1 ' * 10**5}x {'0' * 5000}1.2.3.4"
    assert find_identifiers(text) == [("ip", len(text) - 5007, len(text))]


def test_query_matches_regex_reference_without_false_positives(
    spark, sample_dir, tmp_path
):
    texts = {
        1: None,
        2: "",
        3: "🙂 1.2.3.4@a.example +4 111 111 111 111 1",
        4: generate_text(1, 150_000) + " z@b.example",
    }
    for input_dir in (
        sample_dir,
        write_input_tables(tmp_path, documents=make_document_table(texts)),
    ):
        texts, rows = (
            read_column_by_id(input_dir, "documents", "text"),
            queries.personal_data_spans(spark, input_dir).collect(),
        )
        assert sorted(row.doc_id for row in rows) == sorted(texts)
        for row in rows:
            text = texts[row.doc_id] or ""
            base_spans = [
                ":".join(map(str, span))
                for span in sorted(find_regex_spans(text), key=lambda span: span[1])
            ]
            assert list(row[1:5]) == [
                sum(span.startswith(kind) for span in base_spans) for kind in PATTERNS
            ]
            assert (
                row.base_sha256
                == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
            )
            secret_spans = [
                f"secret:{match.start()}:{match.end()}"
                for match in re.finditer(SAMPLE_SECRETS, text)
            ]
            assert set(row.spans.split(",")) - {""} == {*base_spans, *secret_spans}


def test_precision_and_recall_on_held_out_examples(model):
    examples = generate_seed_examples(300, seed=99)
    predictions = model.tag(
        BUILDER.build([text for text, _ in examples]), len(examples)
    )
    true_positives = sum(
        len(set(predicted) & set(spans))
        for predicted, (_, spans) in zip(predictions, examples)
    )
    assert true_positives > 0.9 * sum(
        map(len, predictions)
    ) and true_positives > 0.9 * sum(len(spans) for _, spans in examples)


def test_skip_edges_propagate_name_label_to_distant_and_similar_mentions(model):
    text = f"the pen of Okonkwo lay in Lisbon. {generate_text(1, 5000)} we asked Mrs. Okonkwo about it. {generate_text(2, 5000)}"
    text += " and OKONKWO left Lisbon with the Okonkwos then."
    assert extract_entities(model, text) == [
        ("name", name) for name in ("Okonkwo", "Okonkwo", "OKONKWO", "Okonkwos")
    ]
    assert extract_entities(replace(model, agreement=0 * model.agreement), text) == [
        ("name", "Okonkwo")
    ]


def test_repetition_does_not_change_name_predictions(model):
    repeated = "we saw Okonkwo there. " * 300
    without_cue, with_cue, adjacent_doc = model.tag(
        BUILDER.build([repeated, repeated + "Dr. Okonkwo left", "Okonkwo"]), 3
    )
    assert (len(without_cue), len(with_cue), len(adjacent_doc)) == (0, 301, 0)


def test_every_token_is_a_node():
    text = "all lower_case, Mixed 42 राहुल 山田"
    graph = BUILDER.build([text])
    assert [
        text[start:end] for start, end in zip(graph.starts, graph.ends)
    ] == text.replace(",", "").split()


@pytest.mark.parametrize(
    ("text", "kind", "values"),
    [
        ("password: correcthorsebattery", "secret", ["correcthorsebattery"]),
        (
            "Use password: correct-horse-battery today",
            "secret",
            ["correct-horse-battery"],
        ),
        (
            "We met Mrs. Okonkwo. Later okonkwo joined the okonkwos.",
            "name",
            ["Okonkwo", "okonkwo", "okonkwos"],
        ),
        (
            "we asked mrs. okonkwo about it, and okonkwo agreed",
            "name",
            ["okonkwo", "okonkwo"],
        ),
        ("dear ada okonkwo, hello", "name", ["ada okonkwo"]),
        ("Name: 山田太郎", "name", ["山田太郎"]),
        ("Name: राहुल", "name", ["राहुल"]),
        ("Dr. שרה came, and שרה left", "name", ["שרה", "שרה"]),
        ("Mr. Martinez likes martial arts and a martini", "name", ["Martinez"]),
    ],
)
def test_detects_entities_without_uppercase_or_digits(model, text, kind, values):
    assert extract_entities(model, text) == [(kind, value) for value in values]


def test_common_words_near_context_cues_are_not_tagged(model):
    assert not extract_entities(
        model,
        "The officials said that a well-known password manager was written by hand. Note: beware",
    )
    assert not extract_entities(
        model, "he said the password is required for long-term use"
    )


def test_repeated_lowercase_mentions_do_not_suppress_name_label(model):
    repeated = "We saw okonkwo there, okonkwo alone. okonkwo smiled. " * 100
    assert [
        len(extract_entities(model, text))
        for text in (repeated, repeated + "Dr. Okonkwo left")
    ] == [0, 301]


def test_belief_propagation_is_exact_on_acyclic_graph(model):
    graph = BUILDER.build(["by Bako Lidum-Sor and Bako"])
    feature_indices, feature_values = model.shared_features(graph)
    unary_scores = (model.weights[:, feature_indices] * feature_values).sum(axis=1)
    potentials = model.potentials()
    marginals = np.zeros(unary_scores.shape)
    nodes = np.arange(unary_scores.shape[1])
    for labels in map(np.array, product(range(len(unary_scores)), repeat=len(nodes))):
        edge_potentials = [
            factor[labels[left], labels[right]].prod()
            for factor, (left, right) in zip(potentials, graph.edges)
        ]
        marginals[labels, nodes] += np.exp(
            unary_scores[labels, nodes].sum(dtype=float)
        ) * np.prod(edge_potentials, dtype=float)
    assert model.propagate(graph, feature_indices, feature_values)[0] == pytest.approx(
        marginals / marginals.sum(axis=0), abs=1e-4
    )


def test_message_passing_skips_common_words(model, monkeypatch):
    sweep, node_counts = SkipChainModel._sweep, []

    def sweep_spy(self, graph, unary_scores):
        node_counts.append(len(graph.words))
        return sweep(self, graph, unary_scores)

    monkeypatch.setattr(SkipChainModel, "_sweep", sweep_spy)
    text = (
        "We asked Mrs. Okonkwo about it. "
        + "It was a long day, and we went home. " * 200
        + "Then okonkwo left."
    )
    assert extract_entities(model, text) == [("name", "Okonkwo"), ("name", "okonkwo")]
    assert sum(node_counts) < 10


def test_skip_edges_are_not_built_for_common_words(model, monkeypatch):
    skip_edges = token_graph._skip_edges
    node_counts = []

    def skip_edges_spy(nodes, keys):
        node_counts.append(len(nodes))
        return skip_edges(nodes, keys)

    monkeypatch.setattr(token_graph, "_skip_edges", skip_edges_spy)
    assert extract_entities(
        model, "It was a long day, and we went home. " * 200 + "Dr. Okonkwo left"
    ) == [("name", "Okonkwo")]
    assert sum(node_counts) < 10


def test_features_are_independent_of_other_texts_in_batch():
    texts = [
        "",
        "password:",
        "swordfish",
        "...",
        "",
        "a",
        ", dear ada okonkwo; x=1 🙂",
        "Mrs.",
        "Okonkwo",
        "",
    ]
    unbatched_features = np.concatenate(
        [BUILDER.build([text]).features for text in texts], axis=1
    )
    assert np.array_equal(BUILDER.build(texts).features, unbatched_features)


@pytest.mark.parametrize("length", [5, 11, 12, 13, 20])
def test_skip_edge_connects_word_of_any_length_to_its_suffixed_form(length):
    word = "abcdéfghijklmnopqrstuvwxyz"[:length]
    left, right = BUILDER.build([f"{word.title()} or {word}s or z{word}"]).edges[-1]
    assert (left.tolist(), right.tolist()) == ([0], [2])


@pytest.mark.parametrize("agreement", [1, 0, -1])
def test_pruned_tagging_matches_full_propagation(model, monkeypatch, agreement):
    model = replace(model, agreement=agreement * model.agreement)
    edge_cases = [
        "",
        "...",
        "\ufffd🙂",
        "a",
        "Dr. Okonkwo and Okonkwo",
        "so " * 30_000,
        "A-B " * 50,
        "1 2 3",
        "",
    ]
    texts = [
        *edge_cases,
        *(text for text, _ in generate_seed_examples(300, seed=7)),
        generate_text(3, 5000),
        *edge_cases,
    ]
    graph = BUILDER.build(texts)
    predictions = model.tag(graph, len(texts))
    monkeypatch.setattr(
        SkipChainModel,
        "_undecided_words",
        lambda _, graph: np.bincount(graph.words) > 0,
    )
    assert predictions == model.tag(graph, len(texts))


def test_preserves_rows_without_candidate_words(spark, model):
    docs_df = make_documents_df(
        spark, [(1, "we went home"), (1, "we went home"), (None, None), (2, "")]
    )
    assert_same_rows(
        docs_df.select("doc_id", detect_pii_spans("text", model)),
        [(1, []), (1, []), (None, []), (2, [])],
    )


def test_masking_handles_overlapping_spans_and_edge_case_rows(spark, model):
    text = 'Dear Maria Lopez, mail Maria.Lopez@mail.example or 1.2.3.4@a.example; password: "k3jf8s0dk2l9x7qp"'
    masked = 'Dear [NAME], mail [EMAIL] or [EMAIL]; password: "[SECRET]"'
    docs_df = make_documents_df(spark, [(1, text), (1, text), (None, None), (2, "...")])
    expected = [(1, masked), (1, masked), (None, ""), (2, "...")]
    assert_same_rows(docs_df.select("doc_id", mask_pii("text", model)), expected)
    assert (
        make_documents_df(spark, []).select(detect_pii_spans("text", model)).isEmpty()
    )


def test_tagger_learns_custom_entity_types_from_annotations(spark):
    names = [generate_text(seed, 1).title() for seed in range(80)]
    texts = {
        ship: f"{generate_text(n, 2)} ship {ship} {generate_text(n + 100, 2)} cape {cape} {generate_text(n + 200, 3)} {ship} {generate_text(n, 1)}"
        for n, (ship, cape) in enumerate(zip(names[::2], names[1::2]), start=100)
    }
    rows = [
        (text, [("vessel", *match.span()) for match in re.finditer(name, text)])
        for name, text in texts.items()
    ]
    annotated_df = spark.createDataFrame(
        [*rows, (None, None), ("x", [None])], f"text STRING, spans {SPANS_TYPE}"
    )
    text = "off cape Horn the ship Zephyr sank; we miss Zephyr"
    assert (
        extract_entities(train_tagger(annotated_df), text) == [("vessel", "Zephyr")] * 2
    )
    assert extract_entities(train_tagger(annotated_df.limit(0)), text) == []


def test_tagger_learns_lowercase_spans_from_annotations(spark):
    texts = {
        generate_text(
            n, 1
        ): f"{generate_text(n + 100, 3)} ship {generate_text(n, 1)} {generate_text(n + 200, 3)}"
        for n in range(40)
    }
    rows = [
        (text, [("vessel", *re.search(f"ship ({name})", text).span(1))])
        for name, text in texts.items()
    ]
    model = train_tagger(
        spark.createDataFrame(rows, f"text STRING, spans {SPANS_TYPE}")
    )
    docs_df = make_documents_df(spark, {1: "off cape horn the ship zephyr sank"})
    assert (
        docs_df.select(mask_pii("text", model)).first()[0]
        == "off cape horn the ship [VESSEL] sank"
    )
