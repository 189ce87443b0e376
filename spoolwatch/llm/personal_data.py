"""Detection and masking of personally identifiable information (PII).

Fixed-format identifiers are detected with patterns and validation checks. Names, secrets and account numbers have no
fixed format, so a skip-chain conditional random field detects them from context and labels all their mentions in a
document consistently. Documents are independent, so both detectors run in a single projection with no shuffle.
"""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from spoolwatch.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from spoolwatch.llm.seed_examples import generate_seed_examples
from spoolwatch.llm.skip_chain import SkipChainModel, Span, fit_skip_chain
from spoolwatch.llm.texts import TextFunction, map_texts, null_to_empty
from spoolwatch.llm.token_graph import GraphBuilder

SPANS_TYPE = "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT>>"


def train_tagger(
    annotated: DataFrame | None = None, *, max_examples: int = 5000
) -> SkipChainModel:
    """Train the tagger on up to ``max_examples`` rows of ``text`` and ``spans``, sampled by content hash.

    Spans use the schema returned by :func:`detect_pii_spans` and may be of any kind; null and incomplete spans are
    ignored. If ``annotated`` is omitted, the synthetic examples from :mod:`spoolwatch.llm.seed_examples` are used.
    """
    if annotated is None:
        return fit_skip_chain(generate_seed_examples())
    rows = annotated.select(
        null_to_empty("text").alias("text"), col("spans").cast(SPANS_TYPE)
    )
    sample = rows.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    examples = [
        (text, [span for span in spans or [] if span and None not in span])
        for text, spans in sample
    ]
    return fit_skip_chain(examples)


def detect_pii_spans(text: Column | str, model: SkipChainModel) -> Column:
    """Return the ``kind``, ``start`` and exclusive ``end`` (code point offsets) of every PII span in the full text.

    Spans are sorted by start, then by kind: email, ip, card, phone. Identifiers of different kinds may overlap, but
    tagger spans contained in an identifier are dropped. Null or empty text has no spans.
    """
    return map_texts(text, SPANS_TYPE, lambda: _build_span_detector(model))


def mask_pii(text: Column | str, model: SkipChainModel) -> Column:
    """Replace each PII span with a placeholder for its kind, e.g. ``[EMAIL]``. Null becomes an empty string.

    Overlapping spans are merged and masked with the kind of the first span.
    """

    def make_masker() -> TextFunction:
        detect_spans = _build_span_detector(model)
        return lambda texts: [
            _mask(doc_text, spans)
            for doc_text, spans in zip(texts, detect_spans(texts))
        ]

    return map_texts(text, "STRING", make_masker)


def _build_span_detector(model: SkipChainModel) -> TextFunction:
    builder = GraphBuilder()

    def detect_spans(texts: list[str]) -> list[list[Span]]:
        entity_spans = model.tag(builder.build(texts), len(texts))
        return [
            _merge_spans(find_identifiers(text), entities)
            for text, entities in zip(texts, entity_spans)
        ]

    return detect_spans


def _merge_spans(identifiers: list[Span], entities: list[Span]) -> list[Span]:
    identifiers.sort(key=lambda span: (span[1], IDENTIFIER_KINDS.index(span[0])))
    starts = [start for _, start, _ in identifiers]
    max_ends = [0, *accumulate((end for _, _, end in identifiers), max)]
    uncovered_entities = [
        span
        for span in entities
        if span[2] > max_ends[bisect_left(starts, span[1] + 1)]
    ]
    return sorted(identifiers + uncovered_entities, key=lambda span: span[1])


def _mask(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
