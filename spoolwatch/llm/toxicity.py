"""Toxicity scoring with a bag of subword embeddings.

Spark samples the labelled documents, computes each subword's document frequency in toxic and clean texts, selects
the discriminative subwords, and converts each text to their relative frequencies. Only that sparse matrix is collected
to the driver for joint training. Scoring is a projection over all documents and needs no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, xxhash64

from spoolwatch.llm.subword_bag import (
    HASH_BITS,
    Examples,
    SubwordModel,
    fit_model,
    subword_means,
    subword_frequencies,
    build_word_char_mask,
)
from spoolwatch.llm.texts import TextFunction, map_texts, null_to_empty, text_slices
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.sources.storage import materialize, materialize_and_measure

# Documents scoring at or above this value are considered toxic.
THRESHOLD = 0.3

# Number of standard errors by which a subword's toxic rate must differ from the overall rate.
_WILSON_Z = 3


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    dimensions: int = 8,
) -> SubwordModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``), using only their text.

    Up to ``max_examples`` documents are sampled by id hash and deduplicated by text. Every discriminative subword
    gets an embedding. The training matrix has one entry per sampled text and selected subword it contains, so
    ``max_examples`` bounds its memory use. Other label values and null ids are ignored, and conflicting labels
    resolve to toxic. With no training examples, every text scores 0.1.
    """
    sample = materialize(_labelled_sample(docs, labels, max_examples))
    subwords, evidence = _select_informative_subwords(sample)
    return fit_model(_as_examples(sample, subwords), subwords, evidence, dimensions)


def toxicity_score(text: Column | str, model: SubwordModel) -> Column:
    """Return the probability that the whole text is toxic. Null, empty or wordless texts get the model's baseline."""

    def make_scorer() -> TextFunction:
        word_char_mask = build_word_char_mask()
        margins = model.margins()
        return lambda texts: model.scores(subword_means(texts, word_char_mask, margins))

    return map_texts(text, "DOUBLE", make_scorer)


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold. Each row is scored on its text alone."""
    return docs.filter(toxicity_score("text", model) < threshold)


def _labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct texts, cast to binary, with their labels."""
    labels = labels.select("doc_id", col("toxic").cast("int")).filter("toxic IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id"
    )
    sampled = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(size)
    return (
        lookup_join(
            docs.select("doc_id", null_to_empty("text").cast("binary").alias("text")),
            sampled,
            ["doc_id"],
        )
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each subword within a partition."""
    word_char_mask = build_word_char_mask()
    counts = np.zeros((2, 2**HASH_BITS), np.int32)
    for batch in batches:
        for label, label_counts in enumerate(counts):
            for texts in text_slices(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                np.add.at(
                    label_counts,
                    subword_frequencies(texts, word_char_mask)[1],
                    np.int32(1),
                )
    seen = np.flatnonzero(counts[0] | counts[1])
    yield pa.record_batch(
        {"subword": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_informative_subwords(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return subwords and their evidence: the log-odds gap between their Wilson interval and the overall toxic rate."""
    counts = (
        sample.mapInArrow(
            _count_document_frequencies, "subword BIGINT, clean INT, toxic INT"
        )
        .groupBy("subword")
        .agg(expr("double(sum(clean)) AS clean"), expr("double(sum(toxic)) AS toxic"))
    )
    base_log_odds = expr(
        "ln((coalesce(sum(toxic), 0) + 1) / (coalesce(sum(clean), 0) + 1))"
    )
    counts, base_log_odds = materialize_and_measure(counts, base_log_odds)
    prior = _WILSON_Z**2 / 2
    informative = (
        counts.withColumn(
            "reach",
            expr(f"{_WILSON_Z} * sqrt(toxic * clean / (toxic + clean) + {prior / 2})"),
        )
        .withColumn(
            "low", expr(f"ln((toxic + {prior} - reach) / (clean + {prior} + reach))")
        )
        .withColumn(
            "high", expr(f"-ln((clean + {prior} - reach) / (toxic + {prior} + reach))")
        )
        .withColumn(
            "evidence",
            greatest(col("low") - base_log_odds, base_log_odds - col("high")),
        )
        .filter("evidence > 0")
        .select("subword", "evidence")
        .toArrow()
        .sort_by("subword")
    )
    return informative["subword"].to_numpy(), informative["evidence"].to_numpy()


def _as_examples(sample: DataFrame, subwords: np.ndarray) -> Examples:
    """Collect each text's relative frequencies of the given subwords, in an order independent of partitioning."""

    def make_vectorizer() -> TextFunction:
        word_char_mask = build_word_char_mask()
        hash_to_row = np.full(2**HASH_BITS, -1, np.int32)
        hash_to_row[subwords] = np.arange(len(subwords))

        def vectorize(texts: list[str]) -> list[tuple]:
            text_ids, hashes, frequencies = subword_frequencies(texts, word_char_mask)
            in_vocab = hash_to_row[hashes] >= 0
            offsets = text_ids[in_vocab].searchsorted(np.arange(1, len(texts)))
            return list(
                zip(
                    np.split(hash_to_row[hashes[in_vocab]], offsets),
                    np.split(frequencies[in_vocab], offsets),
                )
            )

        return vectorize

    entries = map_texts(
        "text", "rows ARRAY<INT>, shares ARRAY<DOUBLE>", make_vectorizer
    ).alias("entries")
    vectorized = sample.selectExpr(
        "toxic", "md5(text) AS order", "string(text) AS text"
    ).select("*", entries)
    table = vectorized.select("toxic", "order", "entries.*").toArrow().sort_by("order")
    rows, frequencies = (table[name].combine_chunks() for name in ("rows", "shares"))
    columns = (
        table["toxic"],
        rows.value_parent_indices(),
        rows.flatten(),
        frequencies.flatten(),
    )
    return Examples(*(column.to_numpy() for column in columns))
