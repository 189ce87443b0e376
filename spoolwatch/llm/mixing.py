"""Corpus sampling to target mixture weights using iterative proportional fitting (raking).

Documents are grouped into cells, one per combination of the target columns, e.g. source, language and topic. Raking
rescales the cell weights to each marginal target in turn until convergence. A cell's weight, capped at 1, is the
sampling probability of its documents, so the sample meets all marginals at once and is drawn without replacement.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    expr,
    lit,
    shiftrightunsigned,
    to_json,
    when,
    xxhash64,
)

from spoolwatch.llm.rows import wrap_in_struct
from spoolwatch.llm.texts import map_texts, null_to_empty, word_hashes
from spoolwatch.scaling.lookup import get_max_group_rows, lookup_join
from spoolwatch.sources.storage import materialize_and_measure

# Raking stops when no probability changes by more than this in an iteration. Conflicting targets never converge.
_TOLERANCE = 1e-6
_MAX_SWEEPS = 200

# Cap cell weights, which would otherwise grow without bound when a target is infeasible.
_MAX_WEIGHT = 1e6


@dataclass(frozen=True)
class Marginal:
    """Target distribution of tokens over the values of one column.

    A value's share is proportional to ``weight * token_count ** exponent``. Pass ``weights`` for fixed shares
    (unlisted values get zero), or an ``exponent`` between 0 (uniform) and 1 (the natural distribution). Null is
    treated as a separate value, keyed by ``None``.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf") for weight in (self.weights or {}).values()
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, value: Column) -> Column:
        """Return the configured weight for a value."""
        if self.weights is None:
            return lit(1.0)
        args = [
            lit(item)
            for key, weight in self.weights.items()
            if key is not None
            for item in (str(key), weight)
        ]
        mapped_weight = coalesce(
            create_map(*args).cast("map<string, double>")[value], lit(0.0)
        )
        return when(value.isNull(), float(self.weights.get(None, 0))).otherwise(
            mapped_weight
        )


def text_profile(text: Column | str, topic_bits: int = 3) -> Column:
    """Return ``n_tokens`` (the word count) and a ``topic`` for corpora without topic labels.

    The topic is a SimHash of the text's distinct words over ``topic_bits`` random hyperplanes, so texts with similar
    vocabulary tend to share a topic. Text with no words has topic 0.
    """
    bit_masks = np.uint64(1) << np.arange(topic_bits, dtype=np.uint64)

    def profile(text: str) -> tuple[int, int]:
        hashes = np.sort(word_hashes(text))
        unique_hashes = np.concatenate(
            [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
        )
        majority_bits = 2 * np.count_nonzero(
            unique_hashes & bit_masks[:, None], axis=1
        ) > len(unique_hashes)
        return len(hashes), int(bit_masks[majority_bits].sum())

    return map_texts(
        text,
        "n_tokens BIGINT, topic INT",
        lambda: lambda texts: [profile(text) for text in texts],
    )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Marginal],
    *,
    budget: float,
    tokens: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add a calibrated sampling ``probability`` and a ``selected`` flag to each document.

    ``targets`` maps each column to its marginal, and ``budget`` is the fraction of all ``tokens`` to keep. A value
    with too few tokens for its share is kept in full; shares of listed values absent from the data are redistributed.
    If targets conflict, the last one takes precedence. Null, negative and non-finite token counts are treated as 0,
    and those documents use their cell's probability. Sampling hashes ``doc_id`` and the seed, so it is deterministic,
    and rows in the same cell with the same id (including null) are selected together.
    """
    if not 0 < budget <= 1 or not targets:
        raise ValueError(
            "budget must be above 0 and at most 1, and there must be a target"
        )
    value_cols = {
        f"value_{i}": col(column).cast("string") for i, column in enumerate(targets)
    }
    token_count = col(tokens).cast("double")
    rows = wrap_in_struct(
        docs.drop("probability", "selected"),
        # Catalyst adds a filter for a nullable join key, which would evaluate derived columns twice.
        cell=null_to_empty(to_json(array(*value_cols.values()))),
        tokens=when(
            (token_count > 0) & (token_count < float("inf")), token_count
        ).otherwise(0.0),
        draw=shiftrightunsigned(xxhash64(lit("mix"), lit(seed), "doc_id"), 11)
        / 2.0**53,
        **value_cols,
    )
    cells = rows.groupBy("cell", *value_cols).agg(F.sum("tokens").alias("tokens"))
    probabilities = rake(cells, dict(zip(value_cols, targets.values())), budget)
    return lookup_join(rows, probabilities, ["cell"]).selectExpr(
        "row.*", "probability", "draw < probability AS selected"
    )


def rake(cells: DataFrame, targets: Mapping[str, Marginal], budget: float) -> DataFrame:
    """Compute the sampling ``probability`` of each ``cell`` from its ``tokens`` and target column values.

    Small cell tables are raked in memory. Large ones, e.g. with one source per domain, use distributed joins.
    """
    cells, n_cells, total = materialize_and_measure(cells, count("*"), F.sum("tokens"))
    if not total:
        return cells.select("cell", lit(float(budget)).alias("probability"))
    return (
        _rake_in_memory if n_cells <= get_max_group_rows(cells) else _rake_by_joins
    )(cells, targets, budget, total)


def _rake_in_memory(
    cells: DataFrame, targets: Mapping[str, Marginal], budget: float, total: float
) -> DataFrame:
    weight_cols = {
        f"listed_{column}": marginal.weight(col(column))
        for column, marginal in targets.items()
    }
    table = cells.withColumns(weight_cols).toArrow().sort_by("cell")
    tokens, margins = table["tokens"].to_numpy(), []
    for column, marginal in targets.items():
        codes = (
            table[column]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        observed = np.bincount(codes, tokens)
        target = np.zeros(codes.max() + 1)
        target[codes] = table[f"listed_{column}"].to_numpy()
        target *= np.power(
            observed, marginal.exponent, out=np.zeros_like(observed), where=observed > 0
        )
        margins.append((codes, target * budget * total / (target.sum() or 1)))

    weights = np.full(len(tokens), float(budget))
    for _ in range(_MAX_SWEEPS):
        prev_probabilities = np.minimum(weights, 1)
        for codes, target in margins:
            expected_tokens = np.bincount(codes, tokens * np.minimum(weights, 1))
            factors = np.divide(
                target,
                expected_tokens,
                out=np.ones_like(expected_tokens),
                where=expected_tokens > 0,
            )
            weights = np.minimum(weights * factors[codes], _MAX_WEIGHT)
        if np.abs(np.minimum(weights, 1) - prev_probabilities).max() <= _TOLERANCE:
            break
    calibrated = table.select(["cell"]).append_column(
        "probability", [np.minimum(weights, 1)]
    )
    return cells.sparkSession.createDataFrame(calibrated)


def _rake_by_joins(
    cells: DataFrame, targets: Mapping[str, Marginal], budget: float, total: float
) -> DataFrame:
    for column, marginal in targets.items():
        size_factor = when(
            F.sum("tokens") > 0, F.sum("tokens") ** marginal.exponent
        ).otherwise(0.0)
        shares = cells.groupBy(column).agg(
            (marginal.weight(col(column)) * size_factor).alias("wish")
        )
        shares, share_sum = materialize_and_measure(shares, F.sum("wish"))
        target_tokens = (col("wish") * (budget * total / (share_sum or 1))).alias(
            f"wanted_{column}"
        )
        # Encode the join key as JSON to make the join null-safe.
        key = to_json(array(column))
        cells = lookup_join(
            cells.withColumn(column, key),
            shares.select(key.alias(column), target_tokens),
            [column],
        )

    cells = cells.withColumn("weight", lit(float(budget)))
    for _ in range(_MAX_SWEEPS):
        cells = cells.withColumn("before", expr("least(weight, 1)"))
        for column in targets:
            expected_tokens = cells.groupBy(column).agg(
                expr("sum(tokens * least(weight, 1)) AS kept")
            )
            scaled_weight = expr(
                f"least(weight * if(kept > 0, wanted_{column} / kept, 1), {_MAX_WEIGHT}D)"
            )
            cells = (
                lookup_join(cells, expected_tokens, [column])
                .withColumn("weight", scaled_weight)
                .drop("kept")
            )
            cells, max_delta = materialize_and_measure(
                cells, expr("max(abs(least(weight, 1) - before))")
            )
        if max_delta <= _TOLERANCE:
            break
    return cells.selectExpr("cell", "least(weight, 1) AS probability")
