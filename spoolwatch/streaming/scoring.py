"""Score incoming messages against precomputed baselines or a fitted model.

Baselines and models are saved in the checkpoint directory on the first run, so scoring stays consistent across
restarts even if silver or the training files have changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spoolwatch.functions.numbers import is_finite
from spoolwatch.models.regime_models import fit_remaining_life, predict_remaining_life
from spoolwatch.operators.readings import HAS_ENGINE, decode_readings, with_valid_regime
from spoolwatch.operators.trends import SERIES_KEY
from spoolwatch.scaling.lookup import build_key_filter
from spoolwatch.schemas import MESSAGE_KEY, READING_KEY
from spoolwatch.sources.tables import (
    append_idempotent,
    require_appendable,
    write_if_absent,
)
from spoolwatch.streaming.sinks import (
    StreamRun,
    append_to_table,
    cached,
    for_each_batch,
)

_SCORE_BASE_SCHEMA = (
    "partition_id BIGINT, log_offset BIGINT, engine_id BIGINT, cycle INT"
)
DEVIATIONS_SCHEMA = f"{_SCORE_BASE_SCHEMA}, regime BIGINT, temperature_sensor DOUBLE, baseline_mean DOUBLE, z_score DOUBLE"
LIFE_SCORES_SCHEMA = f"{_SCORE_BASE_SCHEMA}, predicted_cycles DOUBLE"


def compute_temperature_baselines(
    silver: DataFrame, min_samples: int = 20
) -> DataFrame:
    """Compute temperature mean and standard deviation per engine and regime, skipping undersized or constant groups."""
    return (
        _prepare_temperature_readings(silver)
        .groupBy(*SERIES_KEY)
        .agg(
            expr(
                f"count(*) >= {min_samples} AND min(temperature_sensor) < max(temperature_sensor) AS usable"
            ),
            expr("avg(temperature_sensor) AS baseline_mean"),
            expr("stddev(temperature_sensor) AS baseline_stddev"),
        )
        .filter("usable")
        .drop("usable")
    )


def start_deviation_watch(
    messages: DataFrame,
    silver: DataFrame,
    path: str,
    config: StreamRun,
    limit: float = 3.0,
) -> StreamingQuery:
    """Append messages whose temperature is more than ``limit`` standard deviations from their baseline mean.

    Baselines are stored sorted by engine ID, and each batch reads only the baselines for its own engines.
    """
    baselines = write_if_absent(
        messages.sparkSession,
        f"{config.checkpoint}/baselines",
        lambda: compute_temperature_baselines(silver).orderBy("engine_id"),
    )

    def append_outliers(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            scored = batch.join(
                build_key_filter(batch, "engine_id")(baselines), list(SERIES_KEY)
            ).selectExpr(
                *batch.columns,
                "baseline_mean",
                "try_divide(temperature_sensor - baseline_mean, baseline_stddev) AS z_score",
            )
            append_idempotent(
                scored.filter(f"abs(z_score) > {limit}"),
                path,
                config.batch_name(batch.sparkSession, batch_id),
            )

    readings = _prepare_temperature_readings(decode_readings(messages))
    readings = readings.select(
        *MESSAGE_KEY, *READING_KEY, "regime", "temperature_sensor"
    )
    require_appendable(readings, path)
    return for_each_batch(readings, append_outliers, config)


def start_life_scoring(
    messages: DataFrame,
    records: DataFrame,
    life_labels: DataFrame,
    path: str,
    config: StreamRun,
) -> StreamingQuery:
    """Append a remaining useful life prediction for every message with an engine ID."""
    model = write_if_absent(
        messages.sparkSession,
        f"{config.checkpoint}/model",
        lambda: fit_remaining_life(records, life_labels),
    )
    scored = predict_remaining_life(decode_readings(messages).filter(HAS_ENGINE), model)
    return append_to_table(
        scored.select(*MESSAGE_KEY, *READING_KEY, "predicted_cycles"), path, config
    )


def _prepare_temperature_readings(readings: DataFrame) -> DataFrame:
    return with_valid_regime(
        readings.filter(HAS_ENGINE).filter(is_finite("temperature_sensor"))
    )
