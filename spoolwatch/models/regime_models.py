"""Per-regime linear models of the four monitored sensors. Each model is a DataFrame with one row per regime."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, when

from spoolwatch.functions.matrices import (
    covariance_matrix,
    inverse_covariance,
    matrix_times_vector,
    quadratic_form,
)
from spoolwatch.functions.numbers import is_finite, regime
from spoolwatch.operators.readings import (
    HAS_ENGINE,
    with_valid_regime,
    rename_monitored_sensors,
)
from spoolwatch.operators.records import TRAIN, get_latest_records, unit_ages
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.schemas import MONITORED_SENSORS, UNIT_KEY
from spoolwatch.sources.storage import materialize

# Last cycle of an engine's baseline period, and the minimum number of records required to fit a regime.
BASELINE_CYCLES = 30
MIN_RECORDS = 30

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.47

_CENTRED = [f"{sensor} - means[{i}]" for i, sensor in enumerate(MONITORED_SENSORS)]


def fit_normal_behaviour(records: DataFrame) -> DataFrame:
    """Estimate the sensor ``means`` and inverse covariance (``precision``) over the baseline cycles."""
    return _fit_per_regime(
        rename_monitored_sensors(records).filter(
            f"cycle BETWEEN 1 AND {BASELINE_CYCLES}"
        )
    )


def anomaly_scores(
    silver: DataFrame, model: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Score readings by squared Mahalanobis distance from the baseline and aggregate the scores per engine."""
    readings = with_valid_regime(
        silver.filter(HAS_ENGINE).filter(is_finite(*MONITORED_SENSORS))
    )
    return (
        lookup_join(readings, model, ["regime"])
        .withColumn("score", quadratic_form("precision", _CENTRED))
        .groupBy("engine_id")
        .agg(
            expr("count(*) AS scored_count"),
            expr(f"count_if(score > {threshold}D) AS outlier_count"),
            expr("avg(score) AS mean_score"),
            expr("max(score) AS max_score"),
        )
    )


def fit_remaining_life(records: DataFrame, life_labels: DataFrame) -> DataFrame:
    """Fit a least-squares regression of remaining life on the sensors, using train and labelled test units."""
    columns = (*UNIT_KEY, "cycle", "kind", "op_setting_1", *MONITORED_SENSORS)
    latest_records = materialize(
        rename_monitored_sensors(get_latest_records(records)).selectExpr(*columns)
    )
    failure_cycle = f"bigint(last_cycle) + IF(kind = '{TRAIN}', 0, remaining_cycles) AS failure_cycle"
    units = unit_ages(latest_records, "kind").join(life_labels, list(UNIT_KEY), "left")
    labelled_units = units.selectExpr(*UNIT_KEY, failure_cycle).filter(
        "failure_cycle IS NOT NULL"
    )
    training = lookup_join(latest_records, labelled_units, UNIT_KEY).withColumn(
        "life", expr("failure_cycle - cycle")
    )
    target_covariances = ", ".join(
        f"covar_samp({sensor}, life)" for sensor in MONITORED_SENSORS
    )
    weights = matrix_times_vector(
        "precision", "with_life", len(MONITORED_SENSORS)
    ).alias("weights")
    model = _fit_per_regime(
        training, "avg(life) AS mean_life", f"array({target_covariances}) AS with_life"
    )
    return model.select("regime", "means", "mean_life", weights)


def predict_remaining_life(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_cycles`` (at least 1); null unless the regime has a model and all four sensors are finite."""
    fitted = " + ".join(
        [
            "mean_life",
            *(f"weights[{i}] * ({value})" for i, value in enumerate(_CENTRED)),
        ]
    )
    predicted = when(
        isnotnull("weights") & is_finite(*MONITORED_SENSORS),
        expr(f"greatest({fitted}, 1)"),
    )
    joined = lookup_join(
        readings.withColumn("regime", regime()), model, ["regime"], "left"
    )
    return joined.withColumn("predicted_cycles", predicted).drop(*model.columns)


def _fit_per_regime(training: DataFrame, *aggregates: str) -> DataFrame:
    """Compute means, precision and extra aggregates for each regime with enough records and full-rank covariance."""
    all_sensors_vary = " AND ".join(
        f"min({sensor}) < max({sensor})" for sensor in MONITORED_SENSORS
    )
    return (
        with_valid_regime(training.filter(is_finite(*MONITORED_SENSORS)))
        .groupBy("regime")
        .agg(
            expr(f"count(*) >= {MIN_RECORDS} AND {all_sensors_vary} AS usable"),
            expr(
                f"array({', '.join(f'avg({sensor})' for sensor in MONITORED_SENSORS)}) AS means"
            ),
            covariance_matrix(MONITORED_SENSORS).alias("covariance"),
            *map(expr, aggregates),
        )
        .withColumn(
            "precision", inverse_covariance("covariance", len(MONITORED_SENSORS))
        )
        .filter("usable AND precision IS NOT NULL")
        .drop("usable", "covariance")
    )
