"""Cluster failed engines into fault modes by the direction of their sensor drift."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spoolwatch.models.regime_models import BASELINE_CYCLES
from spoolwatch.operators.readings import with_valid_regime
from spoolwatch.operators.sensor_study import unpivot_sensors, build_unit_histories
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.schemas import SENSOR_COLUMNS, UNIT_KEY
from spoolwatch.sources.storage import materialize

# Number of cycles before failure used to characterize the fault.
FINAL_CYCLES = 15

# Minimum relative reduction in k-means cost required to add a mode, and minimum number of units per mode.
MIN_GAIN = 0.2
MIN_UNITS = 3

_LEADING_SENSOR_COUNT = 4


def degradation_signatures(records: DataFrame) -> DataFrame:
    """Return each failed unit's sensor drift from its baseline to its final cycles, as an L2-normalized vector.

    Values are standardized against the baseline cycles of engines in the same regime, so that regimes are
    comparable. ``signature`` is null for units whose drift cannot be measured.
    """
    histories = build_unit_histories(records)
    phases = with_valid_regime(histories).selectExpr(
        "*",
        f"cycle <= {BASELINE_CYCLES} AS young",
        f"cycle > last_cycle - {FINAL_CYCLES}L AS final",
    )
    baselines = (
        unpivot_sensors(phases.filter("young"), "regime")
        .groupBy("regime", "sensor_no")
        .agg(
            expr("avg(value) AS level"),
            expr("IF(min(value) < max(value), stddev(value), NULL) AS noise"),
        )
    )
    z_score = "try_divide(value - level, noise)"
    drift = f"avg({z_score}) FILTER (WHERE final) - coalesce(avg({z_score}) FILTER (WHERE NOT final), 0)"
    values = unpivot_sensors(
        phases.filter("young OR final"), *UNIT_KEY, "regime", "final"
    )
    signatures = (
        lookup_join(values, baselines, ["regime", "sensor_no"])
        .groupBy(*UNIT_KEY, "sensor_no")
        .agg(expr(f"coalesce({drift}, 0) AS movement"))
        .groupBy(*UNIT_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(sensor_no, movement))).movement AS movements"
            ),
            expr("sqrt(sum(movement * movement)) AS severity"),
        )
        .filter("severity > 0 AND severity < double('inf')")
        .selectExpr(
            *UNIT_KEY,
            "severity",
            "transform(movements, m -> m / severity) AS signature",
        )
    )
    units = histories.filter("cycle = last_cycle").selectExpr(
        *UNIT_KEY, "subset", "cycle AS failure_cycle"
    )
    return units.join(signatures, list(UNIT_KEY), "left")


def discover_fault_modes(records: DataFrame, seed: int = 1) -> DataFrame:
    """Assign each failed unit a ``fault_mode``, numbered by descending frequency; the mode count is inferred.

    ``leading_sensors`` lists the sensors with the largest drift in that mode, ``similarity`` is the cosine
    similarity between the unit and its mode's centre, and ``severity`` is the L2 norm of the unit's drift.
    """
    mean_exprs = ", ".join(
        f"coalesce(avg(signature[{i}]), 0)" for i in range(len(SENSOR_COLUMNS))
    )
    signatures = materialize(degradation_signatures(records))
    unit_count, mean_signature = signatures.selectExpr(
        "count(signature)", f"array({mean_exprs})"
    ).first()
    centres = _fit_mode_centres(signatures, unit_count, np.array(mean_signature), seed)
    candidates = ", ".join(
        _mode_distance_sql(mode_no, centre)
        for mode_no, centre in enumerate(centres, start=1)
    )
    return (
        signatures.withColumn(
            "nearest", expr(f"nvl2(signature, array_min(array({candidates})), NULL)")
        )
        .select(*UNIT_KEY, "subset", "failure_cycle", "nearest.*", "severity")
        .drop("distance")
    )


def _fit_mode_centres(
    signatures: DataFrame, unit_count: int, mean_signature: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Increase k while ``MIN_GAIN`` and ``MIN_UNITS`` are satisfied; return centres by descending cluster size."""
    vectors = signatures.filter("signature IS NOT NULL").select(
        array_to_vector("signature").alias("features")
    )
    centres = [mean_signature]
    cost = unit_count * (1 - mean_signature @ mean_signature)
    while unit_count >= MIN_UNITS * (len(centres) + 1):
        model = KMeans(k=len(centres) + 1, seed=seed, tol=0.01).fit(vectors)
        if model.summary.trainingCost >= (1 - MIN_GAIN) * cost:
            break
        sizes = model.summary.clusterSizes
        if min(sizes) < MIN_UNITS:
            break
        modes_by_size = sorted(
            zip(sizes, model.clusterCenters()),
            key=lambda mode: (-mode[0], mode[1].tolist()),
        )
        centres = [centre for _, centre in modes_by_size]
        cost = model.summary.trainingCost
    return centres


def _mode_distance_sql(mode_no: int, centre: np.ndarray) -> str:
    """Build a SQL struct that compares ``signature`` with a mode's centre and sorts by squared distance."""
    products = f"zip_with(signature, array({', '.join(f'{value}D' for value in centre)}), (a, b) -> a * b)"
    dot_product = f"aggregate({products}, 0D, (total, term) -> total + term)"
    leading_idx = np.argsort(-np.abs(centre), kind="stable")[:_LEADING_SENSOR_COUNT]
    description = ", ".join(
        f"{SENSOR_COLUMNS[i]} {'up' if centre[i] > 0 else 'down'}" for i in leading_idx
    )
    return f"""struct(
        {1 + centre @ centre}D - 2 * {dot_product} AS distance, {mode_no} AS fault_mode,
        '{description}' AS leading_sensors, try_divide({dot_product}, {np.linalg.norm(centre)}D) AS similarity
    )"""
