"""Predict remaining useful life and failure risk for running engines from run-to-failure data.

Both models use engine age and trailing means of wear as features. The ground truth in ``life_labels`` is
only reported alongside the predictions; it is never used as model input.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from spoolwatch.models.wear import TRAILING_MEANS, wear_trends
from spoolwatch.operators.records import TEST, TRAIN
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.schemas import UNIT_KEY
from spoolwatch.sources.storage import materialize, materialize_and_measure

_FEATURES = [*TRAILING_MEANS, "log_age"]
_CYCLES_SEEN_AFTER = "bigint(last_cycle) - cycle"
_INVERSE_LINKS = {"poisson": "exp({})", "binomial": "1 / (1 + exp(-({})))"}

# Labels are smoothed over a few cycles around the horizon to avoid overconfident predictions on small fleets.
_HORIZON_SMOOTHING = 2

# A remaining life above this multiple of the median lifetime suggests a corrupt cycle number.
_MAX_LIFETIME_FACTOR = 10


def remaining_life(records: DataFrame, life_labels: DataFrame) -> DataFrame:
    """Predict each test unit's remaining cycles after its last record, using robust Poisson regression.

    Targets are not clipped, but a record whose target exceeds the fleet's plausible maximum is down-weighted by the
    square of its ratio to that maximum. This prevents a corrupt cycle number from dominating the fit.
    """
    features = _build_features(records)
    failures = features.filter(f"kind = '{TRAIN}' AND cycle = last_cycle")
    median_lifetime = failures.selectExpr(
        "greatest(percentile_approx(last_cycle, 0.5), 1)"
    ).first()[0]
    weight = f"pow(greatest(({_CYCLES_SEEN_AFTER}) / {_MAX_LIFETIME_FACTOR * median_lifetime}, 1), -2)"
    predicted = _fit_glm(features, _CYCLES_SEEN_AFTER, "poisson", weight).alias(
        "predicted_cycles"
    )
    return (
        features.filter(f"kind = '{TEST}' AND cycle = last_cycle")
        .join(life_labels, list(UNIT_KEY), "left")
        .select(
            *UNIT_KEY,
            "last_cycle",
            predicted,
            expr("remaining_cycles AS actual_cycles"),
        )
    )


def failure_risk(
    records: DataFrame, life_labels: DataFrame, horizon: int = 30
) -> DataFrame:
    """Predict the probability of failure within ``horizon`` cycles for each test unit and cycle."""
    features = _build_features(records)
    soft_label = f"1 / (1 + exp(({_CYCLES_SEEN_AFTER} - {horizon} - 0.5D) / {_HORIZON_SMOOTHING}))"
    risk = _fit_glm(features, soft_label, "binomial").alias("risk")
    outcome = expr(
        f"remaining_cycles + {_CYCLES_SEEN_AFTER} <= {horizon} AS fails_soon"
    )
    test_records = lookup_join(
        features.filter(f"kind = '{TEST}'"), life_labels, UNIT_KEY, "left"
    )
    return test_records.select(*UNIT_KEY, "cycle", risk, outcome)


def _build_features(records: DataFrame) -> DataFrame:
    trends = wear_trends(records).fillna(0.0, list(TRAILING_MEANS)).drop("wear")
    return materialize(trends.withColumn("log_age", expr("log10(greatest(cycle, 1))")))


def _fit_glm(
    features: DataFrame, target: str, family: str, weight: str = "1"
) -> Column:
    """Fit a GLM on the train units and return a prediction expression clipped to the observed label range."""
    training = features.filter(f"kind = '{TRAIN}'")
    training = training.selectExpr(
        *_FEATURES, f"double({target}) AS label", f"double({weight}) AS weight"
    )
    training, min_label, max_label = materialize_and_measure(
        training, F.min("label"), F.max("label")
    )
    if min_label == max_label:
        return lit(min_label or 0.0)
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        training
    )
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=1e-5, tol=1e-2
    ).fit(vectors)
    terms = (
        f"{coefficient}D * {name}"
        for name, coefficient in zip(_FEATURES, model.coefficients)
    )
    prediction = _INVERSE_LINKS[family].format(
        " + ".join([f"{model.intercept}D", *terms])
    )
    return expr(f"greatest({min_label}D, least({max_label}D, {prediction}))")
