"""Survival analysis of engine lifetimes. Train units are observed failures; test units are right-censored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from spoolwatch.operators.records import TRAIN, unit_ages
from spoolwatch.scaling.iteration import IterationSpec, iterate_until_converged
from spoolwatch.scaling.ordered import with_running_aggregates
from spoolwatch.sources.storage import materialize


def life_table(records: DataFrame) -> DataFrame:
    """Count the ``units`` last observed at each positive ``age``, and their ``failure_count``, per subset."""
    return (
        unit_ages(records, "subset", "kind")
        .filter("last_cycle > 0")
        .groupBy("subset", expr("last_cycle AS age"))
        .agg(
            count("*").alias("units"),
            expr(f"count_if(kind = '{TRAIN}') AS failure_count"),
        )
    )


def survival_curve(records: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate per subset at each observed failure age."""
    at_risk = with_running_aggregates(
        materialize(life_table(records)),
        ["subset"],
        "-age",
        {"at_risk": (F.sum, "units")},
    )
    log_conditional_survival = (
        "coalesce(log1p(-failure_count / at_risk), double('-inf'))"
    )
    curve = with_running_aggregates(
        at_risk.filter("failure_count > 0"),
        ["subset"],
        "age",
        {"log_survival": (F.sum, log_conditional_survival)},
    )
    return curve.selectExpr(
        "subset", "age", "at_risk", "failure_count", "exp(log_survival) AS survival"
    )


def weibull_fit(records: DataFrame) -> DataFrame:
    """Fit a maximum-likelihood Weibull distribution per subset and report its B10 life (age at 10% failure).

    Subsets with fewer than two distinct failure ages have counts but null estimates.
    """
    return iterate_until_converged(
        materialize(life_table(records)), ["subset"], _weibull_iteration()
    ).selectExpr(
        "subset",
        "fixed.failures AS failure_count",
        "fixed.units - fixed.failures AS censored_count",
        "nvl2(scale, shape, NULL) AS weibull_shape",
        "scale AS weibull_scale",
        "scale * pow(-ln(0.9), 1 / shape) AS b10_life",
    )


def _weibull_iteration() -> IterationSpec:
    """Build a Newton iteration, with bisection fallback, that solves the shape parameter's likelihood equation.

    Ages are normalized by the maximum age, so their powers cannot overflow.
    """
    log_age = "ln(item.age / state.fixed.oldest)"
    weighted_power = f"item.units * exp(state.shape * {log_age})"
    mean = "(sums.first / sums.powers)"
    score = f"({mean} - 1 / state.shape - state.fixed.mean_log_failure)"
    derivative = f"(greatest(sums.second / sums.powers - {mean} * {mean}, 0) + pow(state.shape, -2))"
    low = f"IF({score} < 0, state.shape, state.low)"
    high = f"IF({score} < 0, state.high, state.shape)"
    newton_estimate = f"(state.shape - {score} / {derivative})"
    failure_age = "IF(item.failure_count > 0, item.age, NULL)"
    return IterationSpec(
        start=f"""struct(
            struct(
                sum(item.failure_count) AS failures, sum(item.units) AS units, max(item.age) AS oldest,
                try_divide(sum(item.failure_count * ln(item.age)), sum(item.failure_count))
                    - ln(max(item.age)) AS mean_log_failure) AS fixed,
            1D AS shape, 0D AS low, double('inf') AS high, double(NULL) AS scale,
            min({failure_age}) <=> max({failure_age}) AS settled)""",
        terms={
            "powers": weighted_power,
            "first": f"{weighted_power} * {log_age}",
            "second": f"{weighted_power} * pow({log_age}, 2)",
        },
        update=f"""struct(
            state.fixed AS fixed,
            IF({newton_estimate} = state.shape OR {newton_estimate} > {low} AND {newton_estimate} < {high},
               {newton_estimate}, ({low} + {high}) / 2) AS shape,
            {low} AS low, {high} AS high,
            state.fixed.oldest * pow(sums.powers / state.fixed.failures, 1 / state.shape) AS scale,
            least(abs({newton_estimate} - state.shape), {high} - {low}) <= 1e-13 * state.shape AS settled)""",
    )
