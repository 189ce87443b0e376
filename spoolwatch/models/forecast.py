"""Short-term temperature forecasts based on the recent trend of each series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr

from spoolwatch.operators.trends import SERIES_KEY
from spoolwatch.scaling.ranking import top_n_per_group


def backtest_forecast(
    points: DataFrame, steps: int = 10, lookback: int = 30
) -> DataFrame:
    """Hold out the last ``steps`` points of each series and forecast them from the preceding ``lookback`` points.

    The forecast extrapolates a least-squares line. Temperatures are first clipped to Tukey's fences, so that
    spikes and dropouts cannot skew the fit. Series with fewer than ``steps + lookback`` points are excluded.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    is_training = f"rank_no > {steps}"
    iqr_margin = "1.5 * (quartiles[1] - quartiles[0])"
    clipped_temperature = f"greatest(quartiles[0] - {iqr_margin}, least(quartiles[1] + {iqr_margin}, temperature))"
    forecast = "level + slope * (cycle - middle)"
    return (
        top_n_per_group(points, SERIES_KEY, [desc("cycle")], steps + lookback)
        .withColumn("size", count("*").over(series_window))
        .filter(f"size = {steps + lookback}")
        .withColumn("known", expr(f"IF({is_training}, temperature, NULL)"))
        .withColumn(
            "quartiles",
            expr("percentile(known, array(0.25, 0.75))").over(series_window),
        )
        .withColumn("known", expr(f"IF({is_training}, {clipped_temperature}, NULL)"))
        .groupBy(*SERIES_KEY)
        .agg(
            expr("avg(known) AS level"),
            expr("regr_slope(known, cycle) AS slope"),
            expr("regr_avgx(known, cycle) AS middle"),
            expr(
                f"max(temperature) FILTER (WHERE rank_no = {steps + 1}) AS last_known"
            ),
            expr(
                f"collect_list(struct(rank_no, cycle, temperature)) FILTER (WHERE NOT {is_training}) AS held"
            ),
        )
        .selectExpr("*", "inline(held)")
        .selectExpr(
            *SERIES_KEY,
            "cycle",
            f"{steps + 1} - rank_no AS step_no",
            "temperature AS actual_temperature",
            f"IF(abs({forecast}) < double('inf'), {forecast}, last_known) AS forecast_temperature",
        )
    )
