"""Profiling and analysis of all 21 sensors. The full set is only available in source file records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spoolwatch.functions.numbers import floor_to_multiple
from spoolwatch.operators.readings import with_valid_regime
from spoolwatch.operators.records import get_latest_records, unit_ages
from spoolwatch.scaling.comoments import compute_comoments
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.schemas import SENSOR_COLUMNS, UNIT_KEY
from spoolwatch.sources.storage import materialize


def unpivot_sensors(records: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the sensors to one row per record and ``sensor_no``, including rows where ``value`` is null."""
    exploded = records.selectExpr(
        *id_columns, f"posexplode(array({', '.join(SENSOR_COLUMNS)})) AS (index, value)"
    )
    return exploded.selectExpr(*id_columns, "index + 1 AS sensor_no", "value")


def build_unit_histories(records: DataFrame) -> DataFrame:
    """Deduplicate and materialize the records, then join each to its unit's ``last_cycle``."""
    deduplicated = materialize(get_latest_records(records))
    return lookup_join(deduplicated, unit_ages(deduplicated), UNIT_KEY)


def profile_sensors(records: DataFrame) -> DataFrame:
    """Compute each sensor's counts, range, mean and standard deviation per subset and regime."""
    return (
        unpivot_sensors(with_valid_regime(records), "subset", "regime")
        .groupBy("subset", "regime", "sensor_no")
        .agg(
            expr("count(value) AS value_count"),
            expr("count_if(value IS NULL) AS null_count"),
            expr("count(DISTINCT value) AS distinct_count"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("avg(value) AS mean_value"),
            expr(
                "IF(count(value) > 1 AND min(value) = max(value), 0, stddev(value)) AS stddev_value"
            ),
        )
    )


def sensor_correlations(records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each sensor pair per regime, using records that have both values."""
    corr_sql = "try_divide(product, sqrt(square_a) * sqrt(square_b))"
    return (
        compute_comoments(with_valid_regime(records), "regime", SENSOR_COLUMNS)
        .filter("a < b")
        .selectExpr(
            "regime",
            "a + 1 AS sensor_a",
            "b + 1 AS sensor_b",
            "n AS pair_count",
            f"IF(varies, IF(abs({corr_sql}) > 1, sign({corr_sql}), {corr_sql}), NULL) AS correlation",
        )
    )


def compute_wear_curves(records: DataFrame, band_cycles: int = 10) -> DataFrame:
    """Compute each sensor's range and mean per regime and remaining-life band. Expects run-to-failure units."""
    life_band = floor_to_multiple("bigint(last_cycle) - cycle", band_cycles)
    banded = with_valid_regime(build_unit_histories(records)).withColumn(
        "life_band", life_band
    )
    # Each unit has few cycles per band. Repartition before unpivoting to aggregate the 21x rows without a shuffle.
    partition_key = (*UNIT_KEY, "regime", "life_band")
    return (
        unpivot_sensors(banded.repartition(*partition_key), *partition_key)
        .filter("value IS NOT NULL")
        .groupBy("regime", "sensor_no", "life_band")
        .agg(
            expr("count(*) AS value_count"),
            expr(f"count(DISTINCT {', '.join(UNIT_KEY)}) AS unit_count"),
            expr("min(value) AS min_value"),
            expr("avg(value) AS mean_value"),
            expr("max(value) AS max_value"),
        )
    )
