"""Edge case tests for column expressions."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from spoolwatch.functions.cycle_sets import (
    cycle_mask,
    cycle_word_index,
    decode_cycle_mask,
)
from spoolwatch.functions.matrices import inverse_covariance
from spoolwatch.functions.numbers import floor_to_multiple, regime
from spoolwatch.functions.times import (
    processing_timestamp,
    epoch_micros,
    from_epoch_micros,
)
from tests.builders import INF, NAN, make_df
from tests.comparison import assert_same_rows, to_tuples


def test_regime_rounds_half_away_from_zero(spark):
    cases = [
        (0.49999999999999994, 0),
        (0.5, 1),
        (-0.5, -1),
        (2.5, 3),
        (-7.49, -7),
        (2.0**53, 2**53),
    ]
    cases += [(value, None) for value in (None, NAN, -INF, 1e300)]
    settings_df = make_df(spark, "op_setting_1 DOUBLE", [case[:1] for case in cases])
    assert_same_rows(settings_df.select("*", regime()), cases)


def test_floor_to_multiple_rounds_toward_negative_infinity(spark):
    cases = [(19, 10), (0, 0), (-1, -10), (-(2**31), -2147483650)]
    assert_same_rows(
        make_df(spark, "cycle INT", [case[:1] for case in cases]).select(
            "*", floor_to_multiple("cycle", 10)
        ),
        cases,
    )


def test_epoch_micros_round_trips_in_session_timezone_dst_gap(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    micros_df = make_df(spark, "at TIMESTAMP_NTZ", zip(timestamps)).select(
        epoch_micros("at").alias("micros")
    )
    expected = [
        ((ts - datetime(1970, 1, 1)) // timedelta(microseconds=1), ts)
        for ts in timestamps
    ]
    assert_same_rows(micros_df.select("*", from_epoch_micros("micros")), expected)


def test_processing_timestamp_returns_utc(spark):
    noon_utc_plus_3 = datetime(2025, 1, 1, 12, tzinfo=timezone(timedelta(hours=3)))
    ((current_ts, fixed_ts),) = to_tuples(
        spark.range(1).select(
            processing_timestamp(), processing_timestamp(noon_utc_plus_3)
        )
    )
    assert abs(
        current_ts.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=10)
    assert fixed_ts == datetime(2025, 1, 1, 9)


def test_cycle_bitmasks_decode_to_distinct_cycles(spark):
    cycles = [-(2**31), -65, -64, -1, 0, 63, 64, 2**31 - 1]
    masks_df = (
        make_df(spark, "cycle INT", zip(cycles * 2))
        .groupBy(cycle_word_index())
        .agg(cycle_mask().alias("mask"))
    )
    assert (
        sorted(
            cycle
            for (decoded,) in to_tuples(masks_df.select(decode_cycle_mask("mask")))
            for cycle in decoded
        )
        == cycles
    )


def test_inverse_covariance_handles_mixed_scales_and_singular_matrices(spark):
    covariance = np.cov(
        np.random.default_rng(2).normal(size=(3, 9)) * [[1e-4], [1], [1e5]]
    )
    matrices_df = make_df(
        spark, "matrix ARRAY<DOUBLE>", [(covariance.ravel().tolist(),), ([1.0] * 9,)]
    )
    (inverse,), (singular_result,) = to_tuples(
        matrices_df.select(inverse_covariance("matrix", 3))
    )
    assert inverse == pytest.approx(
        np.linalg.inv(covariance).ravel().tolist(), rel=1e-9
    )
    assert singular_result is None
