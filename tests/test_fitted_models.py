"""Tests for models with verifiable solutions, checked against NumPy reference implementations."""

import numpy as np
import pytest

from spoolwatch.models.conditions import cluster_conditions
from spoolwatch.models.regime_models import fit_normal_behaviour
from spoolwatch.operators.distributions import control_limits
from spoolwatch.operators.records import parse_lines
from spoolwatch.queries import life, sensors, streams
from spoolwatch.scaling.lookup import GROUP_ROWS_SETTING
from spoolwatch.schemas import (
    MONITORED_SENSORS,
    MONITORED_SOURCES,
    SENSOR_COLUMNS,
    SETTING_COLUMNS,
)
from tests import plain
from tests.builders import (
    make_table_df,
    line,
    make_line_rows,
    make_reading,
    make_silver_df,
)
from tests.comparison import assert_same_rows, to_tuples

FOUR = list(MONITORED_SENSORS)


def compute_sigma_clipped_stats(values):
    inliers = np.asarray(values)
    while not (
        within_limits := np.abs(inliers - inliers.mean())
        <= 3 * inliers.std() * (1 + 1e-12)
    ).all():
        inliers = inliers[within_limits]
    return (
        len(inliers),
        len(values) - len(inliers),
        inliers.mean(),
        inliers.mean() - 3 * inliers.std(),
        inliers.mean() + 3 * inliers.std(),
    )


def test_control_limits_match_iterative_sigma_clipping(spark, data_dir):
    regimes = plain.read_silver(data_dir).groupby("regime")
    expected = [
        (int(r), s, *compute_sigma_clipped_stats(group[s].dropna()))
        for r, group in regimes
        for s in MONITORED_SENSORS
    ]
    assert_same_rows(sensors.clipped_control_limits(spark, data_dir), expected)


@pytest.mark.parametrize("group_rows", [2, 1000])
def test_control_limits_handle_extreme_constant_and_boundary_values(
    spark, with_settings, group_rows
):
    inliers = [47 + i / 100 for i in range(40)]
    groups = [
        [-1e15, *inliers, 1e9],
        [0.1] * 7,
        [47.1] * 9 + [47.4],
        [47.1] * 30 + [0.0],
        [5.0],
    ]
    readings = [
        make_reading(op_setting_1=float(r), rpm_sensor=v)
        for r, values in enumerate(groups)
        for v in values
    ]
    with with_settings({GROUP_ROWS_SETTING: group_rows}):
        limits_df = (
            control_limits(make_silver_df(spark, readings))
            .filter("sensor = 'rpm_sensor'")
            .drop("sensor")
        )
    assert_same_rows(
        limits_df,
        [
            (regime, *compute_sigma_clipped_stats(values))
            for regime, values in enumerate(groups)
        ],
    )


def fit_weibull(durations, failed):
    if len(set(durations[failed])) < 2:
        return None, None, None
    normalized = durations / durations.max()
    low = 1e-3
    high = 1e5
    for _ in range(200):
        shape = (low + high) / 2
        score = (
            np.average(np.log(normalized), weights=normalized**shape)
            - 1 / shape
            - np.log(normalized[failed]).mean()
        )
        low, high = (shape, high) if score < 0 else (low, shape)
    scale = durations.max() * ((normalized**shape).sum() / failed.sum()) ** (1 / shape)
    return shape, scale, scale * (-np.log(0.9)) ** (1 / shape)


def test_weibull_fit_solves_the_likelihood_equations(spark, data_dir):
    records_pdf = (
        plain.read_records(data_dir).dropna(subset="unit_no").fillna({"subset": ""})
    )
    units_pdf = (
        records_pdf.groupby(["subset", "kind", *plain.UNIT_KEY])
        .cycle.max()
        .reset_index()
        .query("cycle > 0")
    )
    expected = []
    for subset, group in units_pdf.groupby("subset"):
        failed = (group.kind == "train").to_numpy()
        counts = int(failed.sum()), int((~failed).sum())
        expected.append(
            (subset or None, *counts, *fit_weibull(group.cycle.to_numpy(), failed))
        )
    assert_same_rows(life.weibull_life_fit(spark, data_dir), expected)


def test_principal_components_are_the_leading_eigenvectors(spark, data_dir):
    regimes = (
        plain.read_records(data_dir)
        .dropna(subset=["regime", *SENSOR_COLUMNS])
        .groupby("regime")
    )
    varying_sensors = [
        sensor for sensor in SENSOR_COLUMNS if regimes[sensor].nunique().max() > 1
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(
        regimes[varying_sensors].transform(lambda column: column - column.mean()).corr()
    )
    expected = []
    for component in (1, 2):
        loadings = eigenvectors[:, -component] * np.sign(
            max(eigenvectors[:, -component], key=abs)
        )
        expected += [
            (
                component,
                SENSOR_COLUMNS.index(s) + 1,
                v,
                eigenvalues[-component] / len(varying_sensors),
            )
            for s, v in zip(varying_sensors, loadings)
        ]
    assert_same_rows(sensors.sensor_principal_components(spark, data_dir), expected)


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, data_dir):
    baseline_pdf = (
        plain.read_records(data_dir)
        .query("kind == 'train' and 1 <= cycle <= 30")
        .dropna(subset=FOUR)
    )
    silver_pdf = (
        plain.read_silver(data_dir)
        .dropna(subset=["engine_id", *FOUR])
        .assign(score=np.nan)
    )
    for regime, group in baseline_pdf.groupby("regime"):
        if len(group) >= 30:
            deviations = (
                silver_pdf.loc[silver_pdf.regime == regime, FOUR] - group[FOUR].mean()
            ).to_numpy()
            scores = (
                deviations * np.linalg.solve(group[FOUR].cov(), deviations.T).T
            ).sum(axis=1)
            silver_pdf.loc[silver_pdf.regime == regime, "score"] = scores
    scores_by_engine = silver_pdf.dropna(subset="score").groupby("engine_id").score
    expected = [
        (int(engine), len(s), int((s > 18.47).sum()), s.mean(), s.max())
        for engine, s in scores_by_engine
    ]
    assert_same_rows(sensors.multivariate_anomaly_scores(spark, data_dir), expected)


def test_fit_skips_regimes_with_too_few_records_or_singular_covariance(spark):
    noise = np.random.default_rng(1).integers(0, 100, (30, 4)) / 100 + 600
    regimes = [
        noise,
        noise[:29],
        noise * [1, 1, 1, 0],
        np.c_[noise[:, :3], noise[:, 0] + noise[:, 1]],
    ]
    lines = [
        line(op_setting_1=regime, **dict(zip(MONITORED_SOURCES.values(), row)))
        for regime, rows in enumerate(regimes)
        for row in rows
    ]
    model_df = fit_normal_behaviour(
        parse_lines(make_table_df(spark, "raw_lines", make_line_rows(1, lines)))
    )
    assert to_tuples(model_df.select("regime")) == [(0,)]


def test_streaming_remaining_life_predictions_match_least_squares(spark, data_dir):
    models = {}
    for regime, group in (
        plain.read_histories(data_dir).dropna(subset=["life", *FOUR]).groupby("regime")
    ):
        if len(group) >= 30:
            means = group[FOUR].mean().to_numpy()
            models[regime] = (
                means,
                group.life.mean(),
                np.linalg.lstsq(group[FOUR] - means, group.life)[0],
            )
    expected = []
    for row in plain.read_messages(data_dir):
        features = np.array(
            [row[source] for source in MONITORED_SOURCES.values()], dtype=float
        )
        model = models.get(float(plain.compute_regime(row["op_setting_1"])))
        predicted = None
        if model and np.isfinite(features).all():
            predicted = max(1.0, model[1] + (features - model[0]) @ model[2])
        if row["engine_id"] is not None:
            expected.append(
                (
                    row["partition_id"],
                    row["log_offset"],
                    row["engine_id"],
                    row["cycle"],
                    predicted,
                )
            )
    assert_same_rows(streams.stream_remaining_life_scoring(spark, data_dir), expected)


def test_similar_engine_search_returns_nearest_neighbours(spark, data_dir):
    profiles_pdf = (
        plain.read_silver(data_dir)
        .dropna(subset=FOUR)
        .groupby(["regime", "engine_id"])[FOUR]
        .median()
    )
    expected = []
    for (regime, engine), profile in profiles_pdf.iterrows():
        distances = np.linalg.norm(
            profiles_pdf.loc[regime].drop(engine) - profile, axis=1
        )
        expected += [
            (int(engine), int(regime), rank, d)
            for rank, d in enumerate(np.sort(distances)[:5], start=1)
        ]
    actual = to_tuples(sensors.similar_engine_search(spark, data_dir))
    assert_same_rows([(*row[:3], row[4]) for row in actual], expected)
    vectors = dict(zip(profiles_pdf.index, profiles_pdf.to_numpy()))
    for engine, regime, _, neighbour, distance in actual:
        assert neighbour != engine
        assert np.linalg.norm(
            vectors[regime, engine] - vectors[regime, neighbour]
        ) == pytest.approx(distance, abs=1e-9)


def assert_clusters_converged(clusters, points):
    centroids = np.array([row[1:4] for row in clusters])
    assignments = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    members = [points[assignments == index] for index in range(len(centroids))]
    expected = [
        (i + 1, *m.mean(axis=0), len(m), ((m - m.mean(axis=0)) ** 2).sum())
        for i, m in enumerate(members)
    ]
    assert_same_rows(clusters, expected)
    assert centroids.tolist() == sorted(centroids.tolist())
    assert len(clusters) == min(6, len(np.unique(points, axis=0)))


def test_clusters_recover_operating_regimes(spark, data_dir):
    silver_pdf = plain.read_silver(data_dir).dropna(subset=list(SETTING_COLUMNS))
    clusters = sorted(to_tuples(sensors.operating_regime_clusters(spark, data_dir)))
    assert_clusters_converged(clusters, silver_pdf[list(SETTING_COLUMNS)].to_numpy())
    squared_deviations = silver_pdf.groupby("regime")[list(SETTING_COLUMNS)].transform(
        lambda column: (column - column.mean()) ** 2
    )
    assert (
        sum(row[-1] for row in clusters) <= 1.05 * squared_deviations.to_numpy().sum()
    )


@pytest.mark.parametrize("distinct", [1, 7, 200])
def test_clustering_converges_on_random_noise(spark, distinct):
    points = np.repeat(
        np.random.default_rng(8).normal([0, 0, 100], 0.003, (distinct, 3)), 3, axis=0
    )
    silver_df = make_silver_df(
        spark, [make_reading(**dict(zip(SETTING_COLUMNS, point))) for point in points]
    )
    assert_clusters_converged(sorted(to_tuples(cluster_conditions(silver_df))), points)
