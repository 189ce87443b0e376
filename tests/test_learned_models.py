"""Tests that evaluate trained models on held-out engines or withheld ground truth."""

import numpy as np
import pytest

from spoolwatch.models.prognosis import failure_risk
from spoolwatch.operators.records import scan_records
from spoolwatch.queries import life
from spoolwatch.schemas import SENSOR_COLUMNS
from spoolwatch.sources.dataset import Dataset
from tests import plain
from tests.builders import file, line, make_line_rows, write_tables
from tests.comparison import assert_same_rows, to_tuples

CYCLE_KEY = [*plain.UNIT_KEY, "cycle"]


def test_remaining_life_model_outperforms_mean_baseline(spark, sample_dir):
    units_pdf = (
        life.remaining_life_model(spark, sample_dir)
        .toPandas()
        .dropna(subset="actual_cycles")
    )
    rmse = np.sqrt(((units_pdf.predicted_cycles - units_pdf.actual_cycles) ** 2).mean())
    assert len(units_pdf) >= 30
    assert rmse <= 0.5 * units_pdf.actual_cycles.std(ddof=0)


def test_remaining_life_is_finite_for_every_test_unit(spark, awkward_dir):
    latest_pdf = (
        plain.read_histories(awkward_dir)
        .query("kind == 'test'")
        .sort_values("cycle")
        .groupby(plain.UNIT_KEY)
        .tail(1)
    )
    predictions = to_tuples(life.remaining_life_model(spark, awkward_dir))
    expected = [
        [None if np.isnan(value) else int(value) for value in row]
        for row in latest_pdf[[*CYCLE_KEY, "life"]].values
    ]
    assert_same_rows([(*row[:3], row[4]) for row in predictions], expected)
    assert all(0 <= row[3] < np.inf for row in predictions)


def test_failure_risk_meets_auc_and_brier_score_thresholds(spark, sample_dir):
    records_pdf = plain.read_histories(sample_dir).query("kind == 'test'")
    risks_pdf = (
        life.failure_risk_model(spark, sample_dir)
        .toPandas()
        .merge(records_pdf, on=CYCLE_KEY, how="outer")
    )
    assert len(risks_pdf) == len(records_pdf) and risks_pdf.risk.between(0, 1).all()
    assert (risks_pdf.fails_soon.isna() == risks_pdf.life.isna()).all()
    labelled_pdf = risks_pdf.dropna(subset="life")
    fails_soon = labelled_pdf.life <= 30
    assert (labelled_pdf.fails_soon == fails_soon).all()
    assert (
        labelled_pdf.risk.rank()[fails_soon].mean() - (fails_soon.sum() + 1) / 2
    ) / (~fails_soon).sum() >= 0.98
    assert ((labelled_pdf.risk - fails_soon) ** 2).mean() <= 0.4 * fails_soon.var(
        ddof=0
    )


def test_failure_risk_has_no_label_or_future_data_leakage(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    records_df = scan_records(dataset.files, dataset.lines)
    full_risk_df = failure_risk(records_df, dataset.life_labels).where("cycle <= 20")
    truncated_risk_df = failure_risk(
        records_df.where("kind = 'train' OR cycle <= 20"), dataset.life_labels.limit(0)
    )
    assert_same_rows(
        truncated_risk_df.drop("fails_soon"), full_risk_df.drop("fails_soon")
    )


def test_remaining_life_defaults_to_zero_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        source_files=[file(1, "test")],
        raw_lines=make_line_rows(1, [line(), "2 5"]),
    )
    assert_same_rows(
        life.remaining_life_model(spark, data_dir),
        [(1, 1, 1, 0.0, None), (1, 2, 5, 0.0, None)],
    )


def test_health_index_tracks_remaining_life_in_every_regime(spark, sample_dir):
    records_pdf = plain.read_histories(sample_dir)
    curves_pdf = (
        life.health_index_curves(spark, sample_dir)
        .toPandas()
        .merge(records_pdf, on=[*CYCLE_KEY, "kind"])
    )
    assert len(curves_pdf) == len(records_pdf)
    assert (
        curves_pdf.query("cycle <= 10").groupby("regime").health_index.mean().min()
        > 0.9
    )
    assert (
        curves_pdf.query("life <= 2").groupby("regime").health_index.mean().max() < 0.25
    )
    holdout_pdf = curves_pdf.query("kind == 'test' and life <= 80")
    assert holdout_pdf.health_index.rank().corr(holdout_pdf.life.rank()) > 0.85


def test_health_index_covers_edge_case_records_and_stays_in_range(spark, awkward_dir):
    curves_pdf = life.health_index_curves(spark, awkward_dir).toPandas()
    assert len(curves_pdf) == len(plain.read_histories(awkward_dir))
    assert curves_pdf.health_index.dropna().between(0, 1).all()


def test_fault_mode_discovery_finds_two_modes_in_mixed_fault_subsets(spark, sample_dir):
    units_pdf = life.fault_mode_discovery(spark, sample_dir).toPandas()
    modes = units_pdf.groupby("subset").fault_mode.agg(set).to_dict()
    assert modes == {"set_a": {1}, "set_b": {1}, "set_c": {1, 2}, "set_d": {1, 2}}
    assert units_pdf.similarity.min() > 0.9


@pytest.mark.parametrize("faults", [1, 3])
def test_fault_mode_discovery_recovers_injected_faults(spark, tmp_path, faults):
    rng = np.random.default_rng(faults)
    lines = ["99 7"]
    for unit in range(18):
        for cycle in range(1, 61):
            regime = rng.choice([0, 20])
            values = rng.normal(100 + regime, 1, len(SENSOR_COLUMNS))
            values[unit % faults] += 8 * np.exp((cycle - 60) / 15)
            lines.append(
                line(unit, cycle, regime, **dict(zip(SENSOR_COLUMNS, values.round(2))))
            )
    data_dir = write_tables(
        tmp_path, source_files=[file(1)], raw_lines=make_line_rows(1, lines)
    )
    units_pdf = (
        life.fault_mode_discovery(spark, data_dir).toPandas().set_index("unit_no")
    )
    assert np.isnan(units_pdf.fault_mode[99])
    assert units_pdf.fault_mode.nunique() == faults
    assert all(
        units_pdf.leading_sensors[unit].startswith(f"sensor_{unit % faults + 1} up")
        for unit in range(18)
    )
