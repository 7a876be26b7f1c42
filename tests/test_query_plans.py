"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from routerisk.operators.features import feature_table
from routerisk.plans import dashboard, evaluation, features, forecasting, monitoring
from routerisk.sources.csv_files import write_csv
from routerisk.sources.tables import read_payments_and_routes


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_feature_table_scans_payments_once_without_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(feature_table(*read_payments_and_routes(spark, tiny_dir)))
    plan_above_scan, *scan_sections = plan.split("FileScan parquet [txn_id")
    assert len(scan_sections) == 1
    assert "Exchange" not in plan_above_scan
    assert plan_above_scan.count("BroadcastHashJoin") == 4


def test_feature_table_write_does_not_recompute_statistics(
    spark, tiny_dir, plan_of, monkeypatch
):
    plans = []

    def explain_and_write(df, *args):
        plans.append(plan_of(df))
        return write_csv(df, *args)

    monkeypatch.setattr(features, "write_csv", explain_and_write)
    features.build_feature_table(spark, tiny_dir)
    (plan,) = plans
    assert plan.count("BroadcastHashJoin") == 4
    assert not re.search(r"HashAggregate|Window |\bExchange", plan)


def test_feature_table_build_does_not_trigger_count_action(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda df: pytest.fail("A table was read to be counted"),
    )
    features.build_feature_table(spark, tiny_dir)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir, plan_of):
    plan = plan_of(features.volume_spike_ratio(spark, tiny_dir), "formatted")
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<step:bigint,route_id:string>"
    ]
    assert "PushedFilters: [IsNotNull(route_id), IsNotNull(step)]" in plan
    plan = plan_of(evaluation.confusion_matrix(spark, tiny_dir), "formatted")
    assert "In(actual_risk, [High,Low,Medium])" in plan


def test_alert_feeds_apply_window_group_limit_before_shuffle(spark, tiny_dir, plan_of):
    limit_modes = re.findall(
        r"WindowGroupLimit .* 8, (\w+)",
        plan_of(dashboard.high_risk_alerts(spark, tiny_dir)),
    )
    assert limit_modes.count("Partial") == 2


@pytest.mark.parametrize(
    "job",
    [
        features.cell_load,
        features.model_input,
        evaluation.model_disagreement,
        evaluation.roc_auc_weighted,
        dashboard.filter_forecast,
        forecasting.forecast_vs_outcomes,
        monitoring.recipient_exposure,
        monitoring.top_amount_anomalies,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, tiny_dir, plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(job(spark, tiny_dir))
    )
