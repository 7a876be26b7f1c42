import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from routerisk import cli
from routerisk.config import CHANNELS
from routerisk.ml.training import TrainingSettings
from routerisk.plans import intake_sql, stages, training_sql
from routerisk.plans.stages import PipelineRun
from routerisk.sources.csv_files import read_forecast_csv, read_written_csv
from routerisk.sources.schemas import ENRICHED_SCHEMA, FEATURES_SCHEMA
from tests.support import assert_matches_sql, assert_same_rows, run_sql

SMALL_MODEL_SETTINGS = TrainingSettings(
    forest={"numTrees": 5, "maxDepth": 6}, boosting={"maxIter": 3, "maxDepth": 5}
)


def test_interrupted_run_resumes_with_identical_output(
    spark, month_dir, tiny_dir, folder, monkeypatch
):
    uninterrupted_rows = (
        PipelineRun.of_lines(month_dir, folder / "unbroken", SMALL_MODEL_SETTINGS)
        .run()
        .collect()
    )
    sql = f"SELECT count(*), count(*) FILTER (status = 'ok') FROM ({intake_sql.PARSED_PAYMENT_LINES})"
    [(n_lines, n_ok)] = run_sql(month_dir, sql)[1]
    n_test = math.ceil(n_ok / 5)
    assert {row[1:7] for row in uninterrupted_rows} == {
        (n_lines, n_lines - n_ok, n_ok, n_ok, n_ok - n_test, n_test)
    }
    assert all(0.72 <= row.accuracy <= 0.88 for row in uninterrupted_rows)
    assert sorted(row.selected for row in uninterrupted_rows) == [False, True]

    def interrupt_mid_write(payments, routes, output, n_payments, setting):
        # Simulate a partial write with a truncated file.
        output.write_text("features/part-0.csv", "txn_id,st")
        raise InterruptedError

    pipeline = PipelineRun.of_lines(month_dir, folder / "stopped", SMALL_MODEL_SETTINGS)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(stages, "write_features", interrupt_mid_write)
        pipeline.run()
    completed_files = set(Path(folder.path, "stopped/enrich").rglob("*"))
    assert_same_rows(pipeline.run(), uninterrupted_rows)
    assert set(Path(folder.path, "stopped/enrich").rglob("*")) == completed_files
    for table, schema in (
        ("enrich/enriched", ENRICHED_SCHEMA),
        ("features/features", FEATURES_SCHEMA),
    ):
        resumed_df, expected_df = (
            read_written_csv(folder / name, table, schema)
            for name in ("stopped", "unbroken")
        )
        assert_same_rows(resumed_df, expected_df, tolerance=0)

    with pytest.raises(ValueError, match="another seed"):
        stages.run_all_stages(spark, month_dir, folder.path_of("stopped"), seed=1)
    with pytest.raises(ValueError, match="other input"):
        PipelineRun.of_lines(tiny_dir, folder / "stopped", SMALL_MODEL_SETTINGS).run()


def test_each_stage_parses_upstream_csv_once(spark, tiny_dir, folder, monkeypatch):
    row_counters = {
        name: spark.sparkContext.accumulator(0) for name in ("enriched", "features")
    }

    def read_and_count(source, name, schema):
        counter = row_counters[name]
        count_udf = F.udf(lambda _: counter.add(1) or True, "boolean")
        return read_written_csv(source, name, schema).where(count_udf("txn_id"))

    monkeypatch.setattr(stages, "read_written_csv", read_and_count)
    row = PipelineRun.of_lines(tiny_dir, folder, SMALL_MODEL_SETTINGS).run().first()
    assert (row_counters["enriched"].value, row_counters["features"].value) == (
        row.n_enriched,
        row.n_features,
    )


def test_default_models_reach_expected_accuracy_and_forecast_stress_bands(
    spark, month_dir, folder
):
    assert all(
        0.68 <= row.accuracy <= 0.88
        for row in stages.run_all_stages(spark, month_dir, folder.path).collect()
    )
    forecast_by_key = {
        row[:4]: row
        for row in stages.forecast_from_exports(spark, month_dir, folder.path).collect()
    }

    features_pdf = read_written_csv(
        folder / "features", "features", FEATURES_SCHEMA
    ).toPandas()
    medium_cutoff, high_cutoff = features_pdf.stress_score.quantile([0.5, 0.85]) - 1e-9
    features_pdf["band"] = np.select(
        [
            features_pdf.stress_score >= high_cutoff,
            features_pdf.stress_score >= medium_cutoff,
        ],
        ["High", "Medium"],
        "Low",
    )
    groups = dict(
        list(
            features_pdf.groupby(
                ["route_id", "type", "time_window_label", "provider_id"]
            )
        )
    )
    metrics = (
        (*key, row.transaction_count, row.timeout_rate_pct)
        for key, row in forecast_by_key.items()
    )
    assert_same_rows(
        metrics,
        [
            (*key, len(rows), 100 * rows.timeout_rate.mean())
            for key, rows in groups.items()
        ],
    )
    band_matches = [
        forecast_by_key[key].failure_risk in set(rows.band.mode())
        for key, rows in groups.items()
        if len(rows) >= 30
    ]
    assert sum(band_matches) >= 0.9 * len(band_matches) > 0
    assert (
        folder.read_table("dashboard/model_quality").first().model_name
        == "boosted_trees"
    )


def test_five_column_csv_produces_alerts_and_rerun_rejects_modified_input(
    spark, tmp_path, folder
):
    rng = random.Random(1)
    export_path = tmp_path / "export.csv"
    lines = [
        f"{rng.randrange(200)},{rng.choice(CHANNELS)},{rng.randrange(9999)},C1,M2"
        for _ in range(600)
    ]
    export_path.write_text("\n".join(["step,type,amount,nameOrig,nameDest", *lines]))
    args = (spark, str(export_path), folder.path, SMALL_MODEL_SETTINGS, True)
    assert {row.n_features for row in stages.run_csv_exports(*args).collect()} == {600}
    forecast = read_forecast_csv(spark, folder.path_of("forecast/forecast")).collect()
    assert sum(row.transaction_count for row in forecast) == 600
    alerts = folder.read_table("dashboard/alerts").collect()
    high_risk_routes = {row.route for row in forecast if row.failure_risk == "High"}
    assert len(alerts) == 8 and all(
        any(route in row.message for route in high_risk_routes) for row in alerts
    )

    export_path.write_text(export_path.read_text() + "\n7,DEBIT,1,C1,M2")
    with pytest.raises(ValueError, match="other input"):
        stages.run_csv_exports(*args)


def test_run_without_valid_lines_reports_zero_counts(spark, empty_dir, folder):
    rows = stages.run_all_stages(spark, empty_dir, folder.path).collect()
    assert [row[1:] for row in rows] == [
        (0, 0, 0, 0, 0, 0, None, None, None, None, False)
    ] * 2
    assert stages.forecast_from_exports(spark, empty_dir, folder.path).collect() == []


def test_cli_runs_job_and_saves_result(spark, tiny_dir, folder):
    cli.main(
        ["label_distribution", tiny_dir, "--result-dir", folder.path_of("result")],
        spark,
    )
    assert_matches_sql(
        folder.read_table("result"), tiny_dir, training_sql.LABEL_DISTRIBUTION
    )


def test_cli_forwards_supported_options_and_rejects_others(
    spark, tiny_dir, folder, capsys
):
    cli.main(
        [
            "assign_routes_and_providers",
            tiny_dir,
            "--output-dir",
            folder.path,
            "--seed",
            "1",
        ],
        spark,
    )
    assert "Provider_" in capsys.readouterr().out
    assert folder.has("unassigned")
    with pytest.raises(SystemExit):
        cli.main(["risk_kpis", tiny_dir, "--seed", "1"], spark)


def test_cli_accepts_stress_settings(spark, tiny_dir, folder):
    night_peak_json = '{"first_peak_hour": 1, "last_peak_hour": 2}'
    cli.main(
        [
            "enrich_payments",
            tiny_dir,
            "--output-dir",
            folder.path,
            "--stress-settings",
            night_peak_json,
        ],
        spark,
    )
    peak_df = read_written_csv(folder, "enriched", ENRICHED_SCHEMA).where(
        "hour_risk_weight = 1.5"
    )
    assert {row.hour_of_day for row in peak_df.collect()} == {1, 2}
