"""Test that incremental jobs produce the same tables after a restart, a replayed batch, or late-arriving data."""

import itertools
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from routerisk.config import RISK_LEVELS
from routerisk.ml.scoring import Scorer
from routerisk.plans import features, incremental, incremental_sql, training_sql
from routerisk.sources.feeds import read_parquet_stream
from routerisk.sources.folders import Folder
from routerisk.sources.stored import (
    COMPACTION_FACTOR,
    RETAINED_VERSIONS,
    PartitionedTable,
    VersionedTable,
    build_key_range_filter,
)
from routerisk.sources.tables import create_local_dataframe, read_table
from routerisk.streaming.tallies import RouteHealthJob
from routerisk.streaming.upserts import CellLoadUpdateJob, CorrectedLog
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    make_payment,
    read_rows,
    run_sql,
    session_settings,
    write_tables,
)

STREAMED_TABLES = (
    "payments",
    "routed_payments",
    "payment_corrections",
    "model_scores",
    "forecast_rows",
)
FINAL_TABLES = {
    incremental.merge_payment_corrections: incremental_sql.CORRECTED_PAYMENTS,
    incremental.maintain_cell_load: incremental_sql.CORRECTED_CELL_LOAD,
    incremental.upsert_current_forecast: incremental_sql.CURRENT_FORECAST,
    incremental.stream_ingest_payments: incremental_sql.LANDED_PAYMENTS,
    incremental.stream_route_stress: incremental_sql.ROUTE_STRESS,
    incremental.stream_route_health: incremental_sql.ROUTE_HEALTH,
    incremental.stream_provider_load: incremental_sql.SLIDING_PROVIDER_LOAD,
    incremental.stream_alert_feed: incremental_sql.DISTINCT_ALERTS,
    incremental.stream_model_quality: incremental_sql.DAILY_MODEL_QUALITY,
}


def run_until_second_batch_is_written(monkeypatch, job, *args):
    """Run the job and inject a failure after batch 1 writes output but before Spark commits the batch."""
    original_commit = Folder.commit
    original_append = PartitionedTable.append
    append_results = []

    def commit_then_fail(folder, name, content):
        original_commit(folder, name, content)
        if name == "1.json":
            raise InterruptedError

    def append_then_fail(table, df):
        append_results.append(original_append(table, df))
        if len(append_results) == 2:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Folder, "commit", commit_then_fail)
        patch.setattr(PartitionedTable, "append", append_then_fail)
        job(*args)


@pytest.mark.parametrize("job", FINAL_TABLES, ids=lambda job: job.__name__)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    spark, unruly_dir, folder, monkeypatch, job
):
    run_until_second_batch_is_written(monkeypatch, job, spark, unruly_dir, folder.path)
    assert_matches_sql(
        job(spark, unruly_dir, folder.path), unruly_dir, FINAL_TABLES[job]
    )
    assert (folder / "progress/commits").names() == ["0", "1", "2"]


def grow_streamed_tables(source_dir, target_dir: Path):
    """Write each streamed table in stages totaling 1, 2 and 5 files, yielding every table's rows after each stage."""
    streamed_tables = {name: read_rows(source_dir, name) for name in STREAMED_TABLES}
    static_tables = {"routes": read_rows(source_dir, "routes")}
    for name in streamed_tables:
        (target_dir / f"{name}.parquet").mkdir(parents=True)
    pq.write_table(
        create_arrow_table("routes", static_tables["routes"]),
        target_dir / "routes.parquet",
    )
    for start, stop in ((0, 1), (1, 2), (2, 5)):
        for (name, rows), file_index in itertools.product(
            streamed_tables.items(), range(start, stop)
        ):
            pq.write_table(
                create_arrow_table(name, rows[file_index::5]),
                target_dir / f"{name}.parquet" / f"{file_index}.parquet",
            )
        written_tables = {
            name: [row for file_index in range(stop) for row in rows[file_index::5]]
            for name, rows in streamed_tables.items()
        }
        yield written_tables | static_tables


@pytest.mark.parametrize("job", FINAL_TABLES, ids=lambda job: job.__name__)
def test_rerun_ingests_new_source_files(spark, unruly_dir, tmp_path, folder, job):
    initial_payments = None
    for tables in grow_streamed_tables(unruly_dir, tmp_path / "growing"):
        initial_payments = initial_payments or tables["routed_payments"]
        if job in (
            incremental.merge_payment_corrections,
            incremental.maintain_cell_load,
        ):
            tables["routed_payments"] = initial_payments
        result_df = job(spark, str(tmp_path / "growing"), folder.path)
        assert_matches_sql(
            result_df, write_tables(tmp_path / "whole", **tables), FINAL_TABLES[job]
        )


def test_streaming_scoring_ingests_new_payment_files(spark, tiny_dir, tmp_path, folder):
    for tables in grow_streamed_tables(tiny_dir, tmp_path / "growing"):
        streamed_df = incremental.stream_score_payments(
            spark, str(tmp_path / "growing"), folder.path
        )
        post_cutoff_df = (
            create_df(spark, "routed_payments", tables["routed_payments"])
            .filter("step >= 576")
            .distinct()
        )
        assert_same_rows(
            streamed_df,
            Scorer.load(folder / "scorer")
            .score(post_cutoff_df)
            .select(*streamed_df.columns),
        )


def test_overwritten_single_file_source_is_rejected(spark, tmp_path, folder):
    incremental.stream_route_health(
        spark, write_tables(tmp_path, routed_payments=[make_payment(1)]), folder.path
    )
    with pytest.raises(ValueError, match="another input"):
        incremental.stream_route_health(
            spark,
            write_tables(tmp_path, routed_payments=[make_payment(2)] * 9),
            folder.path,
        )


def test_upserts_are_order_independent_and_rewrite_files_only_on_compaction(
    spark, month_dir, folder
):
    job = CorrectedLog(folder, read_table(spark, month_dir, "routed_payments"))
    corrections_desc = sorted(
        read_rows(month_dir, "payment_corrections"),
        key=lambda row: row["changed_at"],
        reverse=True,
    )
    batches = [
        *itertools.batched(
            corrections_desc, len(corrections_desc) // COMPACTION_FACTOR + 1
        ),
        corrections_desc[-3:],
    ]
    rewrite_batch_ids = []
    for batch_id, rows in enumerate(batches):
        files_before = set(job.result().inputFiles())
        job.process(create_df(spark, "payment_corrections", rows), batch_id)
        rewrite_batch_ids += (
            [] if files_before <= set(job.result().inputFiles()) else [batch_id]
        )
    assert rewrite_batch_ids == [COMPACTION_FACTOR - 1]
    assert_matches_sql(job.result(), month_dir, incremental_sql.CORRECTED_PAYMENTS)


def test_small_batch_reads_only_matching_key_ranges(spark, tmp_path, folder):
    payments = [make_payment(txn_id, step=txn_id % 24) for txn_id in range(1000)]
    job = CellLoadUpdateJob(
        folder, create_df(spark, "routed_payments", payments), payments_per_range=100
    )
    correction_fields = {
        "changed_at": datetime(2025, 4, 1),
        "is_delete": False,
        "route_id": "B",
    }
    corrections = [
        make_payment(txn_id, change_id=txn_id, **correction_fields)
        for txn_id in (5, 7, 950, 10**15)
    ]
    batch_df = create_df(spark, "payment_corrections", corrections)
    pruned_df = job.stored_near(batch_df)
    assert len(pruned_df.inputFiles()) == 2 and pruned_df.count() == 3
    job.process(batch_df, 0)
    data_dir = write_tables(
        tmp_path, routed_payments=payments, payment_corrections=corrections
    )
    assert_matches_sql(job.result(), data_dir, incremental_sql.CORRECTED_CELL_LOAD)


def test_key_range_filter_covers_all_keys_skips_gaps_and_is_pushed_down(spark, folder):
    keys_df = spark.range(3000).selectExpr(
        "CASE WHEN id < 2000 THEN id WHEN id < 2999 THEN id + 90000 END AS key"
    )
    stored_df = folder.write_table("keys", spark.range(100_000).toDF("key"))
    assert keys_df.filter(build_key_range_filter(keys_df, "key")).count() == 3000
    filtered_df = stored_df.filter(
        build_key_range_filter(keys_df.filter("key < 2000"), "key")
    )
    assert filtered_df.count() == 2000
    assert (
        "PushedFilters: [Or("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_retention_deletes_superseded_versions_from_current_run_only(spark, folder):
    schema = {"n": "bigint"}
    VersionedTable(folder, schema).replace(
        0, create_local_dataframe(spark, [(0,)], schema)
    )
    table = VersionedTable(folder, schema)
    for version in range(1, RETAINED_VERSIONS + 3):
        table.replace(version, create_local_dataframe(spark, [(version,)], schema))
    assert [int(name.split("-")[0]) for name in (folder / "data").names()] == [
        0,
        *range(3, RETAINED_VERSIONS + 3),
    ]
    assert_same_rows(table.read(), [(RETAINED_VERSIONS + 2,)])


def test_rejected_rows_are_quarantined(spark, unruly_dir, folder):
    incremental.stream_ingest_payments(spark, unruly_dir, folder.path_of("landing"))
    sql = """SELECT txn_id, CASE WHEN step IS NULL THEN 'no_step'
                                 WHEN coalesce(type, '') NOT SIMILAR TO '[A-Z_]+' THEN 'unknown_type'
                                 WHEN NOT isfinite(amount) THEN 'bad_amount' END AS reason
             FROM payments WHERE reason IS NOT NULL"""
    assert_matches_sql(
        folder.read_table("landing/quarantine").select("txn_id", "reason"),
        unruly_dir,
        sql,
    )

    incremental.upsert_current_forecast(spark, unruly_dir, folder.path_of("forecast"))
    sql = "SELECT row_no FROM forecast_rows WHERE route || channel || time_window_label || provider IS NULL"
    assert_matches_sql(
        folder.read_table("forecast/quarantine").select("row_no"), unruly_dir, sql
    )


def test_multi_file_table_is_streamed_in_batches_without_copying(
    spark, unruly_dir, tmp_path, folder
):
    read_table(spark, unruly_dir, "model_scores").repartition(7).write.parquet(
        str(tmp_path / "model_scores.parquet")
    )
    quality_df = incremental.stream_model_quality(spark, str(tmp_path), folder.path)
    assert_matches_sql(quality_df, unruly_dir, incremental_sql.DAILY_MODEL_QUALITY)
    assert folder.names() == ["counts", "model_scores_source.json", "progress"]
    assert (folder / "progress/commits").names() == ["0", "1", "2"]


def test_route_stress_stream_limits_state_partitions_and_preserves_session_config(
    spark, tiny_dir, folder
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 200}):
        incremental.stream_route_stress(spark, tiny_dir, folder.path)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "200"
    assert sum(name.isdigit() for name in (folder / "progress/state/0").names()) == 4


def test_running_stream_ingests_late_arriving_files(
    spark, unruly_dir, tmp_path, folder
):
    payments = sorted(
        read_rows(unruly_dir, "routed_payments"), key=lambda row: -(row["step"] or 0)
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = RouteHealthJob(folder)
    query = job.start(read_parquet_stream(spark, str(landing_dir), "routed_payments"))
    try:
        for name, rows in (("newest", payments[:700]), ("late", payments[700:])):
            pq.write_table(
                create_arrow_table("routed_payments", rows), landing_dir / f"_{name}"
            )
            (landing_dir / f"_{name}").rename(landing_dir / f"{name}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(job.result(), unruly_dir, incremental_sql.ROUTE_HEALTH)


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, folder):
    schema = {"key": "bigint", "n": "bigint"}
    table = VersionedTable(folder, schema, F.expr("key DIV 10"))

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table.merge(0, create_local_dataframe(spark, [(1, 1), (11, 1)], schema), sum_by_key)
    files_before = set(table.read().inputFiles())
    updates_df = create_local_dataframe(spark, [(11, 5), (21, 5)], schema)
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            1,
            updates_df,
            lambda df: sum_by_key(df).filter(
                "key < 20 OR raise_error('disk full') IS NULL"
            ),
        )
    assert_same_rows(table.read(), [(1, 1), (11, 1)])

    for _ in range(2):
        table.merge(1, updates_df, sum_by_key)
    assert_same_rows(table.read(), [(1, 1), (11, 6), (21, 5)])
    assert len(files_before.intersection(table.read().inputFiles())) == 1


def test_append_ignores_uncommitted_files_from_killed_attempt(spark, folder):
    schema = {"txn_id": "bigint", "day_no": "bigint"}
    df = create_local_dataframe(spark, [(1, 0), (2, 0)], schema)
    # A committed task's output remains here if the application crashes before the job commit.
    orphaned_task_dir = Path(
        folder.path, "_temporary/0/task_202503010000_0001_m_000000/day_no=0"
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(
        df.drop("day_no").toArrow(), orphaned_task_dir / "part-00000-killed.parquet"
    )

    table = PartitionedTable(folder, schema, "day_no")
    table.append(table.unseen(df, ["txn_id"]))
    assert_same_rows(table.read(), df)


def test_streaming_scores_match_saved_model_batch_predictions(
    spark, month_dir, folder, monkeypatch
):
    payments = read_rows(month_dir, "routed_payments")
    streamed_df = incremental.stream_score_payments(spark, month_dir, folder.path)
    batch_df = Scorer.load(folder / "scorer").forest.predict(
        features.frozen_model_input(spark, month_dir)
    )
    columns = ["txn_id", "predicted_risk", "p_high", "p_low", "p_medium"]
    assert_same_rows(streamed_df.select(*columns), batch_df.select(*columns))

    labels = {
        row["txn_id"]: row["failure_risk"]
        for row in payments
        if row["failure_risk"] in RISK_LEVELS
    }
    is_correct = [
        row.predicted_risk == labels[row.txn_id]
        for row in streamed_df.collect()
        if row.txn_id in labels
    ]
    baseline_accuracy = {
        row[0]: row[-1]
        for row in run_sql(month_dir, training_sql.STRESS_BAND_BASELINE)[1]
    }["all"]
    assert sum(is_correct) / len(is_correct) >= baseline_accuracy - 0.03

    monkeypatch.delattr(Scorer, "fit")
    assert_same_rows(
        incremental.stream_score_payments(spark, month_dir, folder.path), streamed_df
    )
