import math
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from routerisk.operators.ingest import parse_payment_lines
from routerisk.plans import enrichment, intake
from routerisk.session import get_checkpoint_dir
from routerisk.sources.csv_files import read_csv, read_forecast_csv, write_csv
from routerisk.sources.exports import read_export_lines
from routerisk.sources.folders import Folder
from routerisk.sources.schemas import FORECAST_HEADERS
from routerisk.sources.tables import create_local_dataframe, read_table
from tests.support import assert_same_rows, session_settings


def test_csv_round_trip_preserves_values(spark, folder):
    texts = [
        None,
        "",
        " a ",
        "a\rb",
        "a\r\nb",
        "\n",
        "#x",
        '"',
        '""',
        "\\",
        '\\"',
        "a\0b",
        "\t",
        "a,b",
        "null",
        "é市",
    ]
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324, -1.7e308, 1e7]
    rows = [(text, number, text) for text in texts for number in numbers]
    schema = {"first": "string", "Rate (%)": "double", "last": "string"}
    assert_same_rows(
        write_csv(create_local_dataframe(spark, rows, schema), folder, "table", schema),
        rows,
        tolerance=0,
    )


def test_write_csv_overwrites_only_target_table(spark, folder):
    schema = {"n": "bigint"}
    folder.write_text("notes.txt", "mine")
    write_csv(
        create_local_dataframe(spark, [(1,), (2,)], schema), folder, "table", schema
    )
    assert write_csv(
        create_local_dataframe(spark, [(3,)], schema), folder, "table", schema
    ).collect() == [(3,)]
    assert folder.has("notes.txt")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_external_csv_columns_are_resolved_by_header_name(spark, tmp_path, line_end):
    csv_path = tmp_path / "foreign.csv"
    csv_path.write_bytes(
        line_end.join(["amount,extra,window", '1.5,x,"09-11"', ",y,18-20", ""]).encode()
    )
    rows = read_csv(
        spark, str(csv_path), {"window": "string", "amount": "double"}
    ).collect()
    assert rows == [("09-11", 1.5), ("18-20", None)]


def test_forecast_csv_error_names_missing_column(spark, tmp_path):
    csv_path = tmp_path / "forecast.csv"
    csv_path.write_text(
        ",".join(
            header
            for header in FORECAST_HEADERS.values()
            if header != "Timeout Rate (%)"
        )
        + "\n"
    )
    with pytest.raises(ValueError, match=r"Timeout Rate \(%\)"):
        read_forecast_csv(spark, str(csv_path))


def test_tables_are_cast_to_schema_and_required_columns_are_validated(spark, tmp_path):
    arrow_table = pa.table(
        {
            "step": pa.array([5], pa.int32()),
            "type": ["DEBIT"],
            "amount": [7],
            "extra": [1],
        }
    )
    pq.write_table(arrow_table, tmp_path / "payments.parquet")
    payments_df = read_table(spark, str(tmp_path), "payments")
    assert payments_df.dtypes == [
        ("step", "bigint"),
        ("type", "string"),
        ("amount", "double"),
    ]
    assert intake.profile_payments(spark, str(tmp_path)).count() == 162
    with pytest.raises(ValueError, match="txn_id, name_orig, name_dest"):
        enrichment.enrich_payments(spark, str(tmp_path))


def test_export_files_use_their_own_header_across_input_splits(spark, tmp_path):
    steps = range(2000)
    csv_body = "".join(f"{step},DEBIT,1.5,C1,M1,0\n" for step in steps)
    (tmp_path / "a.csv").write_text(
        "step,type,amount,nameOrig,nameDest,flag\n" + csv_body
    )
    (tmp_path / "b.csv").write_text(
        "\nnameDest,nameOrig,amount,type,step\r\nM2,C2,2.5,PAYMENT,-4\r\n"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        lines_df = read_export_lines(spark, str(tmp_path))
        rows = (
            parse_payment_lines(lines_df, generate_ids=True)
            .orderBy("file_path", "line_id")
            .collect()
        )
    expected = [*((step + 2, step, "M1") for step in steps), (3, -4, "M2")]
    assert [(row.line_id, row.step, row.name_dest) for row in rows] == expected
    assert len({row.txn_id for row in rows}) == len(rows)


def test_commit_cannot_be_overwritten(folder):
    folder.commit("state.json", {"é": 1})
    with pytest.raises(FileExistsError):
        folder.commit("state.json", {"é": 2})
    assert folder.read_json("state.json") == {"é": 1}


def test_job_output_defaults_to_unique_folder_in_checkpoint_dir(spark):
    first_path, second_path = (
        Folder.for_job(spark, None, "job").path for _ in range(2)
    )
    assert first_path != second_path
    assert Path(first_path).parent == Path(get_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
