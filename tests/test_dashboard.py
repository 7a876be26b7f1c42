import pytest

from routerisk.operators.dashboard import Selection, risk_kpis
from routerisk.plans import dashboard, dashboard_sql
from routerisk.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, create_df, read_rows


def test_percentages_round_half_to_even(spark):
    levels = ["High"] + ["Medium"] * 3 + ["Low"] * 4
    forecast_df = create_df(
        spark, "forecast_rows", [{"failure_risk": level} for level in levels]
    )
    assert risk_kpis(forecast_df).collect() == [(1, 3, 4, 8, 12, 38, 50)]


@pytest.mark.parametrize(
    ("selection", "passes"),
    [
        (Selection(), lambda row: row["failure_risk"] in ("High", "Medium")),
        (Selection(risks=None), lambda row: True),
        (Selection(channels=[]), lambda row: False),
        (
            Selection(["Low"], ["R1", ""]),
            lambda row: row["failure_risk"] == "Low" and row["route"] in ("R1", ""),
        ),
    ],
)
def test_selection_filters_forecast_rows(spark, unruly_dir, selection, passes):
    filtered_df = selection.apply(
        read_table(spark, unruly_dir, "forecast_rows")
    ).select("row_no")
    assert_same_rows(
        filtered_df,
        [
            (row["row_no"],)
            for row in read_rows(unruly_dir, "forecast_rows")
            if passes(row)
        ],
    )


def test_refresh_writes_all_dashboard_tables(spark, unruly_dir, folder):
    dashboard.refresh_dashboard(spark, unruly_dir, folder.path)
    reference_queries = {
        "risk_kpis": dashboard_sql.RISK_KPIS,
        "filter_options": dashboard_sql.FILTER_OPTIONS,
        "risk_by_route": dashboard_sql.RISK_BY_ROUTE,
        "risk_by_window": dashboard_sql.RISK_BY_WINDOW,
        "shown_rows": f"FROM ({dashboard_sql.FORECAST_BY_SEVERITY}) WHERE failure_risk <> 'Low'",
        "alerts": dashboard_sql.ALERT_MESSAGES,
    }
    for table_name, sql in reference_queries.items():
        assert_matches_sql(folder.read_table(table_name), unruly_dir, sql)


def test_reports_match_count_for_every_saved_filter(spark, unruly_dir, folder):
    dashboard.filter_forecast(spark, unruly_dir, folder.path)
    sql = f"""SELECT filter_id, count(row_no) AS n_rows
              FROM saved_filters LEFT JOIN ({dashboard_sql.FILTERED_FORECAST}) USING (filter_id) GROUP BY 1"""
    assert_matches_sql(folder.read_table("matches"), unruly_dir, sql)


def test_refreshes_dashboard_from_published_csv(spark, tiny_dir, folder):
    dashboard.forecast_file_round_trip(spark, tiny_dir, folder.path)
    panels_df = dashboard.refresh_dashboard_from_csv(
        spark, folder.path_of("forecast"), folder.path, windows=["18-20"]
    )
    selected_rows = [
        row
        for row in read_rows(tiny_dir, "forecast_rows")
        if row["time_window_label"] == "18-20"
    ]
    n_high = sum(row["failure_risk"] == "High" for row in selected_rows)
    assert panels_df.filter("panel = 'shown'").select("item", "n_high").collect() == [
        ("selection", n_high)
    ]
    assert [
        row.message.count("18-20") for row in folder.read_table("alerts").collect()
    ] == [1] * min(n_high, 8)
