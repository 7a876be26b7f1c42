"""Class distribution and baseline accuracy of the risk labels, computed before training."""

from pyspark.sql import DataFrame

from routerisk.config import RISK_CLASSES, RISK_LEVELS
from routerisk.functions import numeric, risk
from routerisk.functions.expressions import explode_rows, aliased_exprs, quote
from routerisk.operators import stress
from routerisk.operators.staging import checkpoint
from routerisk.sources.tables import create_local_dataframe

_COUNT_COLUMN_BY_LEVEL = {level: f"n_{level.lower()}" for level in RISK_LEVELS}


def label_distribution(payments: DataFrame) -> DataFrame:
    """Return the label index, count, percentage and balanced class weight of each class."""
    count_columns = _COUNT_COLUMN_BY_LEVEL.values()
    class_rows = (
        {
            "failure_risk": quote(level),
            "label": str(label),
            "n": _COUNT_COLUMN_BY_LEVEL[level],
        }
        for label, level in enumerate(RISK_CLASSES)
    )
    return (
        payments.agg(*risk.level_counts())
        .select(
            explode_rows(class_rows),
            *aliased_exprs(
                total=" + ".join(count_columns),
                classes=" + ".join(f"int({name} > 0)" for name in count_columns),
            ),
        )
        .withColumn("per_mille", numeric.rounded_quotient("1000 * n", "total"))
        .selectExpr(
            "failure_risk",
            "label",
            "n",
            "per_mille / 10 AS pct",
            "try_divide(total, classes * n) AS class_weight",
        )
    )


def band_baseline(payments: DataFrame, routes: DataFrame) -> DataFrame:
    """Return label counts and the accuracy of using the stress band as the prediction, per band and overall.

    This needs no model, so it is the baseline for evaluating trained ones.
    """
    route_hours = checkpoint(
        stress.aggregate_route_hours(
            stress.to_traffic_measures(payments), risk.level_counts()
        )
    )
    cells, _ = stress.fit_cells(route_hours, routes)
    bands = stress.band_route_hours(cells).select("route_id", "hour_of_day", "band")
    count_columns = _COUNT_COLUMN_BY_LEVEL.values()
    # Each route hour counts towards its own band and towards 'all'.
    band_counts = route_hours.join(
        bands.filter("band IS NOT NULL"), ["route_id", "hour_of_day"]
    ).selectExpr(
        "explode(array(band, 'all')) AS band",
        *count_columns,
        "CASE band WHEN 'High' THEN n_high WHEN 'Medium' THEN n_medium ELSE n_low END AS n_right",
    )
    all_bands = create_local_dataframe(
        payments.sparkSession,
        [(band,) for band in (*RISK_LEVELS, "all")],
        {"band": "string"},
    )
    return (
        band_counts.unionByName(all_bands, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            *aliased_exprs(
                **{name: f"coalesce(sum({name}), 0)" for name in count_columns},
                accuracy="try_divide(sum(n_right), sum(n_high + n_medium + n_low))",
            )
        )
    )
