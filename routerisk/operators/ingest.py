"""Parsing and validation of raw payment exports, and data quality checks for the switch log.

Spark's CSV reader uses one header for all files and tolerates malformed quoting. Exports differ in column
order and need strict validation, so their lines are split with regular expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routerisk.config import CHANNELS, RISK_LEVELS
from routerisk.functions.expressions import (
    explode_rows,
    aliased_exprs,
    quote,
    quote_all,
)
from routerisk.operators.lookup import attach
from routerisk.operators.stress import route_fragilities

# Maps each payment column to its header name in the exports.
EXPORT_HEADERS = {
    "txn_id": "txn_id",
    "step": "step",
    "type": "type",
    "amount": "amount",
    "name_orig": "nameOrig",
    "name_dest": "nameDest",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_payment_lines(lines: DataFrame, generate_ids: bool = False) -> DataFrame:
    """Parse each data line using its file's header and add a validation `status`.

    The status is the first match among 'bad_shape' (malformed quoting, wrong field count or an invalid
    header), 'bad_number', 'bad_type' and 'ok'. The payment columns are null unless it is 'ok'.
    With `generate_ids`, exports need no `txn_id` column: the id is a hash of `file_id` and `line_id`.
    """
    lines = lines.filter("line_text <> ''")
    headers = {
        name: header
        for name, header in EXPORT_HEADERS.items()
        if name != "txn_id" or not generate_ids
    }
    text_cols = {
        f"{name}_text": F.expr(_unquote_sql(f"get(fields, {name}_index)"))
        for name in headers
    }
    records = (
        attach(lines, _parse_file_headers(lines, headers), ["file_id"], "inner")
        .filter("line_id > header_line_id")
        .withColumn("fields", _split_fields("line_text"))
        .withColumns(text_cols)
        .withColumns(
            {
                "txn_id": (
                    F.xxhash64("file_id", "line_id")
                    if generate_ids
                    else _parse_number("txn_id_text", "bigint")
                ),
                "step": _parse_number("step_text", "bigint"),
                "amount": _parse_number("amount_text", "double"),
                **{
                    name: F.col(f"{name}_text")
                    for name in ("type", "name_orig", "name_dest")
                },
            }
        )
    )
    status = f"""CASE WHEN (array_size(fields) = field_count) IS NOT TRUE THEN 'bad_shape'
                      WHEN txn_id IS NULL OR step IS NULL THEN 'bad_number'
                      WHEN amount_text IS NOT NULL AND (abs(amount) < double('inf')) IS NOT TRUE THEN 'bad_number'
                      WHEN type IN ({quote_all(CHANNELS)}) THEN 'ok'
                      ELSE 'bad_type' END"""
    return records.withColumn("status", F.expr(status)).selectExpr(
        *lines.columns,
        "status",
        *(f"IF(status = 'ok', {name}, NULL) AS {name}" for name in EXPORT_HEADERS),
    )


def rejection_reason(check_amount: bool) -> Column:
    """Return the rejection reason for a typed payment: 'no_step', 'unknown_type', 'bad_amount', or null if valid."""
    amount_rule = (
        "WHEN abs(amount) >= double('inf') THEN 'bad_amount'" if check_amount else ""
    )
    return F.expr(f"""CASE WHEN step IS NULL THEN 'no_step'
                 WHEN type IS NULL OR type NOT IN ({quote_all(CHANNELS)}) THEN 'unknown_type'
                 {amount_rule} END""")


def quality_report(payments: DataFrame, routes: DataFrame) -> DataFrame:
    """Run nine data quality checks on the switch log and return the count and share of rows failing each."""
    row_checks = {
        "bad_step": "step IS NULL OR step < 0",
        "bad_type": f"type IS NULL OR type NOT IN ({quote_all(CHANNELS)})",
        "bad_amount": "amount IS NULL OR amount < 0 OR amount >= double('inf')",
        "no_provider": "provider_id IS NULL",
        "unlabelled": "failure_risk IS NULL",
        "bad_label": f"failure_risk NOT IN ({quote_all(RISK_LEVELS)})",
    }
    route_counts = (
        payments.groupBy("route_id")
        .agg(
            *aliased_exprs(
                n_rows="count(*)",
                **{name: f"count_if({rule})" for name, rule in row_checks.items()},
            )
        )
        .join(
            route_fragilities(routes).withColumn("registered", F.lit(True)),
            "route_id",
            "left",
        )
    )
    distinct_id_count = payments.agg(*aliased_exprs(n_ids="count(DISTINCT txn_id)"))
    failure_counts = {
        "repeated": "sum(n_rows) - sum(n_ids)",
        "unknown_route": "sum(n_rows) FILTER (WHERE registered IS NULL)",
        "unrated_route": "sum(n_rows) FILTER (WHERE registered AND route_fragility IS NULL)",
        **{name: f"sum({name})" for name in row_checks},
    }
    return (
        route_counts.unionByName(distinct_id_count, allowMissingColumns=True)
        .agg(*aliased_exprs(n_rows="sum(n_rows)", **failure_counts))
        .select(
            "n_rows",
            explode_rows(
                {"check_name": quote(name), "n_failed": f"coalesce({name}, 0)"}
                for name in failure_counts
            ),
        )
        .selectExpr("check_name", "n_failed", "n_failed / n_rows AS failed_share")
    )


def _parse_file_headers(lines: DataFrame, headers: dict[str, str]) -> DataFrame:
    """Return each file's header line id, column indexes and field count. The count is null for an invalid header."""
    is_valid_header = " AND ".join(
        f"array_size(filter(names, name -> name = {quote(header)})) = 1"
        for header in headers.values()
    )
    return (
        lines.groupBy("file_id")
        .agg(
            *aliased_exprs(
                header_line_id="min(line_id)", header="min_by(line_text, line_id)"
            )
        )
        .withColumn("fields", _split_fields("header"))
        .withColumn(
            "names", F.expr(f"transform(fields, field -> {_unquote_sql('field')})")
        )
        .selectExpr(
            "file_id",
            "header_line_id",
            f"IF({is_valid_header}, array_size(names), NULL) AS field_count",
            *(
                f"int(array_position(names, {quote(header)})) - 1 AS {name}_index"
                for name, header in headers.items()
            ),
        )
    )


def _split_fields(line_col: str) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    return F.expr(
        f"""CASE WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
                 WHEN {line_col} RLIKE {quote(_RECORD_PATTERN)}
                 THEN regexp_extract_all(concat({line_col}, ','), {quote(f"({_FIELD_PATTERN}),")}) END"""
    )


def _unquote_sql(field: str) -> str:
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') THEN {unquoted} ELSE {field} END"""


def _parse_number(text_col: str, dtype: str) -> Column:
    """Parse a number strictly. A plain cast would also accept surrounding spaces, hexadecimal and type suffixes."""
    pattern = _INTEGER_PATTERN if dtype == "bigint" else _DECIMAL_PATTERN
    return F.expr(
        f"IF({text_col} RLIKE {quote(pattern)}, try_cast({text_col} AS {dtype}), NULL)"
    )
