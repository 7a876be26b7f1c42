"""Column names and Spark SQL types for the library's input and output tables."""

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

PAYMENT = {
    "txn_id": "bigint",
    "step": "bigint",
    "type": "string",
    "amount": "double",
    "name_orig": "string",
    "name_dest": "string",
}

ROUTED_PAYMENT_SCHEMA = {
    **PAYMENT,
    "route_id": "string",
    "provider_id": "string",
    "timed_out": "boolean",
    "failure_risk": "string",
}

FORECAST_SCHEMA = {
    "route": "string",
    "channel": "string",
    "time_window_label": "string",
    "provider": "string",
    "failure_risk": "string",
    "transaction_count": "bigint",
    "volume_spike_ratio": "double",
    "timeout_rate_pct": "double",
    "success_rate_pct": "double",
    "reason": "string",
    "recommended_action": "string",
}
FORECAST_KEY = ("route", "channel", "time_window_label", "provider")

# Maps forecast columns to the CSV headers that the dashboard expects.
FORECAST_HEADERS = {
    "route": "Route",
    "channel": "Channel",
    "time_window_label": "Time Window",
    "provider": "Provider",
    "failure_risk": "Failure Risk",
    "transaction_count": "Transaction Count",
    "volume_spike_ratio": "Volume Spike Ratio",
    "timeout_rate_pct": "Timeout Rate (%)",
    "success_rate_pct": "Success Rate (%)",
    "reason": "Reason",
    "recommended_action": "Recommended Action",
}

ENRICHED_SCHEMA = {
    "txn_id": "bigint",
    "step": "bigint",
    "type": "string",
    "amount": "double",
    "log_amount": "double",
    "name_orig": "string",
    "name_dest": "string",
    "route_id": "string",
    "provider_id": "string",
    "hour_of_day": "int",
    "time_window": "int",
    "time_window_label": "string",
    "hour_risk_weight": "double",
    "route_fragility": "double",
    "volume_in_window": "bigint",
    "avg_log_amount_in_window": "double",
    "vol_norm": "double",
    "amt_norm": "double",
    "stress_score": "double",
    "timeout_rate": "double",
    "success_rate": "double",
    "failure_risk": "string",
}

FEATURES_SCHEMA = {
    "txn_id": "bigint",
    "step": "bigint",
    "type": "string",
    "amount": "double",
    "log_amount": "double",
    "route_id": "string",
    "provider_id": "string",
    "hour_of_day": "int",
    "time_window": "int",
    "time_window_label": "string",
    "is_peak_hour": "int",
    "hour_risk_weight": "double",
    "route_fragility": "double",
    "volume_in_window": "bigint",
    "avg_log_amount_in_window": "double",
    "vol_norm": "double",
    "amt_norm": "double",
    "timeout_rate": "double",
    "success_rate": "double",
    "stress_score": "double",
    "volume_spike_ratio": "double",
    "amount_channel_deviation": "double",
    "rolling_failure_rate": "double",
    "provider_load": "bigint",
    "provider_load_norm": "double",
    "failure_risk": "string",
}

# Input table schemas, keyed by table name in the data directory.
TABLE_SCHEMAS: dict[str, Schema] = {
    "payments": {**PAYMENT, "memo": "string", "received_at": "timestamp_ntz"},
    "payment_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
    "routed_payments": {**ROUTED_PAYMENT_SCHEMA, "received_at": "timestamp_ntz"},
    "payment_corrections": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "is_delete": "boolean",
        **ROUTED_PAYMENT_SCHEMA,
    },
    "model_scores": {
        "txn_id": "bigint",
        "model_name": "string",
        "step": "bigint",
        "type": "string",
        "route_id": "string",
        "provider_id": "string",
        "timed_out": "boolean",
        "actual_risk": "string",
        "p_high": "double",
        "p_low": "double",
        "p_medium": "double",
    },
    "forecast_rows": {"row_no": "bigint", "issued_step": "bigint", **FORECAST_SCHEMA},
    "routes": {"route_id": "string", "fragility": "double"},
    "route_shares": {"type": "string", "route_id": "string", "weight": "double"},
    "provider_shares": {
        "route_id": "string",
        "provider_id": "string",
        "weight": "double",
    },
    "link_capacity": {
        "route_id": "string",
        "provider_id": "string",
        "capacity_share": "double",
    },
    "saved_filters": {
        "filter_id": "bigint",
        "risk_list": "array<string>",
        "route_list": "array<string>",
        "channel_list": "array<string>",
        "window_list": "array<string>",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in schema.items()
    )


def require_columns(
    columns: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise a `ValueError` listing any `required` columns missing from `columns`."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(f"{source_name} lacks required columns: {', '.join(missing)}")
