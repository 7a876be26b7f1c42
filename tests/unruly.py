"""Small input tables with edge-case values and key skew: one hot key holds about a third of each table.

All data, including the malformed export lines, is synthetic test data.
"""

import math
import random
from datetime import datetime, timedelta

from routerisk.config import CHANNELS, RISK_LEVELS
from routerisk.functions.clock import WINDOW_LABELS
from routerisk.functions.risk import PROBABILITY_COLUMNS

# The last two sort differently by code point and by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    'a,"b"\\',
    "two\r\nlines",
    "it's",
    "～",
    "\U0001f4b8",
]
_EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    -0.5,
    -250.0,
    1e15,
]
_ROUTES = ["R1", "R1", "R1", "R2", "R3", "R4", "R5", "P1"]
_CAPACITY_SHARES = {
    "R1": {"P1": 0.01, "P2": 0.02, "P9": 0.001},
    "R2": {"P2": 0.0, "P3": None},
    "R3": {"P3": math.nan},
}
_PROVIDERS_BY_ROUTE = {
    "R1": ["P1", "P2"],
    "R2": ["P2", "P3"],
    "R3": ["P3", "P4"],
    "R4": ["P5"],
    "R5": ["P6", "P7"],
}
_START = datetime(2025, 3, 1)

_HEADER = "txn_id,step,type,amount,nameOrig,nameDest"
EXPORT_FILES = [
    [
        None,
        "",
        _HEADER,
        "1,2,PAYMENT,3.5,C1,M1",
        "1,2,PAYMENT,3.5,C1,M1",
        '"+007","-3","DEBIT","-1.5E+2","a ""b"", c",""',
        '2,2,PAYMENT,,"""", padded ',
        "9223372036854775807,0,CASH_IN,.5,back\\slash,",
        "9223372036854775808,0,CASH_IN,5.,C1,M1",
        "3,2.0,PAYMENT,1,C1,M1",
        "3, 2,PAYMENT,1,C1,M1",
        "3,٢,PAYMENT,1,C1,M1",
        ",2,PAYMENT,1,C1,M1",
        *(
            f"4,2,PAYMENT,{amount},C1,M1"
            for amount in ("NaN", "inf", "1e999", "0x10", "1d", "1e", ".", "1\n")
        ),
        "5,2,payment,1,C1,M1",
        "5,2,,1,C1,M1",
        "5,x,payment,1,C1,M1",
        "6,2,PAYMENT,1,C1",
        "6,2,PAYMENT,1,C1,M1,",
        '6,2,PAYMENT,1,C"1,M1',
        '6,2,PAYMENT,1,"C1"x,M1',
        '6,2,PAYMENT,1,C1,"M1',
        " ",
        _HEADER,
        '7,2,TRANSFER,1,"' + 'long "" text, ' * 20_000 + '",M1',
    ],
    [
        '"nameDest",memo,"amount",type,,step,memo,nameOrig,txn_id',
        'M2,"x,y",10,CASH_OUT,,30,,C2,8',
    ],
    ["txn_id,step,type,nameOrig,nameDest", "9,2,PAYMENT,C1,M1"],
    [f"{_HEADER},step", "9,2,PAYMENT,1,C1,M1,2"],
    [f'{_HEADER},"memo', "9,2,PAYMENT,1,C1,M1,x"],
    [_HEADER],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table. Only the tables' key constraints are guaranteed to hold."""
    rng = random.Random(seed)

    def sample(typical_values, edge_cases=_EDGE_CASE_STRINGS):
        return rng.choice(edge_cases if rng.random() < 0.08 else typical_values)

    def random_timestamp() -> datetime:
        return _START + timedelta(
            minutes=30 * rng.randrange(-8, 200), microseconds=rng.choice([0, 0, -1])
        )

    def make_routed_payment(txn_id: int) -> dict:
        route = sample(_ROUTES)
        step = sample(range(60), [None, -1, -25, 575, 576, 577, 600, 620])
        return {
            "txn_id": txn_id,
            "step": step,
            "type": sample(CHANNELS),
            "amount": sample(
                [round(rng.lognormvariate(8, 2), 2), 5000.0], _EDGE_CASE_NUMBERS
            ),
            "name_orig": sample([f"C{n}" for n in range(30)]),
            "name_dest": sample(["M0"] * 10 + [f"M{n}" for n in range(20)]),
            "route_id": route,
            "provider_id": sample(
                _PROVIDERS_BY_ROUTE.get(route, _EDGE_CASE_STRINGS), [None]
            ),
            "timed_out": sample([True, False, False], [None]),
            "failure_risk": sample(
                ["High"] * (5 if route == "R2" else 0) + [*RISK_LEVELS],
                [None, "high", "Low "],
            ),
            "received_at": random_timestamp(),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(rows, len(rows))

    def make_score(row: dict, model: str) -> dict:
        candidates = [0.0, 0.1, 0.3, 0.3, 0.7, 1.0, rng.random()]
        probabilities = {
            name: sample(candidates, [None, math.nan, math.inf, -0.2, 1.5])
            for name in PROBABILITY_COLUMNS
        }
        actual_risk = "Low" if model == "one class" else row["failure_risk"]
        return {**row, **probabilities, "model_name": model, "actual_risk": actual_risk}

    def make_correction(change_id: int) -> dict:
        is_delete = rng.random() < 0.3
        txn_id = rng.choice([rng.randrange(-20, 100), rng.randrange(880, 920), 5])
        row = {"txn_id": txn_id} if is_delete else make_routed_payment(txn_id)
        changed_at = _START + timedelta(days=rng.randrange(4))
        return {
            **row,
            "change_id": change_id,
            "is_delete": is_delete,
            "changed_at": changed_at,
        }

    def make_forecast(row_no: int) -> dict:
        key = (
            sample(_ROUTES),
            sample(CHANNELS[:2]),
            sample(WINDOW_LABELS[:3], [None, "9-11"]),
            sample(["P1", "P2"]),
        )
        key = ("R1", "TRANSFER", "00-02", "P1") if rng.random() < 0.33 else key
        return {
            **dict(zip(("route", "channel", "time_window_label", "provider"), key)),
            **{
                name: sample([rng.random()], _EDGE_CASE_NUMBERS)
                for name in ("volume_spike_ratio", "timeout_rate_pct")
            },
            "row_no": row_no,
            "issued_step": sample(range(0, 60, 2), [None, -4]),
            "failure_risk": sample(RISK_LEVELS),
            "transaction_count": sample(range(100), [None, -(2**63)]),
            "reason": sample(["Busy", " padded ", "# not a comment"]),
            "recommended_action": sample(["Wait"]),
        }

    def sample_route_weight(channel: str) -> float | None:
        return 0.0 if channel == "DEBIT" else sample([1.0, 2.5], _EDGE_CASE_NUMBERS)

    def sample_filter_values(values: list) -> list | None:
        return (
            None
            if rng.random() < 0.5
            else rng.choices([*values, None, ""], k=rng.randrange(6))
        )

    payments = [
        make_routed_payment(txn_id) for txn_id in (*range(900), 2**63 - 1, -(2**63))
    ]
    payments[0] |= {
        "step": 19,
        "type": "TRANSFER",
        "amount": 9e9,
        "route_id": "R1",
        "failure_risk": "High",
    }
    lines = [
        {"line_id": 1000 * file_id + line_index, "file_id": file_id, "line_text": text}
        for file_id, file_lines in enumerate(EXPORT_FILES)
        for line_index, text in enumerate(file_lines)
    ]
    fragility_by_route = {
        "R1": 0.1,
        "R2": 0.8,
        "R3": 0.5,
        "R4": math.nan,
        "R5": None,
        "": 0.3,
        "idle": 0.2,
    }
    return {
        "routed_payments": add_duplicates(payments),
        "payments": add_duplicates(
            [make_routed_payment(rng.randrange(400)) for _ in range(500)]
        ),
        "payment_lines": rng.sample(lines, len(lines)),
        "payment_corrections": add_duplicates(
            [make_correction(change_id) for change_id in range(200)]
        ),
        "model_scores": add_duplicates(
            [
                make_score(row, model)
                for row in payments[:200]
                for model in rng.sample(["a", "one class", *_EDGE_CASE_STRINGS[-2:]], 3)
            ]
        ),
        "forecast_rows": [
            make_forecast(row_no)
            for row_no in rng.sample(range(-(10**12), 10**12), 600)
        ],
        "routes": [
            {"route_id": route, "fragility": fragility}
            for route, fragility in fragility_by_route.items()
        ],
        "route_shares": [
            {"type": channel, "route_id": route, "weight": sample_route_weight(channel)}
            for channel in (*CHANNELS[1:], "planned only")
            for route in fragility_by_route
        ],
        "provider_shares": [
            {
                "route_id": route,
                "provider_id": provider,
                "weight": None if route == "R4" else rng.choice([1.0, 3.0]),
            }
            for route, providers in _PROVIDERS_BY_ROUTE.items()
            for provider in providers
        ],
        "saved_filters": [
            {
                "filter_id": filter_id,
                "risk_list": sample_filter_values(RISK_LEVELS),
                "route_list": sample_filter_values(_ROUTES),
                "channel_list": sample_filter_values(CHANNELS[:2]),
                "window_list": sample_filter_values(WINDOW_LABELS[:3]),
            }
            for filter_id in range(30)
        ],
        "link_capacity": [
            {"route_id": route, "provider_id": provider, "capacity_share": share}
            for route, shares in _CAPACITY_SHARES.items()
            for provider, share in shares.items()
        ],
    }
