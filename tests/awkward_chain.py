"""A small retail chain dataset of edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import day
from tillcast.sources import inputs
from tillcast.sources.catalog import InputTable

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = datetime(2024, 6, 1, 12)

SHIPMENTS = InputTable(
    "lineitem",
    {
        "l_suppkey": "bigint",
        "l_shipdate": "timestamp_ntz",
        "l_quantity": "double",
        "l_returnflag": "string",
    },
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<date>": pa.list_(pa.date32()),
}


def _ledger_rows() -> list[tuple]:
    rng = random.Random(7)
    series = {
        1: {
            i: 100 + i / 4 + 20 * (i % 7 == 5) + rng.randint(-8, 8)
            for i in range(-250, 175)
            if i % 31
        },
        2: dict.fromkeys(range(80, 170), 50.0),
        3: dict.fromkeys(range(120, 170), 0.0),
        4: dict.fromkeys(range(140, 170)),
        5: {160: 7.0},
        6: dict.fromkeys(range(150, 161), 5.0),
        7: {i: float(i) for i in range(150, 162)},
        8: {i: 30.0 + rng.randint(0, 9) for i in range(-100, 170, 7)},
        9: {i: (100_000.0, 200_000.0)[i % 2] for i in range(90, 170)},
        10: {i: 10.0 + 2 * i for i in range(90, 170)},
        11: {**{i: 20.0 + i % 5 for i in range(70)}, **dict.fromkeys(range(160, 170))},
        12: {i: -5.0 - i % 3 for i in range(130, 170)},
        13: {
            **{i: 40.0 + i % 7 for i in range(-400, -330)},
            **dict.fromkeys(range(160, 170), 0.0),
        },
        2**60 + 1: {i: 9.5 + i % 4 for i in range(130, 170)},
    }
    entries = [
        (day(i), store, "food", sales)
        for store, days in series.items()
        for i, sales in days.items()
    ]
    entries += [
        (day(i), 1, dept, 3.0 + i % 2)
        for i in range(140, 170)
        for dept in (None, "Food", "food ")
    ]
    edge_case_sales = {
        10: NAN,
        11: INF,
        12: -INF,
        13: None,
        14: 5000.0,
        15: -900.0,
        150: NAN,
        172: NAN,
    }
    entries += [(day(i), 1, "toys", sales) for i, sales in edge_case_sales.items()]
    entries += [
        (None, 1, "food", 4.0),
        (day(3), None, "food", 4.0),
        (None, 99, None, None),
    ]
    delays = (
        timedelta(hours=30),
        timedelta(hours=48),
        timedelta(0),
        timedelta(days=40),
    )
    rows = [
        (
            row_id,
            *entry,
            datetime.combine(entry[0] or day(0), datetime.min.time())
            + delays[row_id % 4],
        )
        for row_id, entry in enumerate(entries)
    ]
    return rows + rows[20:23] + rows[-2:]


def _receipt_rows() -> list[tuple]:
    # DST gap: the hour from 02:00 on this day does not exist in the test session's time zone.
    start = datetime(2024, 3, 10)
    sales = [(1, start + timedelta(minutes=37 * i), 1.0 + i % 5) for i in range(200)]
    sales += [
        (2, start + timedelta(hours=18, minutes=30, microseconds=offset), 2.0)
        for offset in (-1, 0)
    ]
    sales += [
        (3, start + timedelta(hours=hour), y)
        for hour, y in ((0, NAN), (2, None), (50, -INF), (51, -3.0))
    ]
    sales += [
        (99, datetime(1969, 12, 31, 23, 59, 59), 1.0),
        (None, start, 1.0),
        (1, None, 1.0),
        (4, start, 1.0),
    ]
    delays = (
        timedelta(hours=1),
        timedelta(hours=1, microseconds=1),
        timedelta(minutes=-5),
    )
    rows = [
        (row_id, *sale, (sale[1] or start) + delays[row_id % 3])
        for row_id, sale in enumerate(sales)
    ]
    return rows + rows[:3] + rows[202:204]


UPLOADED_LINES = {
    "2024-03-05,17,240": "ok",
    " 2024-02-29 , 007 , -1.50 ": "ok",
    "2024-03-05T23:59:59,1,": "ok",
    "2024-03-05 00:00:00,999999999999999999,0": "ok",
    None: "blank",
    "   ": "blank",
    "\t": "bad_shape",
    "2024-03-05;17;240": "bad_shape",
    "2024-03-05,17,240" + "," * 3000: "bad_shape",
    " DATE,Store , sales": "header",
    "date,ſtore,sales": "bad_date",
    "2023-02-29,1,1": "bad_date",
    "0000-01-01,1,1": "bad_date",
    "2024-3-5,1,1": "bad_date",
    "2024-03-05T24:00:00,1,1": "bad_date",
    "2024-03-05  10:00:00,1,1": "bad_date",
    ",,": "bad_date",
    "2024-03-05,1234567890123456789,1": "bad_store",
    "2024-03-05,-1,1": "bad_store",
    "2024-03-05,1,１２": "bad_sales",
    "2024-03-05,1,12\n": "bad_sales",
    "2024-03-05,1,NaN": "bad_sales",
    "2024-03-05,1,1e3": "bad_sales",
    "2024-03-05,1,1.": "bad_sales",
}


def _model_name(store: int) -> str:
    return f"chain.planning.demand_{store}"


def _registry_rows() -> list[tuple]:
    def make_row(
        run_id: str, name: str, version: str, store: int | None, **overrides
    ) -> tuple:
        defaults = {
            "first_ds": day(0),
            "last_ds": day(150),
            "y_scale": 120.0,
            "k": 0.2,
            "m": 0.8,
            "sigma": 0.05,
            "changepoints": [0.25, 0.5, 0.75],
            "deltas": [0.01, 0.0, -0.2],
            "yearly": [0.01 * (-1) ** i for i in range(20)],
            "weekly": [0.1, -0.05, 0.02, 0.0, 0.01, 0.03],
            "daily": [0.01] * 8,
            "history_ds": [day(0), day(75), day(150)],
        }
        return (
            run_id,
            name,
            version,
            store,
            BASE_TIMESTAMP,
            *{**defaults, **overrides}.values(),
        )

    null_params = dict.fromkeys(list(inputs.REGISTRY.columns)[5:])
    empty_params = {
        "changepoints": [],
        "deltas": [],
        "yearly": [],
        "weekly": [],
        "daily": [],
        "history_ds": [],
    }
    edge_case_params = {
        "changepoints": [1.5, -0.5] + [i / 40 for i in range(40, 0, -1)],
        "deltas": [0.02, -0.03] + [0.005 * (i % 4) for i in range(40)],
        "yearly": [0.01] * 26,
        "weekly": [0.1, 0.2],
        "history_ds": [day(5), day(5), day(152), day(400), day(1)],
    }
    return [
        make_row("a", _model_name(1), "9", 1),
        make_row("b", _model_name(1), "10", 1, k=0.3),
        make_row("c", _model_name(1), "v11", 1),
        make_row("d", _model_name(1), "12\n", 1),
        make_row("e", _model_name(1), "1234567890", 1),
        make_row("f", _model_name(2), "1", 2),
        make_row("g", _model_name(2), "2", 2, **null_params),
        make_row("h", _model_name(7), "3", 7, last_ds=day(151), **empty_params),
        make_row("i", _model_name(8), "07", 8, **edge_case_params),
        make_row("j", _model_name(8), "7", 8, **edge_case_params, m=0.1),
        make_row("k", _model_name(9), "latest", 9),
        make_row("l", "second.name.of_1", "1", 1, last_ds=day(100)),
        make_row("m", "no.store.model", "0", None),
        make_row("n", "broken.not.finite", "1", 1, weekly=[0.1, NAN]),
        make_row("o", "broken.odd.length", "1", 1, daily=[0.1]),
        make_row("p", "broken.out.of_step", "1", 1, deltas=[0.1]),
        make_row("q", "broken.no.span", "1", 1, last_ds=day(0)),
        make_row("r", "broken.null.date", "1", 1, history_ds=[day(0), None]),
        make_row("s", "broken.null.delta", "1", 1, deltas=[0.1, None, 0.1]),
        make_row("t", "broken.infinite.noise", "1", 1, sigma=INF),
    ]


def _run_metric_rows() -> list[tuple]:
    entries = [
        ("a", "rmse", 5.0, 0),
        ("a", "rmse", 9.0, -1),
        ("a", "mae", 4.0, 0),
        ("a", "mae", 3.0, 0),
        ("b", "rmse", 5.0, 0),
        ("b", "RMSE", 1.0, 5),
        ("b", "mape", 0.1, 0),
        ("b", "mape", None, 1),
        ("c", "rmse", 0.5, 0),
        ("f", "rmse", 8.0, 0),
        ("g", "rmse", 1.0, 0),
        ("h", "rmse", 0.0, 0),
        ("i", "rmse", 2.0, 0),
        ("j", "rmse", 1.0, 0),
        ("j", "rmse", NAN, 1),
        ("unregistered", "mse", 1.0, 0),
    ]
    return [
        (
            row_id,
            run_id,
            None,
            metric,
            value,
            BASE_TIMESTAMP + timedelta(seconds=offset),
        )
        for row_id, (run_id, metric, value, offset) in enumerate(entries)
    ]


def _deployment_rows() -> list[tuple]:
    deployments = [
        ("one", _model_name(1), "10"),
        ("one-old", _model_name(1), "9"),
        ("one-text", _model_name(1), "v11"),
        ("one-padded", _model_name(1), "010"),
        ("one-unset", _model_name(1), None),
        ("one-upper", _model_name(1).upper(), "10"),
        ("two", _model_name(2), "2"),
        ("seven", _model_name(7), "3"),
        ("eight", _model_name(8), "07"),
        ("nowhere", "no.store.model", "0"),
        ("second.name.of_1", "unknown.model.name", "1"),
    ]
    return [(*row, BASE_TIMESTAMP) for row in deployments]


def _json_payloads(records_key: str, value_key: str) -> list[str | None]:
    valid = [
        {
            "ds": f"{day(i)}T00:00:00",
            value_key: 100.5 + i,
            "yhat_upper": 2e2,
            "yhat_lower": 9,
        }
        for i in range(95, 180)
    ]
    edge_cases = [
        {"ds": "2024-06-01", value_key: "12"},
        {"ds": "2024-06-01", value_key: True},
        {"ds": "2024-02-30", value_key: [1]},
        {"ds": 20240601, value_key: None},
        {"ds": "2024-6-1 xx", value_key: {"ds": "2024-06-01"}},
        {"DS": "2024-06-01", value_key.upper(): "x"},
        {"ds": "1999-12-31 and more", value_key: -1e-7, "note": 'a "quoted" ]'},
        7,
        None,
        [{"ds": "2024-06-01"}],
        '{"ds": "2024-06-01"}',
    ]
    valid_json = json.dumps({records_key: valid})
    return [
        valid_json,
        json.dumps({"extra": 1, records_key: edge_cases}, indent=2),
        json.dumps({records_key: []}),
        json.dumps({records_key: None}),
        json.dumps({records_key: "[1]"}),
        json.dumps({records_key: valid[0]}),
        json.dumps({records_key.upper(): valid}),
        json.dumps([{records_key: valid}]),
        valid_json[:-1],
        valid_json + "]",
        valid_json + ",1",
        valid_json + valid_json,
        valid_json.replace('"', "'"),
        "<html>Warming up</html>",
        "",
        None,
    ]


def _api_call_rows() -> list[tuple]:
    requests = _json_payloads("dataframe_records", "y")
    responses = _json_payloads("predictions", "yhat")
    calls = [
        ("one", 1, 200, request, response)
        for request, response in zip(requests, responses)
    ]
    edge_cases = [
        ("missing", 2, 200),
        ("two", 2, 500),
        ("eight", 8, 200),
        ("seven", None, 200),
        ("one-unset", 5, None),
    ]
    calls += [(*edge_case, requests[0], responses[0]) for edge_case in edge_cases]
    rows = [
        (row_id, endpoint, store, BASE_TIMESTAMP, *rest)
        for row_id, (endpoint, store, *rest) in enumerate(calls)
    ]
    return rows + rows[:2]


def _issued_forecast_rows() -> list[tuple]:
    forecasts = [
        (
            store,
            forecaster,
            day(issue_day),
            day(issue_day + lead),
            level + lead,
            level + 30.0,
            level - 10.0,
        )
        for store, level in ((1, 150.0), (2, 60.0), (3, 0.0), (4, 5.0))
        for forecaster in ("additive", "Additive")
        for issue_day in (145, 158, 164)
        for lead in range(-1, 11)
    ]
    forecasts += [
        (2, "planner", day(150), day(165), *values)
        for values in (
            (55.0, None, None),
            (45.0, 40.0, 60.0),
            (NAN, 50.0, 50.0),
            (INF, NAN, 1.0),
            (52.0, INF, 51.0),
        )
    ]
    forecasts += [
        (None, "planner", day(150), day(165), 1.0, 2.0, 0.0),
        (1, "planner", day(150), None, 1.0, 2.0, 0.0),
    ]
    return [
        (row_id, *forecast)
        for row_id, forecast in enumerate(forecasts + forecasts[:20])
    ]


TABLES = {
    table.name: (table, rows)
    for table, rows in (
        (inputs.LEDGER, _ledger_rows()),
        (inputs.RECEIPTS, _receipt_rows()),
        (
            inputs.UPLOADS,
            [
                (row_id, f"file-{row_id % 3}", line)
                for row_id, line in enumerate([*UPLOADED_LINES] * 2)
            ],
        ),
        (
            inputs.STORES,
            [
                (1, "North", -300),
                (2, "North", 330),
                (3, "north", None),
                (4, None, 60),
                (50, "South", 0),
            ],
        ),
        (
            inputs.HOLIDAYS,
            [
                ("North", day(100), "Éclat"),
                ("North", day(100), "Zenith"),
                ("North", day(100), "Zenith"),
                ("North", day(17), "Zenith"),
                ("North", day(120), None),
                ("North", day(168), "Unseen"),
                ("North", None, "Undated"),
                ("north", day(140), "Quiet"),
                (None, day(110), "Nowhere"),
            ],
        ),
        (
            inputs.PROMOTIONS,
            [
                (1, 1, day(50), day(60), 0.2),
                (1, 1, day(50), day(60), 0.2),
                (2, 1, day(50), day(60), 0.3),
                (3, 1, day(58), day(70), NAN),
                (4, 1, day(90), day(80), 0.5),
                (5, 2, day(160), date(9999, 12, 31), 0.1),
                (6, 3, day(150), day(150), None),
                (7, None, day(1), day(2), 0.1),
                (8, 1, None, day(2), 0.1),
                (9, 50, day(1), day(2), 0.1),
                (10, 7, date(1900, 1, 1), day(10), -0.1),
            ],
        ),
        (inputs.REGISTRY, _registry_rows()),
        (inputs.RUN_METRICS, _run_metric_rows()),
        (inputs.DEPLOYMENTS, _deployment_rows()),
        (inputs.CALLS, _api_call_rows()),
        (inputs.ISSUED_FORECASTS, _issued_forecast_rows()),
        (
            SHIPMENTS,
            [
                (
                    1,
                    BASE_TIMESTAMP + timedelta(hours=9 * i),
                    1.0 + i % 6,
                    ("N", "n", None)[i % 3],
                )
                for i in range(150)
            ]
            + [
                (2, BASE_TIMESTAMP, None, "N"),
                (None, BASE_TIMESTAMP, 1.0, "N"),
                (3, None, 1.0, "N"),
            ],
        ),
    )
}


def write_rows(path: Path, name: str, rows: list[tuple]) -> None:
    """Write ``rows`` to a single Parquet file using the schema of table ``name``."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[sql_type])
            for column, sql_type in TABLES[name][0].columns.items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write(output_dir: Path, **overrides: list[tuple] | None) -> str:
    """Write all tables to ``output_dir``. An override replaces a table's rows, or skips the table if None."""
    for name, (_, rows) in TABLES.items():
        if (rows := overrides.get(name, rows)) is not None:
            write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
