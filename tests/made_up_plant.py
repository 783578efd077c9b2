"""Edge-case test data for a small plant. All data is synthetic, including the corrupted CSV lines."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int64()
_REAL = pa.float64()
_TIME = pa.timestamp("us")


def _double_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, _REAL) for name in names]


SCHEMAS = {
    "readings": pa.schema(
        {
            "seq": _INT,
            "series_id": _TEXT,
            "datetime": _TIME,
            "mc": _TEXT,
            "cycle_counter": _INT,
            "date": pa.date32(),
            "current": _REAL,
        }
    ),
    "export_lines": pa.schema({"file_id": _INT, "line_no": _INT, "line_text": _TEXT}),
    "motor_settings": pa.schema(
        {
            "series_id": _TEXT,
            "sampling_sec": _REAL,
            "cycle_boundary": _TEXT,
            "inrush_mask_sec": _REAL,
            "spike": pa.struct(
                _double_fields("z_threshold", "pct_over_baseline", "min_duration_sec")
            ),
            "drift": pa.struct(
                [
                    *_double_fields("ewma_alpha", "cusum_k", "cusum_h"),
                    ("reset_on_shutdown", pa.bool_()),
                ]
            ),
            "risk_weights": pa.struct(
                _double_fields("spike", "drift", "shape", "model", "dropout")
            ),
        }
    ),
    "detector_notices": pa.schema(
        {
            "notice_id": _INT,
            "series_id": _TEXT,
            "cycle_counter": _INT,
            "datetime": _TIME,
            "detector_name": _TEXT,
            "severity": _TEXT,
            "details": _TEXT,
        }
    ),
    "cycle_requests": pa.schema(
        {"request_id": _INT, "series_id": _TEXT, "cycle_counter": _INT, "label": _TEXT}
    ),
    "inspections": pa.schema(
        {
            "inspection_id": _INT,
            "series_id": _TEXT,
            "cycle_counter": _INT,
            "inspected_at": _TIME,
            "faulty": pa.bool_(),
        }
    ),
}
SCHEMAS["reading_feed"] = SCHEMAS["readings"].insert(0, pa.field("arrival_no", _INT))

_START = datetime(2023, 12, 27, 23, 50)
_MACHINES = ["MC1", "MC1", "MC1", "mc1", " MC1 ", "", None, 'Süd, "2"']

# Each motor's cycles as (counter, reading count). "hot" is skewed: one cycle holds a third of all readings.
_MOTORS = {
    "hot": [
        *((counter, 40) for counter in range(1, 13)),
        (13, 1200),
        *((counter, 35) for counter in range(14, 28)),
    ],
    "wraps": [(counter % 7, 25 + counter) for counter in range(16)],
    'Ünï, "x" ': [
        (2**60 + counter, length)
        for counter, length in enumerate([30, 1, 2, 4, 5, 9, 10, 199, 200, 31])
    ],
    "": [(-3, 30), (None, 12), (-2, 33), (5, 29), (4, 30), (9, 31), (None, 1), (8, 35)],
    "one segment": [(1, 12)],
    "one reading": [(1, 1)],
}


def _generate_motor_readings(
    cycles: list[tuple[int | None, int]], rng: random.Random
) -> Iterator[tuple]:
    """Yield one motor's readings in sequence as (timestamp, machine, counter, current)."""
    timestamp, spike_remaining = _START, 0
    for counter, length in cycles:
        for index in range(length):
            edge_case_gap = rng.choice(
                [0, -7, 5, 29.999999, 30, 299.5, 300, 86_400, 86_400.000001]
            )
            timestamp += timedelta(
                seconds=edge_case_gap if rng.random() < 0.015 else rng.uniform(0.5, 0.8)
            )
            spike_remaining = 3 if rng.random() < 0.03 else max(0, spike_remaining - 1)
            current = (
                4
                + 9 * math.exp(-index / 2)
                + math.sin(index / 5)
                + rng.gauss(0, 0.3)
                + (0, 70, 40, 15)[spike_remaining]
            )
            if rng.random() < 0.02:
                current = rng.choice(
                    [None, math.nan, math.inf, -math.inf, -2.5, 0.0, 1000.0, 3276.7]
                )
            yield (
                None if rng.random() < 0.02 else timestamp,
                rng.choice(_MACHINES),
                None if rng.random() < 0.002 else counter,
                current,
            )


def _generate_readings(rng: random.Random) -> list[tuple]:
    def make_regular_series(
        currents: list[float | None], cycle_length: int
    ) -> list[tuple]:
        return [
            (_START + timedelta(seconds=i), "MC2", i // cycle_length, x)
            for i, x in enumerate(currents)
        ]

    series = {
        name: list(_generate_motor_readings(cycles, rng))
        for name, cycles in _MOTORS.items()
    }
    series["idle"] = make_regular_series([0.0] * 42, 6)
    series["flat"] = make_regular_series([3.3] * 47, 7)
    series["dead"] = make_regular_series([None, math.nan, None], 3)
    series["no clock"] = [
        (None, None, 1, 60.0 * (i % 14 > 11) * (i % 14 - 11)) for i in range(150)
    ]
    series["far future"] = [
        (datetime(9999, 12, 31, 0, i), "MC3", 1, 1.0 + i) for i in range(6)
    ]

    interleave_order = [name for name, rows in series.items() for _ in rows]
    rng.shuffle(interleave_order)
    seq = -500
    rows = []
    iterators = {name: iter(readings) for name, readings in series.items()}
    for name in interleave_order:
        seq += 10**15 if rng.random() < 0.004 else rng.randint(1, 3)
        timestamp, machine, counter, current = next(iterators[name])
        rows.append((seq, name, timestamp, machine, counter, _START.date(), current))
    return rows


def _generate_unreliable_feed(readings: list[tuple], rng: random.Random) -> list[tuple]:
    """Simulate a feed with late and duplicate readings. The first readings and one backlog arrive very late."""
    scheduled = []
    for i, reading in enumerate(readings):
        is_backlog = i < 15 or 900 <= i < 1_000
        delay = (
            2_000
            if is_backlog
            else rng.choice([3, 40, 3_000]) if rng.random() < 0.03 else 0
        )
        scheduled.append((i + delay, reading))
        if rng.random() < 0.03:
            scheduled.append(
                (
                    i + rng.choice([1, 2_500]),
                    (*reading[:-1], rng.choice([reading[-1], None, 99.0])),
                )
            )
    return [
        (3 * arrival, *reading)
        for arrival, (_, reading) in enumerate(
            sorted(scheduled, key=lambda pair: pair[0])
        )
    ]


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    def format_csv_field(value: object) -> str:
        return (
            ""
            if value is None
            else (
                '"' + value.replace('"', '""') + '"'
                if isinstance(value, str)
                else str(value)
            )
        )

    csv_rows = [
        [format_csv_field(value) for value in row]
        for row in _generate_motor_readings(_MOTORS["wraps"], rng)
    ]
    files = {
        -1: ["datetime,mc,cycle_counter,current", *(",".join(row) for row in csv_rows)],
        2: [
            None,
            "  ",
            'current,"cycle_counter",mc,datetime,note',
            *(",".join(row[::-1]) for row in csv_rows[:90]),
        ],
        3: ["datetime,mc,cycle_counter,date,current", *EDGE_CASE_LINES],
        4: [
            "Datetime,mc,cycle_counter,date,amps",
            "2024-01-01 00:00:00,MC1,1,2024-01-01,1",
        ],
        5: ["datetime,cycle_counter,current"],
        6: [None, ""],
    }
    rows = [
        (file_id, 3 * i - 4, line)
        for file_id, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rows + rng.sample(rows, 60) + rows[:1]


EDGE_CASE_LINES = [
    "2024-02-29 23:59:59.123456, padded ,17.0,2024-02-29, 3. ",
    '2024-02-30 00:00:00,"a, ""b""",17.5,2023-02-29,"3,75"',
    "2024-01-01T00:00:00,点検,+9223372036854775807,2024-1-1,1.5E+2,surplus,,",
    "2024-01-01 24:00:00,,9223372036854775808,0000-01-01,1e999",
    '2024-01-01 00:00:00.1234567,"",-4,,nan',
    " 2024-01-01 00:00:00.5 ,NA,1e3, 2024-01-01 ,inf",
    "datetime,mc,cycle_counter,date,current",
    "",
    "2024",
    '"2024-01-01 00:00:01",MC1,"3","2024-01-01",-.5',
    "2024-01-01 00:00:02,MC1,0x10,2024-01-01,1d",
    ",,,,",
]


def _motor_settings() -> list[tuple]:
    base_weights = (0.6, 0.3, 0.2, 0.1, 0.0)
    return [
        (
            "hot",
            0.25,
            "cycle_counter",
            3.0,
            (2.2, 0.1, 0.5),
            (0.002, 1.0, 8.0, False),
            base_weights,
        ),
        (
            "wraps",
            0.64,
            None,
            math.nan,
            (math.nan, math.inf, -1.0),
            (1.0, None, 3.0, None),
            (0.8, 0.4, 0.4, 0.4, None),
        ),
        (
            'Ünï, "x" ',
            1.0,
            "cycle_counter",
            -1.0,
            (1.0, -0.5, 2.5),
            (0.9999, 0.0, 0.001, True),
            (None,) * 5,
        ),
        (
            "",
            12.0,
            "cycle_counter",
            5.0,
            None,
            (1e-12, 0.5, 5.0, True),
            (math.nan, 0.3, 0.2, 0.1, 0.0),
        ),
        ("no clock", 1e-9, "cycle_counter", 5.0, (20.5, 0.2, 1e12), None, None),
        (
            "flat",
            0.0,
            "cycle_counter",
            5.0,
            (20.0, 0.2, 1.0),
            (0.0, 0.5, 5.0, True),
            (2.0, 0.1, 0.0, 0.0, 0.0),
        ),
        ("retired", None, "cycle_counter", 5.0, None, None, base_weights),
    ]


def _random_cycle_key(rng: random.Random) -> tuple[str | None, int | None]:
    return rng.choice(["hot", "hot", "wraps", "", "HOT", "flat", None]), rng.choice(
        [*range(16), 13, 99, None]
    )


def _random_timestamp(rng: random.Random, step_minutes: int) -> datetime | None:
    return (
        None
        if rng.random() < 0.1
        else _START + timedelta(minutes=step_minutes * rng.randint(0, 20))
    )


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    detector_names = ["heat", "", None]
    severities = ["info", "warn", "warn", "critical", "CRITICAL", "warn ", "", None]
    notices = [
        (
            i,
            *_random_cycle_key(rng),
            _random_timestamp(rng, 7),
            rng.choice(detector_names),
            rng.choice(severities),
            "{}",
        )
        for i in range(250)
    ]
    tables = {
        "readings": _generate_readings(rng),
        "export_lines": _generate_export_lines(rng),
        "motor_settings": _motor_settings(),
        "detector_notices": notices + rng.sample(notices, 60),
        "cycle_requests": [
            (i % 4, *_random_cycle_key(rng), rng.choice(["a", "", None]))
            for i in range(90)
        ],
        "inspections": [
            (
                i,
                *_random_cycle_key(rng),
                _random_timestamp(rng, 480),
                rng.choice([True, False, False, None]),
            )
            for i in range(160)
        ],
    }
    for table in tables.values():
        rng.shuffle(table)
    return tables | {
        "reading_feed": _generate_unreliable_feed(sorted(tables["readings"]), rng)
    }


def write_rows(name: str, rows: list[tuple], path: Path) -> None:
    schema = SCHEMAS[name]
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, empty: bool = False) -> str:
    for name, rows in generate_tables().items():
        write_rows(name, [] if empty else rows, folder / f"{name}.parquet")
    return str(folder)
