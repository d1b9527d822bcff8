"""Small input tables covering edge cases. All names, values and malformed strings are synthetic.

One hot key accounts for a third of each table and has duplicate dates, so a low task row limit
exercises both the in-memory and the sliced code paths.
"""

import random
from datetime import timedelta

from demandloom.schema import COVARIATES, NUMERIC_COLUMNS
from tests.support import at, day, write_tables

HOT_KEY = ("hub", "Compute")
SERIES = [
    ("north", "Compute"),
    ("north", "compute"),
    (" north", "Compute"),
    ('a, "b"\\', "Compute"),
    ("two\r\nlines\r", "Storage"),
    ("𠮷", "Vidéo"),
    ("ｶ", "Vidéo"),
    ("NA", "Storage"),
    ("", "Storage"),
    (None, "Compute"),
    ("north", None),
]
N_DAYS = 45

_NON_FINITE_VALUES = [None, None, float("nan"), float("inf"), float("-inf")]
_INVALID_NUMBERS = [
    None,
    "",
    "NA",
    "nan",
    " NA",
    *"1,000 5% 1d 0x1p3 inf 1e999 １２ .".split(),
]
_INVALID_DATES = [
    None,
    "N/A",
    "2024-02-30",
    "01/05/2024",
    " 2024-01-05",
    "2024-01-05\n",
    "9999-12-31",
]


def write_edge_case_tables(output_dir, seed=0):
    """Write the edge-case tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    history = [
        {"record_id": 7 * n, **row} for n, row in enumerate(_generate_records(rng, -30))
    ]
    return write_tables(
        output_dir,
        demand_history=history,
        demand_feed=_generate_feed(rng),
        demand_corrections=_generate_corrections(rng, history),
        usage_readings=_generate_readings(rng),
        region_directory=[
            *[
                (region, "Upland")
                for region in ("hub", "north", " north", 'a, "b"\\', "unused")
            ],
            ("ｶ", "Coast"),
            ("𠮷", None),
        ],
        service_rates=[
            (1, "Compute", day(-20), 0.9),
            (2, "Compute", day(-20), 0.09),
            (3, "Compute", day(-5), None),
            (4, "Compute", day(3), 0.08),
            (5, "Storage", day(0), 0.02),
            (6, "Storage", day(0), float("nan")),
        ],
    )


def _generate_records(rng, first_day):
    series_days = [
        (series, n) for series in SERIES for n in range(N_DAYS) if rng.random() > 0.08
    ]
    series_days += [
        (HOT_KEY, rng.choice([3, rng.randrange(N_DAYS)]))
        for _ in range(len(series_days) // 2)
    ]
    rows = [_generate_record(rng, series, first_day + n) for series, n in series_days]
    rows += [
        {**_generate_record(rng, ("mute", "Queue"), n), "demand_units": None}
        for n in (0, 1, 5)
    ]
    rows += [
        {**_generate_record(rng, ("stuck", "Queue"), n), "demand_units": 0.1}
        for n in range(-9, 9)
    ]
    rows.append(_generate_record(rng, ("once", "Queue"), first_day - 364))
    rows += rng.sample(rows, 25)
    rng.shuffle(rows)
    return rows


def _generate_record(rng, series, day_offset):
    base_demand = rng.gauss(60 if day_offset % 7 > 4 else 100, 10)
    metrics = {
        "demand_units": round(
            rng.choice([base_demand] * 25 + [100.0] * 6 + [0.0, -5.0, 900.0]), 2
        ),
        "capacity_allocated": rng.choice(
            [105.0] * 12 + [120.5, 90.0, 0.0, -1.0, 5000.0]
        ),
        "cost_usd": round(base_demand / 12, 2),
        "availability": rng.choice([99.95, 99.9, 99.5, 99.0, 100.0, 100.5, 97.0]),
        **{name: float(rng.randrange(4)) for name in COVARIATES},
    }
    missing_rate = 0.004 if series == HOT_KEY else 0.04
    missing_values = {
        name: rng.choice(_NON_FINITE_VALUES)
        for name in NUMERIC_COLUMNS
        if rng.random() < missing_rate
    }
    hours = rng.choice([0, 12, 23.9999999, 1e-9]) if series[0] == "north" else 0
    keys = dict(zip(["region", "service_type"], series))
    return {"date": at(day_offset, hours), **keys, **metrics, **missing_values}


def _generate_feed(rng):
    lines = []
    for n, row in enumerate(_generate_records(rng, 0)):
        event_ts = row["date"]
        date_strings = [f"{event_ts:%Y-%m-%d}"] * 30 + [
            f"{event_ts.year}-{event_ts.month}-{event_ts.day}"
        ] * 5
        delay = timedelta(hours=rng.choice([26, 30, 36, 36.01, 48, 49, 180, 900]))
        lines.append(
            {
                **row,
                **{name: _format_number(rng, row[name]) for name in NUMERIC_COLUMNS},
                "line_id": 3 * n - 100,
                "received_at": event_ts + delay,
                "date": rng.choice([*date_strings, rng.choice(_INVALID_DATES)]),
            }
        )
    signed_zero_lines = [
        {**lines[2], "date": "2024-01-09", "gdp_growth": text} for text in ("0", "-0.0")
    ]
    duplicates = lines[:2] * 75 + signed_zero_lines
    return lines + [
        {**line, "line_id": 10**12 + n} for n, line in enumerate(duplicates)
    ]


def _format_number(rng, number):
    if number is None or number - number != 0:
        return rng.choice(_INVALID_NUMBERS)
    return rng.choice(
        [repr(number)] * 20 + [f" {number}\t", f"{number:+.6e}", f"{number:g}"]
    )


def _generate_corrections(rng, history):
    changes = []
    for n in range(120):
        target = rng.choice(history[:60])
        replacement = _generate_record(
            rng, rng.choice([HOT_KEY, *SERIES[:2], SERIES[-1]]), rng.randrange(9)
        )
        changes.append(
            {
                **rng.choice(
                    [target, {**target, "demand_units": 55.5}, replacement, {}]
                ),
                "change_id": n,
                "record_id": target["record_id"] + rng.choice([0, 0, 0, 1]),
                "issued_at": at(20 + rng.randrange(5)),
                "change_type": rng.choice(
                    ["upsert"] * 6 + ["delete", "delete", "UPSERT", None]
                ),
            }
        )
    return changes + changes[:10]


def _generate_readings(rng):
    readings = []
    for n in range(700):
        series = rng.choice([HOT_KEY] * 6 + SERIES)
        read_at = at(29, rng.randrange(200) / 2 + rng.choice([0, 0, 0, 1e-6]))
        received_at = read_at + timedelta(
            hours=rng.choice([0.1] * 9 + [-200, 30, 48, 48.01])
        )
        demand = rng.choice([rng.gauss(100, 20)] * 40 + _NON_FINITE_VALUES)
        capacity = rng.choice([105.0] * 20 + [0.0, None])
        read_at = read_at if rng.random() > 0.02 else None
        readings.append((n, read_at, received_at, *series, demand, capacity))
    return readings + readings[:30] + readings[:1] * 100
