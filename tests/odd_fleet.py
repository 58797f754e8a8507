"""Synthetic test data for a small fleet, covering every data quality issue the schemas allow.

The data crosses a year boundary and ends around the default `as_of`. It is skewed: one station
accounts for about a third of the rows.
"""

import math
import random
from datetime import datetime, timedelta

from feedwarden.periods import DEFAULT_AS_OF
from feedwarden.schemas import METER, SCADA
from tests.builders import QUARTER_HOUR, make_reading

START = datetime(2024, 12, 31, 20)
NUM_SLOTS = (DEFAULT_AS_OF - START) // QUARTER_HOUR + 1

STATIONS = [
    ("SS00001", 'Fast, "Main" Yard\\', "SOLAR", 40.0),
    ("SS00002", "", "SOLAR", 20.0),
    ("SS00003", "  Padded\nannex ", "SOLAR", 0.0),
    ("SS00004", None, "SOLAR", 20.0),
    ("SS00005", "変電所 🔆 50%", "SOLAR", 20.0),
    ("SS00006", "No capacity", "SOLAR", math.nan),
    ("SS00007", "Misspelt", " solar", 20.0),
    ("SS00008", "Windy", "WIND", 20.0),
    ("SS00009", "Untyped", None, 20.0),
    ("SS00010", "Mirror", "WIND", None),
    ("SS00011", "Never reported", "HYDRO", 5.0),
    ("SS00012", "Never either", "SOLAR", math.inf),
]

# Slot ranges in which each station sends no readings. The first four stations are transitively
# linked by shared outages.
_OUTAGE_SLOTS = {
    "SS00002": [(20, 26), (60, 65)],
    "SS00003": [(20, 26), (60, 65), (100, 113), (150, 154)],
    "SS00004": [(100, 113), (150, 154), (243, 300)],
    "SS00005": [(20, 26), (150, 154), (244, 300)],
    "SS00006": [(20, 26), (130, 300)],
    "SS00007": [(0, 40), (237, 300)],
    "SS00009": [(70, 73), (240, 300)],
    "SS00099": [(10, 215)],
}
_EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -0.0,
    0.0,
    -1e-5,
    -0.002,
    1.015,
    -9999.0,
]
_EDGE_CASE_DELAYS = [
    0,
    300,
    301,
    3900,
    14_400,
    14_400.000001,
    90_000,
    -120,
    -14_400,
    -14_401,
]


def _generate_power(rng: random.Random, station: str, ts: datetime) -> float:
    if station in ("SS00008", "SS00009", "SS00099"):
        return 10 + 6 * math.sin((ts - START) / timedelta(hours=2)) + rng.random()
    solar_factor = math.sin((ts.hour + ts.minute / 60 - 5.5) / 13 * math.pi)
    return max(0.0, solar_factor * (16 + rng.random()))


def _generate_timestamps(
    rng: random.Random, station: str, source: str, slot: int
) -> list[datetime]:
    start = START + slot * QUARTER_HOUR
    if station == "SS00001":
        return [start + timedelta(seconds=224.999999 * i) for i in range(4)]
    if station == "SS00008" and source == METER:
        return [start + timedelta(seconds=rng.choice([450, 450, -7, 451]))]
    return [start]


def _generate_feed(rng: random.Random, station: str, source: str) -> list[tuple]:
    rows, remaining_repeats, value = [], 0, 0.0
    for slot in range(NUM_SLOTS + (2 if station == "SS00002" else 0)):
        if any(start <= slot < stop for start, stop in _OUTAGE_SLOTS.get(station, [])):
            continue
        is_miscalibrated = (
            source == METER and station[-1] in "1259" and slot // 70 in (1, 3)
        )
        for ts in _generate_timestamps(rng, station, source, slot):
            if remaining_repeats:
                remaining_repeats -= 1
            else:
                # Multiples of 1/64 sum exactly in floating point, so means do not depend on summation order.
                gain = 0.7 if is_miscalibrated else 1.0
                value = round(_generate_power(rng, station, ts) * gain * 64) / 64
                remaining_repeats = (
                    rng.choice([2, 3, 4, 9, 30]) if rng.random() < 0.04 else 0
                )
            num_deliveries = rng.choices([1, 2, 5], [95, 4, 1])[0]
            for delivery_index in range(num_deliveries):
                reported_value = value + rng.choice([0, 0, 0.5]) * bool(delivery_index)
                if rng.random() < 0.03:
                    reported_value = rng.choice(
                        _EDGE_CASE_VALUES
                        if num_deliveries == 1
                        else _EDGE_CASE_VALUES[:6]
                    )
                delay = (
                    rng.choice(_EDGE_CASE_DELAYS)
                    if rng.random() < 0.08
                    else rng.uniform(1, 200)
                )
                rows.append(
                    (station, ts, reported_value, source, ts + timedelta(seconds=delay))
                )
    return rows


def _generate_readings(rng: random.Random) -> list[tuple]:
    reporting_stations = [station for station, *_ in STATIONS[:9]] + ["SS00099"]
    rows = [
        row
        for s in reporting_stations
        for source in (SCADA, METER)
        for row in _generate_feed(rng, s, source)
    ]
    rows += [
        ("SS00010", *row[1:]) for row in rows if row[0] == "SS00008" and row[3] == SCADA
    ]
    rows += [
        ("SS00010", START + slot * QUARTER_HOUR, 3.0, METER, START) for slot in range(6)
    ]

    # Add many readings with the same timestamp, forming two runs of repeated values.
    # Also add runs of zeros before and after a nonzero run.
    burst_ts = DEFAULT_AS_OF - 3 * QUARTER_HOUR
    extra_rows = [
        ("SS00003", burst_ts, 2.0 + i // 20, SCADA, burst_ts) for i in range(40)
    ]
    for source, values in (
        ("PSS_GRID_RTU", (0.0, 7.0)),
        ("PSS_MANUAL_LOG", (7.0, -0.0)),
    ):
        for slot in range(10):
            ts = DEFAULT_AS_OF - (10 - slot) * QUARTER_HOUR
            extra_rows.append(("SS00008", ts, values[slot // 5], source, ts))

    for row in rng.sample(rows, 120):
        field_index, value = rng.choice(
            [
                (0, None),
                (0, "ss00002"),
                (0, "SS00002 "),
                (1, None),
                (3, None),
                (3, SCADA + " "),
            ]
        )
        rows.append((*row[:field_index], value, *row[field_index + 1 :]))
    rng.shuffle(rows)
    return [make_reading(*row) for row in rows + extra_rows]


def _generate_contact(rng: random.Random) -> tuple:
    station = rng.choice(
        [*(s for s, *_ in STATIONS[2:11]), " ss00004 ", "SS00099", "", None]
    )
    email = rng.choice(
        [
            *(
                "desk@one.example",
                " Desk@One.example ",
                "lead@two.example",
                "émile@two.example",
            ),
            *(
                "",
                " ",
                None,
                "to be named",
                "a@x.example; b@x.example",
                'x"y@z.example\n',
                "@",
            ),
        ]
    )
    return station, rng.choice([1, 1, 2, 3, 4, 9, 0, None]), email


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    hours_ago = [DEFAULT_AS_OF - timedelta(hours=hours) for hours in range(6)]
    status_log = [
        (station, level, START + (start - 1) * QUARTER_HOUR, rng.choice(hours_ago))
        for station, outages in _OUTAGE_SLOTS.items()
        for start, _ in outages
        for level in rng.choice([(1,), (1, 1, 2), (4, 1)])
    ]
    status_log += [
        ("SS00011", 5, None, hours_ago[1]),
        ("SS00012", 1, None, hours_ago[1]),
    ]
    status_log += [
        ("SS00012", 1, START, hours_ago[1]),
        ("SS00001", 1, START + QUARTER_HOUR, hours_ago[2]),
    ]
    edits = [
        (
            edit_id,
            rng.choice(hours_ago),
            rng.choice(["add", "remove", "ADD", None]),
            *_generate_contact(rng),
        )
        for edit_id in range(400)
    ]
    verdicts = ["healthy", "frozen", "dropout", None]
    inspected_station_days = [
        (station, day) for station, *_ in STATIONS for day in (0, 0, 1, 1)
    ]
    return {
        "readings": _generate_readings(rng),
        "stations": STATIONS,
        "contacts": [_generate_contact(rng) for _ in range(120)],
        "contact_edits": edits + edits[:30],
        "status_log": status_log,
        "feed_inspections": [
            (
                inspection_id,
                station,
                SCADA,
                (START + timedelta(days=day)).date(),
                rng.choice(verdicts),
            )
            for inspection_id, (station, day) in enumerate(inspected_station_days)
        ],
        # Level 3 has a higher threshold than level 4, so it never applies.
        "escalation_levels": [(5, 1000), (1, 60), (3, 200), (2, 95), (4, 180)],
        "diff_rules": [
            *(
                (15.0, hours, aggregate)
                for hours in (0, 2, 9)
                for aggregate in ("median", "max", "min")
            ),
            *(
                (16.5, 3, aggregate)
                for aggregate in ("mean", "sum", "std", "var", "count", "Median")
            ),
            *[(-5.0, 3, "count"), (29.0, 3, "max"), (29.0, 3, "max"), (1.0, -1, "max")],
        ],
        "repeat_rules": [(1, 1), (2, 2), (2, 2), (3, 4), (4, 4), (9, 3), (900, 500)],
    }
