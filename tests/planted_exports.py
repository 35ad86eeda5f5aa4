"""Generate a synthetic season whose lap times follow a known formula that a correct model should predict well.

Lap time is the circuit's base time plus a driver offset, tyre degradation and a little noise. The data also has
duplicate rows, null durations, invalid timestamps, slow outliers, null compounds, and a compound seen only in the last race.
"""

from __future__ import annotations

import random
from itertools import product
from pathlib import Path

from tests.support import at, text_at, write_exports

SESSIONS = range(20)
DRIVERS = range(1, 7)
STINT_LAPS = 14
DEGRADATION_RATES = {
    "SOFT": 0.15,
    "MEDIUM": 0.08,
    "HARD": 0.03,
    "": 0.05,
    "TEST_UNKNOWN": 0.0,
    "PROTOTYPE": 0.1,
    None: 0.1,
}
TIRES = (
    "SOFT",
    "SOFT",
    "SOFT",
    "MEDIUM",
    "MEDIUM",
    "HARD",
    "HARD",
    "",
    "TEST_UNKNOWN",
    None,
)
SECONDS_PER_WEEK = 7 * 86_400


def write_synthetic_exports(folder: Path) -> str:
    rng = random.Random(3)
    session_keys = {
        session_index: 5_000_000_000 + session_index for session_index in SESSIONS
    }
    sessions = [
        {
            "session_key": session_keys[n],
            "meeting_key": n // 2,
            "circuit_key": n % 5,
            "date_start": text_at(n * SECONDS_PER_WEEK),
        }
        | {"session_type": "Race" if n % 2 else "Practice"}
        for n in SESSIONS
    ]
    laps, stints, pit_stops = [], [], []
    for session_index, driver, stint in product(SESSIONS, DRIVERS, (0, 1)):
        driver_keys = {
            "session_key": session_keys[session_index],
            "driver_number": driver,
        }
        compound = (
            "PROTOTYPE"
            if (session_index, driver) == (SESSIONS[-1], 1)
            else rng.choice(TIRES)
        )
        lap_start = stint * STINT_LAPS + 1
        lap_end = (stint + 1) * STINT_LAPS
        stints.append(
            driver_keys
            | {
                "stint_number": stint,
                "lap_start": lap_start,
                "lap_end": lap_end,
                "compound": compound,
            }
        )
        pit_stops.append(
            driver_keys
            | {
                "date": at(session_index * SECONDS_PER_WEEK + stint),
                "lap_number": lap_end - 1,
                "pit_duration": 2.5,
            }
        )
        for lap in range(lap_start, lap_end + 1):
            lap_time = (
                70
                + 9 * (session_index % 5)
                + 0.3 * driver
                + DEGRADATION_RATES[compound] * (lap - lap_start)
                + rng.uniform(0, 0.2)
            )
            row = driver_keys | {"lap_number": lap, "lap_duration": round(lap_time, 3)}
            anomaly = rng.choice(
                [
                    {"lap_duration": None},
                    {"lap_duration": 600.0},
                    {"date_start": "n/a"},
                    *[{}] * 60,
                ]
            )
            laps += [
                row
                | {"date_start": text_at(session_index * SECONDS_PER_WEEK + 110 * lap)}
                | anomaly
            ] * rng.choice([1, 1, 1, 2])
    return write_exports(
        folder, sessions=sessions, laps=laps, stints=stints, pit=pit_stops
    )
