"""Motor-racing domain logic shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chicane.functions import ColumnOrName, to_column

# The numeric code of each tyre compound.
COMPOUND_CODES = {
    "SOFT": 1,
    "MEDIUM": 2,
    "HARD": 3,
    "INTERMEDIATE": 4,
    "WET": 5,
    "TEST_UNKNOWN": 6,
    "UNKNOWN": 7,
}
UNLISTED_COMPOUND = -1


def is_race() -> Column:
    """Return true for race sessions, including sprints."""
    return F.col("session_type") == "Race"


def is_main_race() -> Column:
    """Return true for a meeting's main race, excluding sprints."""
    return F.col("session_name") == "Race"


def compound_code(compound: ColumnOrName) -> Column:
    """Look up a compound's code by exact name. Null and unrecognised values map to ``UNLISTED_COMPOUND``."""
    codes = F.create_map(
        *(F.lit(part) for entry in COMPOUND_CODES.items() for part in entry)
    )
    return F.coalesce(
        F.try_element_at(codes, to_column(compound)), F.lit(UNLISTED_COMPOUND)
    )


def lap_start_time(
    lap_number: ColumnOrName, lap_start: ColumnOrName, session_start: ColumnOrName
) -> Column:
    """Return a lap's start time. Lap 1 has no timestamp in the timing data, so it uses the session start."""
    return F.when(to_column(lap_number) == 1, to_column(session_start)).otherwise(
        to_column(lap_start)
    )


def gap_seconds(gap: ColumnOrName) -> Column:
    """Parse a gap such as ``1.25`` as seconds; return null if it is not a plain number."""
    gap = to_column(gap)
    return F.when(gap.rlike(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"), gap.try_cast("double"))


def gap_laps(gap: ColumnOrName) -> Column:
    """Parse a gap such as ``+2 LAPS`` as a lap count; return null if it is not given in laps."""
    return F.regexp_extract(gap, r"\A\+([0-9]{1,4}) LAPS?\z", 1).try_cast("int")
