"""Filter conditions that can be evaluated in Spark or pushed down to the timing API."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql import functions as F

from chicane.functions.times import timestamp_lit

_COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


@dataclass(frozen=True)
class Condition:
    """A comparison of a column with a literal, such as ``Condition("speed", ">=", 315)``. Nulls never match."""

    name: str
    comparison: str
    value: int | float | str | datetime

    def __post_init__(self) -> None:
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"unknown comparison {self.comparison!r}; use one of {list(_COMPARISONS)}"
            )

    def as_column(self, column: Column | None = None) -> Column:
        """Return the condition as a boolean expression, using ``column`` instead of the named column if given."""
        value = (
            timestamp_lit(self.value)
            if isinstance(self.value, datetime)
            else F.lit(self.value)
        )
        return _COMPARISONS[self.comparison](
            F.col(self.name) if column is None else column, value
        )

    def as_query(self) -> str:
        text = (
            self.value.isoformat()
            if isinstance(self.value, datetime)
            else str(self.value)
        )
        return f"{self.name}{self.comparison}{quote(text, safe='')}"


def all_of(conditions: Iterable[Condition]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(
        operator.and_, (condition.as_column() for condition in conditions), F.lit(True)
    )
