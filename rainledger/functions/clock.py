"""UTC calendar arithmetic on epoch milliseconds."""

import time
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_from_unix_date, lit, pmod, trunc

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# The minimum 64-bit value, used as a lower bound for all timestamps.
EARLIEST_MS = -(2**63)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity so that -1 ms falls on 1969-12-31."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return -floor_div(-value, divisor)


def utc_day(epoch_ms: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def utc_month(epoch_ms: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(epoch_ms), "month")


def week_of(day: Column) -> Column:
    """Return the Monday of a date's week, the partition key for tables updated by late-arriving rows."""
    return trunc(day, "week")


def utc_week(epoch_ms: Column) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return week_of(utc_day(epoch_ms))


def now_ms() -> int:
    """Return the current system time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC days from ``first_day`` to ``last_day``."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"a period cannot end on {self.last_day}, before its start on {self.first_day}"
            )

    @classmethod
    def fromisoformat(cls, text: str) -> "Period":
        """Parse a range such as ``2010-01-01/2010-03-31``, or a single date."""
        first, _, last = text.partition("/")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    @property
    def start_ms(self) -> int:
        """The inclusive start of the period in epoch milliseconds."""
        return midnight_ms(self.first_day)

    @property
    def end_ms(self) -> int:
        """The exclusive end of the period in epoch milliseconds."""
        return midnight_ms(self.last_day) + DAY_MS

    @property
    def day_count(self) -> int:
        """The number of days, including both endpoints."""
        return (self.last_day - self.first_day).days + 1

    def contains(self, epoch_ms: Column) -> Column:
        """Return whether a timestamp is within the period. Supports predicate pushdown."""
        return (epoch_ms >= self.start_ms) & (epoch_ms < self.end_ms)
