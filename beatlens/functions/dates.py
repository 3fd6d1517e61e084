"""Date arithmetic in UTC, independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Literal, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlens.functions.columns import ColumnLike, as_column

Grain = Literal["year", "quarter", "month", "week", "sunday_week"]

SECONDS_PER_DAY = 86_400
FISCAL_YEAR_FIRST_MONTH = 4
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
GRAIN_STEPS = {
    "year": "INTERVAL 1 YEAR",
    "quarter": "INTERVAL 3 MONTH",
    "month": "INTERVAL 1 MONTH",
    "week": "INTERVAL 7 DAY",
    "sunday_week": "INTERVAL 7 DAY",
}


def utc_date(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a literal, which allows predicate pushdown."""
    return F.lit(datetime.combine(day, time(), UTC))


def period_start(day: ColumnLike, grain: Grain) -> Column:
    """Truncate ``day`` to the start of its period. The ``week`` grain starts on Monday."""
    if grain not in GRAIN_STEPS:
        raise ValueError(
            f"unknown grain {grain!r}; expected one of {list(GRAIN_STEPS)}"
        )
    if grain == "sunday_week":
        return F.date_sub(F.next_day(day, "Sunday"), 7)
    return F.trunc(day, grain)


def periods_between(
    first: Column | date | None, last: Column | date, grain: Grain
) -> Column:
    """Return an array of period starts spanning two dates; null if the periods are out of order."""
    start, stop = (
        period_start(F.lit(day).cast("date"), grain) for day in (first, last)
    )
    return F.when(start <= stop, F.sequence(start, stop, F.expr(GRAIN_STEPS[grain])))


def fiscal_year_start(day: ColumnLike) -> Column:
    """Return 1 April of the April-to-March fiscal year containing ``day``."""
    offset = FISCAL_YEAR_FIRST_MONTH - 1
    return F.add_months(F.trunc(F.add_months(day, -offset), "year"), offset)


def shift_month(month: date, months: int) -> date:
    """Add ``months`` to ``month`` and return the first day of the resulting month."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + months, 12)
    return date(year, month_index + 1, 1)


def quarter_name(day: date, separator: str = "_") -> str:
    """Format a date as its year and calendar quarter, e.g. ``2022_q1``."""
    return f"{day.year}{separator}q{(day.month + 2) // 3}"


@dataclass(frozen=True)
class Period:
    """An inclusive range of whole months, each represented by its first day."""

    first_month: date
    last_month: date

    @classmethod
    def ending(cls, last_month: date, months: int) -> Self:
        """Create a period of ``months`` months ending with ``last_month``."""
        return cls(shift_month(last_month, 1 - months), last_month)

    @classmethod
    def quarter_of(cls, month: date) -> Self:
        """Return the calendar quarter containing ``month``."""
        return cls.ending(shift_month(month, -month.month % 3), 3)

    def shifted(self, months: int) -> Self:
        """Return a period of the same length, shifted forward by ``months``."""
        return self.ending(shift_month(self.last_month, months), self.months)

    @property
    def end(self) -> date:
        """The first day after the period."""
        return shift_month(self.last_month, 1)

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def months(self) -> int:
        first, last = self.first_month, self.last_month
        return (last.year - first.year) * 12 + last.month - first.month + 1

    @property
    def days(self) -> int:
        return (self.end - self.first_month).days

    @property
    def label(self) -> str:
        """Like ``April 2021 to March 2022``, ``January to March 2022`` or ``March 2022``."""
        first, last = self.first_month, self.last_month
        end_label = f"{MONTH_NAMES[last.month - 1]} {last.year}"
        if first == last:
            return end_label
        year_suffix = "" if first.year == last.year else f" {first.year}"
        return f"{MONTH_NAMES[first.month - 1]}{year_suffix} to {end_label}"

    def month_starts(self) -> list[date]:
        return [shift_month(self.first_month, offset) for offset in range(self.months)]

    def holds_day(self, day: ColumnLike) -> Column:
        return as_column(day).between(self.first_month, self.last_day)

    def holds_time(self, timestamp: ColumnLike) -> Column:
        ts = as_column(timestamp)
        return (ts >= utc_midnight(self.first_month)) & (ts < utc_midnight(self.end))

    def month_number(self, month_start: ColumnLike) -> Column:
        """Return the 1-based index of a month within the period."""
        return F.months_between(month_start, F.lit(self.first_month)) + 1
