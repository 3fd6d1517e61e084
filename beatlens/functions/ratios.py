"""Ratios of counts, with exact comparisons that avoid floating-point error."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlens.functions.columns import ColumnLike, as_column

# The product of two counts overflows a bigint at about three billion rows.
WIDE_INTEGER = "decimal(38, 0)"


def as_fraction(number: float) -> Fraction:
    """Convert a decimal literal to an exact fraction, e.g. 0.05 to 1/20."""
    return Fraction(str(number))


def relative_change(current: ColumnLike, previous: ColumnLike) -> Column:
    """Return the change as a fraction of ``previous``, or null if ``previous`` is 0."""
    return F.try_divide(as_column(current) - as_column(previous), previous)


def rate_per(events: ColumnLike, population: ColumnLike, per: int = 1000) -> Column:
    """Return the number of events per ``per`` people, or null if the population is 0."""
    return F.try_divide(as_column(events) * float(per), population)


class Ratio(NamedTuple):
    """A numerator and denominator, stored separately so threshold checks use integer arithmetic."""

    part: ColumnLike
    whole: ColumnLike

    @property
    def value(self) -> Column:
        """The quotient; null if ``whole`` is 0."""
        return F.try_divide(as_column(self.part).cast("double"), self.whole)

    def exceeds(self, margin: float, over: "Ratio | None" = None) -> Column:
        """Check whether this ratio, minus ``over`` if given, is strictly greater than ``margin``.

        Returns null if either ratio is undefined.
        """
        threshold = as_fraction(margin)
        other = over or Ratio(F.lit(0), F.lit(1))
        part, whole, other_part, other_whole = (
            as_column(count).cast(WIDE_INTEGER) for count in (*self, *other)
        )
        denom = whole * other_whole
        diff = part * other_whole - other_part * whole
        return F.when(
            denom > 0, diff * threshold.denominator > denom * threshold.numerator
        )
