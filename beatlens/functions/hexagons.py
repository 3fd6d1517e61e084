"""Arithmetic on a grid of pointy-topped hexagons, keyed by axial coordinates ``(q, r)``.

``size`` is the distance between neighbouring centres. Cell (0, 0) is centred on the origin, so
cell keys are stable across datasets and study areas.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlens.functions.columns import ColumnLike, as_column

Size = float | Column

# In units of the cell size.
ROW_SPACING = math.sqrt(3) / 2
CORNER_RADIUS = 1 / math.sqrt(3)


def cell_centre(
    size: Size, q: ColumnLike = "q", r: ColumnLike = "r"
) -> tuple[Column, Column]:
    """Return the x and y coordinates of a cell's centre."""
    q, r = as_column(q), as_column(r)
    return (q + r / 2) * size, r * ROW_SPACING * size


def point_to_cell(size: Size, x: ColumnLike = "x", y: ColumnLike = "y") -> Column:
    """Return a struct with the nearest cell's ``q`` and ``r``; ties go to the lowest q, then r."""
    x, y = as_column(x), as_column(y)

    def find_nearest_in_row(r: Column) -> Column:
        q = F.ceil(x / size - r / 2 - 0.5)
        centre_x, centre_y = cell_centre(size, q, r)
        dx, dy = x - centre_x, y - centre_y
        return F.struct(
            (dx * dx + dy * dy).alias("squared_distance"),
            q.cast("int").alias("q"),
            r.cast("int").alias("r"),
        )

    row_below = F.floor(y / size / ROW_SPACING)
    return F.least(find_nearest_in_row(row_below), find_nearest_in_row(row_below + 1))


def offsets_within(distance: float) -> list[tuple[int, int]]:
    """Return the axial offsets of cells whose centres are at most ``distance`` cell sizes away."""
    max_offset = math.ceil(distance / ROW_SPACING)
    steps = range(-max_offset, max_offset + 1)
    return [
        (q, r)
        for q in steps
        for r in steps
        if q * q + q * r + r * r <= distance * distance
    ]


def explode_offsets(offsets: Iterable[tuple[int, int]]) -> Column:
    """Generate one row per offset, with columns ``step_q`` and ``step_r``."""
    structs = ", ".join(
        f"named_struct('step_q', {q}, 'step_r', {r})" for q, r in offsets
    )
    return F.expr(f"inline(array({structs}))")
