"""Build hexagonal grids over polygon layers and aggregate points by cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import evaluate_once, alias_columns
from beatlens.functions.hexagons import (
    CORNER_RADIUS,
    ROW_SPACING,
    point_to_cell,
    cell_centre,
)
from beatlens.operators.aggregation import count_by
from beatlens.operators.joins import zero_fill_counts, union_tables
from beatlens.operators.spatial.shapes import (
    ENDPOINT_COLUMNS,
    RING_KEY,
    orient_edges_upward,
    ring_sign,
)
from beatlens.runtime import materialize

CELL_KEY = ("q", "r")


def build_hex_grid(
    edges: DataFrame, cell_size: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the cells that intersect each group's areas: ``q``, ``r`` and centre ``x``, ``y``.

    Border cells are not clipped. Areas within a group must not overlap. Cost scales with the
    boundary and the interior cells rather than the bounding box. ``edges`` is read twice, so
    materialize it first if it is expensive to compute.
    """
    cells = _covering_cells(_scale_to_cell_units(edges, cell_size), by)
    x, y = cell_centre(cell_size)
    return cells.select(*by, *CELL_KEY, x.alias("x"), y.alias("y"))


def assign_hex_cell(points: DataFrame, cell_size: float) -> DataFrame:
    """Add the ``q`` and ``r`` of the cell containing each ``x``, ``y`` point, without a join."""
    with_cell = points.select("*", evaluate_once(_cell=point_to_cell(cell_size)))
    return with_cell.select("*", "_cell.q", "_cell.r").drop("_cell")


def count_points_per_cell(
    points: DataFrame,
    grid: DataFrame,
    cell_size: float,
    by: Sequence[str] = (),
    weight: str | None = None,
    into: str = "n",
) -> DataFrame:
    """Count the points for each row of ``grid``, including empty cells."""
    counts = count_by(
        assign_hex_cell(points, cell_size), [*by, *CELL_KEY], into, weight
    )
    return zero_fill_counts(counts, grid, [*by, *CELL_KEY])


def clip_grid(edges: DataFrame, area_key: str, cell_size: float) -> DataFrame:
    """Clip the grid to a set of non-overlapping areas and measure the clipped cells.

    Returns each clipped cell's ``inside_area``, ``centroid_x`` and ``centroid_y``.
    """
    edges = _scale_to_cell_units(edges, cell_size)
    cells = materialize(_covering_cells(edges, [area_key]))
    interior_cells = cells.filter("NOT on_border").select(
        *CELL_KEY, F.lit(ROW_SPACING).alias("size")
    )
    border_overlaps = _compute_ring_overlaps(cells.filter("on_border"), edges, area_key)
    clipped_area = F.greatest(F.sum("size"), F.lit(0.0))
    has_area = clipped_area > 1e-9
    centroid = [
        F.when(
            has_area,
            centre + cell_size * F.zeroifnull(F.sum(f"moment_{axis}")) / clipped_area,
        )
        for axis, centre in zip("xy", cell_centre(cell_size))
    ]
    return (
        union_tables(cells.select(*CELL_KEY), interior_cells, border_overlaps)
        .groupBy(*CELL_KEY)
        .agg(
            (clipped_area * cell_size**2).alias("inside_area"),
            centroid[0].alias("centroid_x"),
            centroid[1].alias("centroid_y"),
        )
    )


def _scale_to_cell_units(edges: DataFrame, cell_size: float) -> DataFrame:
    return edges.withColumns(
        {name: F.col(name) / cell_size for name in ENDPOINT_COLUMNS}
    )


def _covering_cells(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the unit cells that are crossed by an edge or whose centre is inside an area."""
    edges = orient_edges_upward(edges)
    crossed = _crossed_cells(edges, by).withColumn("on_border", F.lit(True))
    enclosed = _enclosed_cells(edges, by).withColumn("on_border", F.lit(False))
    return (
        union_tables(crossed, enclosed)
        .groupBy(*by, *CELL_KEY)
        .agg(F.max("on_border").alias("on_border"))
    )


def _enclosed_cells(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the cells whose centre is inside an area, using an even-odd scanline fill."""
    x1, y1, x2, y2 = map(F.col, ENDPOINT_COLUMNS)
    y = F.col("r") * ROW_SPACING
    scanlines = edges.withColumn(
        "r", _explode_range(y1 / ROW_SPACING - 1e-6, y2 / ROW_SPACING + 1e-6)
    )
    crossings = scanlines.filter((y1 <= y) & (y < y2)).select(
        *by,
        "r",
        (x1 + (x2 - x1) * (y - y1) / (y2 - y1) - F.col("r") / 2).alias("enter"),
    )
    scanline_window = Window.partitionBy(*by, "r").orderBy("enter")
    spans = crossings.withColumns(
        {
            "leave": F.lead("enter").over(scanline_window),
            "is_inside": F.row_number().over(scanline_window).bitwiseAND(1) == 1,
        }
    )
    q = _explode_range(F.col("enter"), F.col("leave"))
    return spans.filter("is_inside").select(*by, q.alias("q"), "r")


def _crossed_cells(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the cells each edge intersects by applying the separating axis test to nearby cells."""
    x1, y1, x2, y2 = map(F.col, ENDPOINT_COLUMNS)
    r = _explode_range(
        (y1 - CORNER_RADIUS) / ROW_SPACING, (y2 + CORNER_RADIUS) / ROW_SPACING
    )
    x, y = cell_centre(1.0)

    def interpolate_q(target_y: Column, fallback_x: Column) -> Column:
        fraction = F.try_divide(F.least(F.greatest(target_y, y1), y2) - y1, y2 - y1)
        return F.coalesce(x1 + (x2 - x1) * fraction, fallback_x) - F.col("r") / 2

    # Bounding q by the part of the edge within the row covers the horizontal axis test.
    q_bounds = interpolate_q(y - CORNER_RADIUS, x1), interpolate_q(
        y + CORNER_RADIUS, x2
    )
    q = _explode_range(F.least(*q_bounds) - 0.5, F.greatest(*q_bounds) + 0.5)
    candidates = edges.withColumn("r", r).withColumn("q", q)
    candidates = candidates.select(
        *by, *CELL_KEY, evaluate_once(x1=x1 - x, y1=y1 - y, x2=x2 - x, y2=y2 - y)
    )

    for normal_x in (0.5, -0.5):
        projections = normal_x * x1 + ROW_SPACING * y1, normal_x * x2 + ROW_SPACING * y2
        candidates = candidates.filter(
            (F.least(*projections) <= 0.5) & (F.greatest(*projections) >= -0.5)
        )
    dx, dy = F.abs(x2 - x1), y2 - y1
    half_width = F.greatest(dx * CORNER_RADIUS, (dx * CORNER_RADIUS + dy) / 2)
    return candidates.filter(F.abs(x1 * y2 - x2 * y1) <= half_width).select(
        *by, *CELL_KEY
    )


def _compute_ring_overlaps(
    cells: DataFrame, edges: DataFrame, area_key: str
) -> DataFrame:
    """Compute the signed overlap area and its moments about the cell centre, per ring and unit cell.

    A ring is the signed sum of the regions below its edges. A hexagon is the region above its lower
    sides minus the region above its upper sides. The overlap is therefore a signed sum of
    trapezoids, each between a hexagon side and a ring edge above it. Sides and edges are joined on
    vertical strips half a cell wide.
    """
    x1, y1, x2, y2 = map(F.col, ENDPOINT_COLUMNS)
    strips = F.explode(F.sequence(F.floor(2 * x1), F.floor(2 * x2)))
    edge_strips = edges.filter(x1 != x2).withColumn("strip", strips)
    x_sign, y_sign = F.col("east"), F.col("north")
    hex_sides = (
        cells.withColumn("east", F.explode(F.lit([-1, 1])))
        .withColumn("north", F.explode(F.lit([-1, 1])))
        .withColumn("strip", 2 * F.col("q") + F.col("r") + F.least(x_sign, F.lit(0)))
    )
    centre_x, centre_y = cell_centre(1.0)
    pairs = hex_sides.join(edge_strips, [area_key, "strip"]).withColumns(
        {
            "x1": x1 - centre_x,
            "y1": y1 - centre_y,
            "x2": x2 - centre_x,
            "y2": y2 - centre_y,
        }
    )

    def side_y_at(x: Column) -> Column:
        return y_sign * CORNER_RADIUS * (1 - x_sign * x)

    def height_at(x: Column) -> Column:
        return y1 + (y2 - y1) * F.try_divide(x - x1, x2 - x1) - side_y_at(x)

    def clamp_to_strip(x: Column) -> Column:
        return x_sign * F.least(F.greatest(x_sign * x, F.lit(0.0)), F.lit(0.5))

    a, b, height_a, height_b = map(F.col, ("a", "b", "height_a", "height_b"))
    intersection_x = a + (b - a) * F.try_divide(height_a, height_a - height_b)
    trapezoids = (
        pairs.withColumns({"a": clamp_to_strip(x1), "b": clamp_to_strip(x2)})
        .select("*", evaluate_once(height_a=height_at(a), height_b=height_at(b)))
        .filter((height_a > 0) | (height_b > 0))
        .withColumns(
            {
                "a": F.when(height_a < 0, intersection_x).otherwise(a),
                "b": F.when(height_b < 0, intersection_x).otherwise(b),
                "height_a": F.greatest(height_a, F.lit(0.0)),
                "height_b": F.greatest(height_b, F.lit(0.0)),
            }
        )
    )

    def integrate(value_a: Column | float, value_b: Column | float) -> Column:
        """Sum the signed integrals, from a to b, of trapezoid height times a linear function."""
        weighted = (2 * height_a + height_b) * value_a + (
            height_a + 2 * height_b
        ) * value_b
        return F.sum(-y_sign * (b - a) * weighted / 6)

    aggregates = {
        "size": integrate(1.0, 1.0),
        "moment_x": integrate(a, b),
        "moment_y": integrate(side_y_at(a) + height_a / 2, side_y_at(b) + height_b / 2),
    }
    rings = trapezoids.groupBy(*CELL_KEY, area_key, *RING_KEY).agg(
        *alias_columns(aggregates)
    )
    return rings.select(
        *CELL_KEY,
        *((ring_sign("size") * F.col(name)).alias(name) for name in aggregates),
    )


def _explode_range(low: Column, high: Column) -> Column:
    """Generate one row per integer from ``low`` to ``high`` inclusive; an empty range gives none."""
    first = F.ceil(low).cast("int")
    last = F.floor(high).cast("int")
    return F.explode(F.when(first <= last, F.sequence(first, last)))
