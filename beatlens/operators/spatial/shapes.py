"""Convert polygon layers to edge tables, compute their metrics and dissolve them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.operators.joins import join_group_summary

ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
RING_KEY = ("polygon", "ring")
RING_WEST = "ring_west"
BOUNDS_AGGREGATES = {"min_x": F.min, "min_y": F.min, "max_x": F.max, "max_y": F.max}


def extract_edges(
    areas: DataFrame, keys: Sequence[str], shape_col: str = "shape"
) -> DataFrame:
    """Explode each area into one row per edge, indexed from 0 by ``polygon``, ``ring`` and ``edge``.

    Ring 0 is the shell. ``ring_west`` is the minimum x of the edge's ring.
    """
    polygons = areas.select(
        *keys, F.posexplode_outer(shape_col).alias("polygon", "rings")
    )
    edge_starts, edge_ends = (
        f"slice(corners, {start}, size(corners) - 1)" for start in (1, 2)
    )
    return (
        polygons.selectExpr("*", "posexplode(rings) AS (ring, corners)")
        .selectExpr(
            "*",
            f"array_min(corners)[0] AS {RING_WEST}",
            f"{edge_starts} AS a",
            f"{edge_ends} AS b",
        )
        .selectExpr("*", "posexplode(arrays_zip(a, b)) AS (edge, ends)")
        .selectExpr(
            "*",
            "ends.a[0] AS x1",
            "ends.a[1] AS y1",
            "ends.b[0] AS x2",
            "ends.b[1] AS y2",
        )
        .drop("rings", "corners", "a", "b", "ends")
    )


def describe_shapes(areas: DataFrame, shape_col: str = "shape") -> DataFrame:
    """Add each shape's number of ``polygons``, ``holes`` and ``vertices``."""
    rings = F.flatten(shape_col)
    return areas.withColumns(
        {
            "polygons": F.size(shape_col),
            "holes": F.size(rings) - F.size(shape_col),
            "vertices": F.size(F.flatten(rings)) - F.size(rings),
        }
    )


def orient_edges_upward(edges: DataFrame) -> DataFrame:
    """Orient every edge upwards, so that adjacent areas represent a shared edge identically."""
    is_upward = "y1 < y2 OR (y1 = y2 AND x1 <= x2)"
    swap_pairs = zip(ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[2:] + ENDPOINT_COLUMNS[:2])
    return edges.withColumns(
        {
            name: F.expr(f"if({is_upward}, {name}, {swapped})")
            for name, swapped in swap_pairs
        }
    )


def ring_sign(signed_area_col: str) -> Column:
    """Return the sign that makes shell sums positive and hole sums negative, for any winding order."""
    return F.signum(signed_area_col) * F.when(F.col("ring") == 0, 1).otherwise(-1)


def compute_polygon_metrics(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``area``, ``centroid_x``, ``centroid_y`` and bounds per shape, accounting for holes."""
    # The trapezoid formula loses less precision than the shoelace formula far from the origin.
    rings = edges.groupBy(*keys, *RING_KEY).agg(
        F.expr("sum((y2 - y1) * (x1 + x2)) / 2").alias("area"),
        F.expr("sum((y2 - y1) * (x1 * x1 + x1 * x2 + x2 * x2)) / 6").alias("moment_x"),
        F.expr("sum((x1 - x2) * (y1 * y1 + y1 * y2 + y2 * y2)) / 6").alias("moment_y"),
        *(
            agg_func(f"{name[-1]}1").alias(name)
            for name, agg_func in BOUNDS_AGGREGATES.items()
        ),
    )
    area, moment_x, moment_y = (
        F.sum(ring_sign("area") * F.col(name))
        for name in ("area", "moment_x", "moment_y")
    )
    return rings.groupBy(*keys).agg(
        area.alias("area"),
        F.try_divide(moment_x, area).alias("centroid_x"),
        F.try_divide(moment_y, area).alias("centroid_y"),
        *(agg_func(name).alias(name) for name, agg_func in BOUNDS_AGGREGATES.items()),
    )


def dissolve(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the boundary edges of each group's union, for use with ``Layer`` or ``build_hex_grid``.

    The areas must not overlap, and adjacent areas must have the same vertices along their shared
    border. Interior edges then occur twice and are dropped.
    """
    edge_counts = orient_edges_upward(edges).groupBy(*by, *ENDPOINT_COLUMNS).count()
    return edge_counts.filter("count = 1").drop("count")


def compute_dissolved_metrics(
    edges: DataFrame, boundary_edges: DataFrame, area_key: str, by: Sequence[str]
) -> DataFrame:
    """Compute each dissolved group's ``members`` count, ``area``, ``perimeter`` and bounding box.

    ``boundary_edges`` must be the result of calling ``dissolve`` on ``edges``.
    """
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    perimeters = boundary_edges.groupBy(*by).agg(F.sum(length).alias("perimeter"))
    group_metrics = (
        compute_polygon_metrics(edges, [*by, area_key])
        .groupBy(*by)
        .agg(
            F.count("*").alias("members"),
            F.sum("area").alias("area"),
            *(
                agg_func(name).alias(name)
                for name, agg_func in BOUNDS_AGGREGATES.items()
            ),
        )
    )
    return join_group_summary(group_metrics, perimeters, by)
