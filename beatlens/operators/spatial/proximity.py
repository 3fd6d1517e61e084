"""Nearest-neighbour and distance joins between points with planar ``x`` and ``y`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import is_finite
from beatlens.operators.joins import join_dimension, union_tables
from beatlens.operators.ranking import deduplicate_by_key
from beatlens.runtime import materialize_with_metrics

MAX_CANDIDATES = 16
# The locations' extent is 2 ** GRID_BITS cells wide. Each pass splits a tile into 8 x 8 subtiles.
GRID_BITS, SPLIT_BITS = 48, 3
TILE = ["shift", "tile_x", "tile_y"]


def join_nearest_feature(points: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """Join each point to its nearest feature, adding the feature's columns and the ``distance``.

    The result is exact and there is no distance limit; ties are broken by the lowest ``key``.
    ``points`` is read twice, so materialize it first if it is expensive to compute.
    """
    attributes = [key, *features.drop(key, "x", "y").columns]
    pairs = find_nearest_candidates(
        points, deduplicate_by_key(_filter_finite_points(features), ["x", "y"], [key])
    )
    distance = F.sqrt(_squared_distance(F.col("x"), F.col("y"), F.col("other"))).alias(
        "distance"
    )
    best_match = F.min(
        F.struct(distance, *(F.col("other")[name].alias(name) for name in attributes))
    )
    nearest = (
        pairs.groupBy("x", "y").agg(best_match.alias("best")).select("x", "y", "best.*")
    )
    return join_dimension(points, nearest, ["x", "y"]).select(
        *points.columns, *attributes, "distance"
    )


def find_nearest_candidates(points: DataFrame, features: DataFrame) -> DataFrame:
    """Pair each distinct location with its candidate nearest features, in the ``other`` column.

    Starting from one tile covering all locations, each tile is pruned to the features that could be
    nearest somewhere in it, and is subdivided while more than ``MAX_CANDIDATES`` remain. This caps
    the candidates per location regardless of spatial skew, unless more are tied for nearest.
    """
    locations, extent = materialize_with_metrics(
        _filter_finite_points(points).select("x", "y").distinct(),
        x=F.min("x"),
        y=F.min("y"),
        size=F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y")),
    )
    candidates = features.selectExpr(
        "struct(*) AS other", "0L AS tile_x", "0L AS tile_y"
    )

    def assign_tiles(shifts: list[int]) -> DataFrame:
        scale = (2**GRID_BITS - 1) / (extent["size"] or 1.0)
        cells = {
            axis: F.floor((F.col(axis) - (extent[axis] or 0.0)) * scale)
            for axis in "xy"
        }
        return locations.withColumn("shift", F.explode(F.lit(shifts))).withColumns(
            {
                f"tile_{axis}": F.call_function(
                    "shiftright", cells[axis], F.col("shift")
                )
                for axis in cells
            }
        )

    resolved = {}
    for shift in range(GRID_BITS - SPLIT_BITS, -1, -SPLIT_BITS):
        pruned = _prune_candidates(
            _subdivide_tiles(candidates, shift), assign_tiles([shift])
        )
        pruned, metrics = materialize_with_metrics(
            pruned, crowded=F.count_if("crowded")
        )
        resolved[shift], candidates = pruned.filter("NOT crowded"), pruned.filter(
            "crowded"
        )
        if not metrics["crowded"]:
            break
    return (
        assign_tiles(list(resolved))
        .join(union_tables(*resolved.values()), TILE)
        .select("x", "y", "other")
    )


def find_neighbors_within_radius(
    points: DataFrame, keys: Sequence[str], radius: float, include_self: bool = True
) -> DataFrame:
    """Find all ordered pairs of points at most ``radius`` apart. Intended for evenly spread points.

    Returns the ``keys``, the neighbour's keys prefixed with ``neighbour_``, and the ``distance``.
    """
    valid_points = _filter_finite_points(points).select(*keys, "x", "y")
    neighbour_keys = {f"neighbour_{key}": F.col("other")[key] for key in keys}
    pairs = _join_within_radius(valid_points, valid_points, radius).withColumns(
        neighbour_keys
    )
    if not include_self:
        pairs = pairs.filter(F.struct(*keys) != F.struct(*neighbour_keys))
    return pairs.select(*keys, *neighbour_keys, "distance")


def _filter_finite_points(points: DataFrame) -> DataFrame:
    return points.filter(is_finite("x") & is_finite("y"))


def _squared_distance(x: Column, y: Column, other: Column) -> Column:
    dx, dy = x - other.x, y - other.y
    return dx * dx + dy * dy


def _subdivide_tiles(candidates: DataFrame, shift: int) -> DataFrame:
    """Replicate each tile's candidates to its subtiles."""
    subtiles = candidates.select(
        "other", F.lit(shift).alias("shift"), "tile_x", "tile_y"
    )
    for axis in ("tile_x", "tile_y"):
        start = F.shiftleft(axis, SPLIT_BITS)
        subtiles = subtiles.withColumn(
            axis, F.explode(F.sequence(start, start + 2**SPLIT_BITS - 1))
        )
    return subtiles


def _prune_candidates(candidates: DataFrame, locations: DataFrame) -> DataFrame:
    """Drop candidates that cannot be nearest anywhere in the bounding box of a tile's locations.

    A candidate is dropped if the one nearest the box's centre is closer throughout the box.
    """
    bounding_boxes = locations.groupBy(*TILE).agg(
        F.expr("(min(x) + max(x)) / 2 AS x"),
        F.expr("(min(y) + max(y)) / 2 AS y"),
        F.expr("max(x) - min(x) AS width"),
        F.expr("max(y) - min(y) AS height"),
    )
    tile_window = Window.partitionBy(*TILE)
    # The difference of two squared distances is linear in position, so its minimum is at a corner.
    # The tolerance factor prevents rounding error from dropping a tied feature.
    margin = "width * abs(other.x - best.x) + height * abs(other.y - best.y)"
    can_subdivide = F.expr("shift > 0 AND width + height > 0")
    return (
        candidates.join(bounding_boxes, TILE)
        .withColumn(
            "squared", _squared_distance(F.col("x"), F.col("y"), F.col("other"))
        )
        .withColumn(
            "best", F.min(F.struct("squared", "other.x", "other.y")).over(tile_window)
        )
        .filter(f"squared <= (best.squared + {margin}) * (1 + 1e-9D)")
        .withColumn(
            "crowded", can_subdivide & (F.count("*").over(tile_window) > MAX_CANDIDATES)
        )
        .select(*TILE, "other", "crowded")
    )


def _join_within_radius(
    points: DataFrame, other_points: DataFrame, radius: float
) -> DataFrame:
    """Join each point to the ``other`` rows within ``radius``, searching the 3 x 3 tiles around it."""
    # Slightly oversize the tiles so rounding error cannot drop pairs exactly one radius apart.
    tile_size = radius * (1 + 1e-9)
    tile_x = F.floor(F.col("x") / tile_size)
    tile_y = F.floor(F.col("y") / tile_size)
    replicated = (
        other_points.withColumn("other", F.struct(*other_points.columns))
        .withColumn("tile_x", F.explode(F.sequence(tile_x - 1, tile_x + 1)))
        .withColumn("tile_y", F.explode(F.sequence(tile_y - 1, tile_y + 1)))
        .select("tile_x", "tile_y", "other")
    )
    distance = F.sqrt(_squared_distance(F.col("x"), F.col("y"), F.col("other")))
    join_conditions = [
        tile_x == F.col("tile_x"),
        tile_y == F.col("tile_y"),
        distance <= radius,
    ]
    return points.join(replicated, join_conditions).select(
        *points.columns, "other", distance.alias("distance")
    )
