"""Point-in-polygon joins that avoid shuffling or regrouping the points.

A polygon layer is first converted to an ``AreaIndex``, whose size depends on the geometry, not on
event volume. Most points are resolved with one hash lookup and a bit test; only those in boundary
tiles are tested against edges. The index size is measured at build time and the index is broadcast
if small enough, so even a location with a third of all rows causes no join skew.

Containment uses eastward ray casting with the even-odd rule: boundaries are included, holes are
excluded, and a point in several areas is assigned to the one with the lowest key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import is_true, quote_names
from beatlens.operators.aggregation import total
from beatlens.operators.joins import join_dimension
from beatlens.operators.spatial.shapes import (
    ENDPOINT_COLUMNS,
    RING_WEST,
    orient_edges_upward,
)
from beatlens.runtime import materialize

TILE = ("tile_x", "tile_y")
# An index strip is 64 consecutive tiles from west to east, so its tile bitmask fits in a bigint.
STRIP = ("strip_x", "tile_y")
STRIP_BITS = 6
LEADING_CANDIDATES = 6
# Pad edge extents by this fraction of a tile to allow for floating-point rounding.
TILE_MARGIN = 1e-4
# Upper bounds on Spark's hash table memory use per index component, excluding string data.
BYTES_PER_ROW = 128
BYTES_PER_KEY = 16
BYTES_PER_EDGE = 56


class Tiling(NamedTuple):
    """A rectangular grid whose tiles serve as join keys. Tile size affects speed, never results."""

    width: float
    height: float

    @classmethod
    def suited_to(cls, edges: DataFrame) -> Self:
        """Size tiles to the mean edge length, so that each ray is tested against few edges."""
        mean_length = (
            edges.agg(F.expr("avg(hypot(x2 - x1, y2 - y1))")).first()[0] or 1.0
        )
        return cls(mean_length, mean_length)

    def column(self, x: str) -> str:
        """Return SQL for the index of the tile column containing ``x``."""
        return _tile_index_sql(x, self.width)

    def row(self, y: str) -> str:
        """Return SQL for the index of the tile row containing ``y``."""
        return _tile_index_sql(y, self.height)

    def place(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Add each point's ``tile_x`` and ``tile_y``."""
        column_sql = self.column(f"`{x}`")
        row_sql = self.row(f"`{y}`")
        return points.selectExpr("*", f"{column_sql} AS tile_x", f"{row_sql} AS tile_y")

    def cover(self, edges: DataFrame, west: str = "least(x1, x2)") -> DataFrame:
        """Explode each edge to one row per tile in its bounding box; ``west`` can extend the box."""
        rows_sql = f"sequence({self.row('y1')}, {self.row('y2')})"
        columns_sql = (
            f"sequence({self.column(west)}, {self.column('greatest(x1, x2)')})"
        )
        edges_by_row = edges.selectExpr("*", f"explode({rows_sql}) AS tile_y")
        return edges_by_row.selectExpr("*", f"explode({columns_sql}) AS tile_x")


@dataclass(frozen=True)
class Layer:
    """Polygons stored as ``edges``. ``keys`` identify each area and are added to matched points."""

    edges: DataFrame
    keys: Sequence[str]
    tiling: Tiling

    @classmethod
    def of(cls, edges: DataFrame, keys: Sequence[str]) -> Self:
        """Create a layer with a tile size derived from its edges."""
        return cls(edges, keys, Tiling.suited_to(edges))


def find_containing_areas(locations: DataFrame, layer: Layer) -> DataFrame:
    """Join distinct rows with ``x`` and ``y`` columns to the keys of every containing area.

    Used for overlays, which need all the areas at a point. Each edge is replicated to the tiles
    from which a ray could intersect it, and both sides of the join are shuffled by tile.
    """
    edges = layer.edges
    if RING_WEST not in edges.columns:
        area_west = F.min(F.least("x1", "x2")).over(Window.partitionBy(*layer.keys))
        edges = edges.withColumn(RING_WEST, area_west)
    tiled_edges = layer.tiling.cover(orient_edges_upward(edges), west=RING_WEST)
    tiled_points = layer.tiling.place(locations, "x", "y")
    candidate_pairs = tiled_edges.join(tiled_points.hint("merge"), list(TILE))
    crossings = candidate_pairs.selectExpr(
        "*", f"{_ray_crosses_edge_sql('', 'x', 'y')} AS crosses"
    )
    return (
        crossings.filter("crosses IS NOT FALSE")
        .repartition("x", "y")
        .groupBy(*locations.columns, *layer.keys)
        .agg(F.expr("bool_or(crosses IS NULL) OR bit_xor(1) = 1").alias("is_held"))
        .filter("is_held")
        .drop("is_held")
    )


@dataclass(frozen=True)
class AreaIndex:
    """A spatial index: the output of ``build_strip_index`` and the metadata needed to join it."""

    strips: DataFrame
    tiling: Tiling
    size_bytes: int

    @classmethod
    def build(cls, layer: Layer) -> Self:
        return cls.of(materialize(build_strip_index(layer)), layer.tiling)

    @classmethod
    def of(cls, strips: DataFrame, tiling: Tiling) -> Self:
        """Create an index from strips that are already materialized."""
        return cls(strips, tiling, strips.agg(total("size")).first()[0])

    @property
    def keys(self) -> list[str]:
        return (
            self.strips.schema["_candidates"]
            .dataType.elementType["area"]
            .dataType.names
        )

    def look_up(
        self, points: DataFrame, x: str, y: str, into: Sequence[str]
    ) -> DataFrame:
        """Add the keys of each point's containing area as the columns named in ``into``."""
        tiled_points = self.tiling.place(points, x, y)
        tiled_points = tiled_points.selectExpr(
            "*", f"shiftright(tile_x, {STRIP_BITS}) AS strip_x"
        )
        with_candidates = join_dimension(
            tiled_points,
            self.strips.drop("size"),
            STRIP,
            measured_bytes=self.size_bytes,
        )
        input_cols = quote_names(points.columns)

        # Spark interprets lambdas, so resolve the common case first with a codegen fast path. Each
        # step ends in a generator, which stops Catalyst collapsing or re-evaluating projections.
        leading_candidates = (
            f"get(_candidates, {i})" for i in range(LEADING_CANDIDATES)
        )
        when_clauses = " ".join(
            f"WHEN {_has_tile_sql(f'{c}.inside')} THEN {c}.area"
            for c in leading_candidates
        )
        fast_path_sql = f"CASE WHEN {_has_tile_sql('_border')} THEN NULL {when_clauses} END AS _settled"
        unresolved_sql = "inline(array(struct(_settled, if(_settled IS NULL, _candidates, NULL) AS _open)))"
        ray_cast_sql = _contains_point_sql("_one.edges", *quote_names([x, y]))
        contains_sql = f"if({_has_tile_sql('_one.border')}, {ray_cast_sql}, {_has_tile_sql('_one.inside')})"
        area_sql = f"coalesce(_settled, get(filter(_open, _one -> {contains_sql}), 0).area) AS _area"
        return (
            with_candidates.selectExpr("*", fast_path_sql)
            .selectExpr(*input_cols, "tile_x", unresolved_sql)
            .selectExpr(*input_cols, area_sql)
            .selectExpr(
                *input_cols, f"inline(array(_area)) AS ({', '.join(quote_names(into))})"
            )
        )


def build_strip_index(layer: Layer) -> DataFrame:
    """Build one row per strip, with candidate areas sorted by key and an upper bound on ``size``.

    Each candidate has two bitmasks: ``border`` for tiles an edge may touch, and ``inside`` for the
    other tiles it covers. ``edges`` lists the edges that a ray from a border tile could intersect.
    """
    tiling, keys = layer.tiling, layer.keys
    edges_by_row = _explode_to_tile_rows(orient_edges_upward(layer.edges), tiling)
    # Repartition by tile row so that the window and both aggregations share one shuffle.
    num_partitions = edges_by_row.sparkSession.sparkContext.defaultParallelism
    band_west = F.min("west").over(Window.partitionBy("tile_y", *keys))
    strip_range = F.sequence(
        F.shiftright("band_west", STRIP_BITS), F.shiftright("east", STRIP_BITS)
    )
    mid_y = f"(tile_y + 0.5D) * {tiling.height}D"
    west_mask = _tiles_before_mask_sql("west")
    through_east_mask = _tiles_before_mask_sql("east + 1L")
    entries = (
        edges_by_row.repartition(num_partitions, "tile_y")
        .withColumn("band_west", band_west)
        .withColumn("strip_x", F.explode(strip_range))
        .groupBy(*STRIP, *keys)
        .agg(
            F.expr(f"bit_or({west_mask} ^ {through_east_mask}) AS border"),
            F.expr(
                f"bit_xor(if(y1 <= {mid_y} AND {mid_y} < y2, {west_mask}, 0)) AS inside"
            ),
            F.collect_list(F.struct(*ENDPOINT_COLUMNS)).alias("edges"),
        )
        .filter("(border | inside) != 0")
        .withColumn("edges", F.expr("if(border != 0, edges, array())"))
    )
    candidate = F.struct(F.struct(*keys).alias("area"), "border", "inside", "edges")
    return entries.groupBy(*STRIP).agg(
        F.sort_array(F.collect_list(candidate)).alias("_candidates"),
        F.bit_or("border").alias("_border"),
        F.sum(_estimate_row_bytes(keys) + BYTES_PER_EDGE * F.size("edges")).alias(
            "size"
        ),
    )


def assign_area(points: DataFrame, index: AreaIndex, x: str, y: str) -> DataFrame:
    """Add the keys of each point's containing area, or nulls if none. Preserves the row count."""
    return index.look_up(points, x, y, index.keys)


def geofence(
    points: DataFrame,
    index: AreaIndex,
    x: str,
    y: str,
    applies_to: Column | None = None,
) -> DataFrame:
    """Filter to points inside any area. Rows not matching ``applies_to`` are always kept."""
    should_check = F.lit(True) if applies_to is None else is_true(applies_to)
    area_cols = [f"_{key}" for key in index.keys]
    with_area = index.look_up(
        points.withColumn("_x", F.when(should_check, F.col(x))), "_x", y, area_cols
    )
    filtered = with_area.filter(~should_check | F.col(area_cols[0]).isNotNull())
    return filtered.selectExpr(*quote_names(points.columns))


def _explode_to_tile_rows(edges: DataFrame, tiling: Tiling) -> DataFrame:
    """Explode upward edges by ``tile_y``, adding their ``west`` and ``east`` tile in each row."""

    def interpolate_x_sql(grid_y: str, horizontal_fraction: int) -> str:
        fraction = f"coalesce(try_divide(({grid_y}) * {tiling.height}D - y1, y2 - y1), {horizontal_fraction})"
        return f"x1 + (x2 - x1) * least(greatest({fraction}, 0), 1)"

    x_bounds = f"{interpolate_x_sql(f'tile_y - {TILE_MARGIN}D', 0)}, {interpolate_x_sql(f'tile_y + {1 + TILE_MARGIN}D', 1)}"
    margin = TILE_MARGIN * tiling.width
    rows_sql = f"explode(sequence({tiling.row('y1')}, {tiling.row('y2')})) AS tile_y"
    return (
        edges.selectExpr("*", rows_sql)
        .selectExpr(
            "*",
            f"least({x_bounds}) - {margin}D low",
            f"greatest({x_bounds}) + {margin}D high",
        )
        .selectExpr(
            "*", f"{tiling.column('low')} AS west", f"{tiling.column('high')} AS east"
        )
    )


def _has_tile_sql(mask: str) -> str:
    """Return SQL that tests the ``tile_x`` bit of a strip's bitmask. Shifts wrap around at 64."""
    return f"(shiftright({mask}, tile_x) & 1) = 1"


def _tiles_before_mask_sql(tile_x: str) -> str:
    """Return SQL for the bitmask of a strip's tiles that lie west of ``tile_x``."""
    offset = f"({tile_x} - shiftleft(bigint(strip_x), {STRIP_BITS}))"
    return f"if({offset} >= {2**STRIP_BITS}, -1L, ~shiftleft(-1L, int(greatest({offset}, 0))))"


def _ray_crosses_edge_sql(edge_prefix: str, x: str, y: str) -> str:
    """Return SQL testing whether an eastward ray crosses an upward edge; null if it starts on it."""
    x1, y1, x2, y2 = (f"{edge_prefix}{name}" for name in ENDPOINT_COLUMNS)
    cross_product = f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"
    return f"""CASE
        WHEN {y} < {y1} OR {y} > {y2} OR {x} > greatest({x1}, {x2}) THEN false
        WHEN {x} < least({x1}, {x2}) OR {cross_product} > 0 THEN {y} < {y2}
        WHEN {cross_product} < 0 THEN false
        END"""


def _contains_point_sql(edges: str, x: str, y: str) -> str:
    """Return SQL applying the even-odd rule to an edge array. Boundary points count as inside."""
    toggle_parity_sql = (
        f"(_inside, _edge) -> _inside != {_ray_crosses_edge_sql('_edge.', x, y)}"
    )
    return f"coalesce(aggregate({edges}, false, {toggle_parity_sql}), true)"


def _tile_index_sql(coordinate: str, tile_size: float) -> str:
    """Return SQL for a coordinate's tile index; null for NaN or if it would overflow an int."""
    scaled = f"{coordinate} / {tile_size}D"
    return f"if(abs({scaled}) < {2**31 - 1}, int(floor({scaled})), NULL)"


def _estimate_row_bytes(keys: Sequence[str]) -> Column:
    return (
        BYTES_PER_ROW
        + BYTES_PER_KEY * len(keys)
        + F.octet_length(F.concat_ws("", *keys))
    )
