"""Spatial joins between two polygon layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatlens.operators.joins import union_tables
from beatlens.operators.spatial.containment import TILE, Layer, find_containing_areas
from beatlens.operators.spatial.shapes import ENDPOINT_COLUMNS


def find_intersecting_polygons(left: Layer, right: Layer) -> DataFrame:
    """Return the distinct key pairs of intersecting areas, including areas that only touch.

    Edge intersections are found with an equi-join on tiles. If two shapes intersect but their edges
    do not, one contains an entire shell of the other, so a point-in-polygon test on one vertex per
    shell is enough. The layers must come from ``extract_edges`` and use different key names.
    """
    tiling = min(left.tiling, right.tiling)
    left_edges = tiling.cover(left.edges).select(
        *TILE, *left.keys, F.struct(*ENDPOINT_COLUMNS).alias("a")
    )
    right_edges = tiling.cover(right.edges).select(
        *TILE, *right.keys, F.struct(*ENDPOINT_COLUMNS).alias("b")
    )
    candidates = left_edges.join(right_edges.hint("merge"), list(TILE))
    match_dfs = (
        candidates.filter(
            f"{_segment_intersection_sql('a', 'b')} AND {_segment_intersection_sql('b', 'a')}"
        ),
        find_containing_areas(_first_shell_vertices(left), right),
        find_containing_areas(_first_shell_vertices(right), left),
    )
    return union_tables(
        *(df.select(*left.keys, *right.keys) for df in match_dfs)
    ).distinct()


def _segment_intersection_sql(edge: str, other: str) -> str:
    """Build a SQL predicate that holds for both argument orders iff the two segments intersect."""

    def orientation_sql(endpoint: int) -> str:
        return f"""signum(({other}.x2 - {other}.x1) * ({edge}.y{endpoint} - {other}.y1)
                        - ({other}.y2 - {other}.y1) * ({edge}.x{endpoint} - {other}.x1))"""

    return f"""greatest({edge}.x1, {edge}.x2) >= least({other}.x1, {other}.x2)
        AND greatest({edge}.y1, {edge}.y2) >= least({other}.y1, {other}.y2)
        AND {orientation_sql(1)} * {orientation_sql(2)} <= 0"""


def _first_shell_vertices(layer: Layer) -> DataFrame:
    first_edges = layer.edges.filter("ring = 0 AND edge = 0")
    return first_edges.selectExpr(*layer.keys, "polygon AS shell", "x1 AS x", "y1 AS y")
