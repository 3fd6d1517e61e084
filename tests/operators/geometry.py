"""Synthetic shapes and slow, simple reference implementations for testing the Spark operators."""

import math
import random
from fractions import Fraction
from itertools import pairwise

from beatlens.operators.spatial.shapes import extract_edges
from beatlens.sources.geojson import SHAPE_TYPE
from tests.support import make_df


def make_ring(*vertices):
    return [[float(x), float(y)] for x, y in (*vertices, vertices[0])]


def make_box(west, south, east, north):
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_star_ring(
    rng: random.Random, x: float, y: float, radius: float, num_vertices: int = 14
):
    """Build a concave, star-shaped ring centred on (x, y) with a random winding order."""
    angle_step = rng.choice([-2, 2]) * math.pi / num_vertices
    radii = [radius * rng.uniform(0.35, 1) for _ in range(num_vertices)]
    return make_ring(
        *(
            (x + r * math.cos(k * angle_step), y + r * math.sin(k * angle_step))
            for k, r in enumerate(radii)
        )
    )


EDGE_CASE_AREAS = {
    "b ring": [
        [make_box(0, 0, 8, 8), make_box(1, 1, 3, 3), make_box(5, 5, 7, 7)[::-1]]
    ],
    "c enclave": [[make_box(1, 1, 3, 3)]],
    "a concave": [[make_ring((8, 0), (8, 8), (14, 8), (10, 4), (14, 0))]],
    "d islands": [
        [make_ring((14, 8), (14, 0), (10, 4))],
        [make_ring((-6, -2), (-3, -5), (-1, -1))],
    ],
}


def make_edges_df(areas: dict, key_col: str = "area"):
    return extract_edges(
        make_df(f"{key_col} string, shape {SHAPE_TYPE}", areas.items()), [key_col]
    )


def get_segments(shape):
    return [
        segment for polygon in shape for ring in polygon for segment in pairwise(ring)
    ]


def cross_product(a, b, c) -> Fraction:
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def is_on_segment(point, a, b) -> bool:
    in_bbox = all(min(a[i], b[i]) <= point[i] <= max(a[i], b[i]) for i in (0, 1))
    return in_bbox and cross_product(a, b, point) == 0


def holds(shape, point) -> bool:
    """Return whether the point is inside the shape or on its boundary, using winding numbers."""

    def encloses_point(ring) -> bool:
        offsets = [complex(x - point[0], y - point[1]) for x, y in ring]
        return (
            abs(
                sum(
                    math.atan2((b / a).imag, (b / a).real) for a, b in pairwise(offsets)
                )
            )
            > 1
        )

    return any(is_on_segment(point, *edge) for edge in get_segments(shape)) or any(
        encloses_point(shell) and not any(map(encloses_point, holes))
        for shell, *holes in shape
    )


def shapes_intersect(left, right) -> bool:
    return (
        any(holds(right, vertex) for vertex, _ in get_segments(left))
        or any(holds(left, vertex) for vertex, _ in get_segments(right))
        or any(
            cross_product(a, b, c) * cross_product(a, b, d) < 0
            and cross_product(c, d, a) * cross_product(c, d, b) < 0
            for a, b in get_segments(left)
            for c, d in get_segments(right)
        )
    )


def compute_cell_centre(q: int, r: int, size: float) -> tuple[float, float]:
    return size * (q + r / 2), size * r * math.sqrt(3) / 2


def make_hexagon(q: int, r: int, size: float):
    (x, y), radius = compute_cell_centre(q, r, size), size / math.sqrt(3)
    angles = [math.pi / 6 + k * math.pi / 3 for k in range(6)]
    return make_ring(
        *(
            (x + radius * math.cos(angle), y + radius * math.sin(angle))
            for angle in angles
        )
    )


def clip(ring, clip_ring):
    """Clip a ring to an anticlockwise convex ring using the Sutherland-Hodgman algorithm."""
    for a, b in pairwise(clip_ring):
        vertices = []
        for start, end in pairwise(ring):
            start_side, end_side = float(cross_product(a, b, start)), float(
                cross_product(a, b, end)
            )
            if start_side >= 0:
                vertices.append(start)
            if start_side * end_side < 0:
                vertices.append(
                    [
                        s + (e - s) * start_side / (start_side - end_side)
                        for s, e in zip(start, end)
                    ]
                )
        ring = vertices + vertices[:1]
    return ring


def compute_moments(ring) -> tuple[float, float, float]:
    """Return a ring's unsigned area and its first moments, independent of winding order."""
    terms = [
        (x1 * y2 - x2 * y1, x1 + x2, y1 + y2) for (x1, y1), (x2, y2) in pairwise(ring)
    ]
    signed_area = sum(cross for cross, _, _ in terms) / 2
    sign = math.copysign(1, signed_area)
    return abs(signed_area), *(
        sign * sum(term[0] * term[axis] for term in terms) / 6 for axis in (1, 2)
    )
