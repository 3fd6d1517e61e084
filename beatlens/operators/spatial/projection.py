"""WGS84 degrees (EPSG:4326) to and from British National Grid metres (EPSG:27700).

The formulas are those of the national mapping agency's *Guide to coordinate systems in Great
Britain*. The Helmert datum shift is good to a few metres. Everything runs as generated JVM code:
each stage below is one projection whose named results later stages reuse.
"""

import math
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from beatlens.functions.columns import quote_names
from beatlens.operators.spatial.shapes import RING_WEST


class Ellipsoid(NamedTuple):
    major: float
    minor: float

    @property
    def eccentricity_squared(self) -> float:
        return 1 - (self.minor / self.major) ** 2


WGS84 = Ellipsoid(6378137.0, 6356752.314245)
AIRY = Ellipsoid(6377563.396, 6356256.909)

# The position-vector Helmert transformation from WGS84 to OSGB36.
HELMERT_TRANSLATION_METRES = (-446.448, 125.157, -542.060)
HELMERT_ROTATION_ARCSECONDS = (-0.1502, -0.2470, -0.8421)
HELMERT_SCALE_PPM = 20.4894

# The grid's transverse Mercator projection, and the degrees within which it is used.
ORIGIN_LATITUDE, ORIGIN_LONGITUDE = 49, -2
CENTRAL_MERIDIAN_SCALE = 0.9996012717
FALSE_EASTING, FALSE_NORTHING = 400_000, -100_000
LONGITUDE_RANGE = (-9, 2)
LATITUDE_RANGE = (49, 61)

DEGREES = ("longitude", "latitude")
METRES = ("x", "y")

Stage = Mapping[str, str]


def project(
    df: DataFrame, degrees: Sequence[str] = DEGREES, into: Sequence[str] = METRES
) -> DataFrame:
    """Add the easting and northing of each point. Both are null outside the grid's range."""
    longitude, latitude = (f"`{name}`" for name in degrees)
    in_range = (
        f"{longitude} BETWEEN {LONGITUDE_RANGE[0]} AND {LONGITUDE_RANGE[1]} AND "
        f"{latitude} BETWEEN {LATITUDE_RANGE[0]} AND {LATITUDE_RANGE[1]}"
    )
    stages = [
        {
            "_lon": f"radians({longitude})",
            "_lat": f"if({in_range}, radians({latitude}), NULL)",
        },
        *_datum_transform_stages(WGS84, AIRY, direction=1),
        *_curvature_stages(),
        {
            "_w": f"(_lon - radians({ORIGIN_LONGITUDE})) * _cos",
            "_arc": _meridian_arc_sql(),
        },
    ]
    easting = f"""{FALSE_EASTING} + _nu * _w * (1 + _w * _w * ((1 + _eta2 - _t2) / 6
        + _w * _w * (5 - 18 * _t2 + _t2 * _t2 + 14 * _eta2 - 58 * _t2 * _eta2) / 120))"""
    northing = f"""{FALSE_NORTHING} + _arc + _nu * _t * _w * _w * (0.5 + _w * _w
        * ((5 - _t2 + 9 * _eta2) / 24 + _w * _w * (61 - 58 * _t2 + _t2 * _t2) / 720))"""
    return _evaluate_stages(df, stages, dict(zip(into, (easting, northing))))


def unproject(
    df: DataFrame, metres: Sequence[str] = METRES, into: Sequence[str] = DEGREES
) -> DataFrame:
    """Add the longitude and latitude of each grid position, undoing ``project`` to a centimetre."""
    east = f"(`{metres[0]}` - {FALSE_EASTING})"
    north = f"(`{metres[1]}` - ({FALSE_NORTHING}))"
    radius = AIRY.major * CENTRAL_MERIDIAN_SCALE
    approach_footpoint = {
        "_lat": f"_lat + ({north} - {_meridian_arc_sql()}) / {radius}"
    }
    stages = [
        {"_lat": f"radians({ORIGIN_LATITUDE}) + {north} / {radius}"},
        *[approach_footpoint] * 3,
        *_curvature_stages(),
        {"_w": f"{east} / _nu"},
        {
            "_lat": """_lat - _t * (1 + _eta2) * _w * _w * (0.5 - _w * _w
                * ((5 + 3 * _t2 + _eta2 - 9 * _t2 * _eta2) / 24
                   - _w * _w * (61 + 90 * _t2 + 45 * _t2 * _t2) / 720))""",
            "_lon": f"""radians({ORIGIN_LONGITUDE}) + _w / _cos * (1 - _w * _w
                * ((1 + _eta2 + 2 * _t2) / 6 - _w * _w * ((5 + 28 * _t2 + 24 * _t2 * _t2) / 120
                   - _w * _w * (61 + _t2 * (662 + _t2 * (1320 + 720 * _t2))) / 5040)))""",
        },
        *_datum_transform_stages(AIRY, WGS84, direction=-1),
    ]
    return _evaluate_stages(
        df, stages, dict(zip(into, ("degrees(_lon)", "degrees(_lat)")))
    )


def project_edges(edges: DataFrame) -> DataFrame:
    """Convert a polygon layer to metres, vertex by vertex."""
    for end in (("x1", "y1"), ("x2", "y2")):
        edges = project(edges, end, end)
    return edges.drop(RING_WEST)


def _datum_transform_stages(
    source: Ellipsoid, target: Ellipsoid, direction: int
) -> list[Stage]:
    """Move ``_lon`` and ``_lat`` between ellipsoids, by way of earth-centred coordinates."""
    tx, ty, tz = (direction * metres for metres in HELMERT_TRANSLATION_METRES)
    rx, ry, rz = (
        direction * math.radians(seconds / 3600)
        for seconds in HELMERT_ROTATION_ARCSECONDS
    )
    scale = 1 + direction * HELMERT_SCALE_PPM / 1e6
    eccentricity2 = source.eccentricity_squared
    major, minor = target
    focal = major**2 - minor**2
    return [
        {"_sin": "sin(_lat)", "_cos": "cos(_lat)"},
        {"_nu": f"{source.major} / sqrt(1 - {eccentricity2} * _sin * _sin)"},
        {
            "_x": "_nu * _cos * cos(_lon)",
            "_y": "_nu * _cos * sin(_lon)",
            "_z": f"_nu * _sin * {1 - eccentricity2}",
        },
        {
            "_x": f"{tx} + {scale} * _x - ({rz}) * _y + ({ry}) * _z",
            "_y": f"{ty} + ({rz}) * _x + {scale} * _y - ({rx}) * _z",
            "_z": f"{tz} - ({ry}) * _x + ({rx}) * _y + {scale} * _z",
        },
        # Bowring's (1976) closed form for latitude, exact to micrometres near the surface.
        {"_p": "sqrt(_x * _x + _y * _y)", "_v": f"_z * {major / minor}"},
        {"_cube": "(_p * _p + _v * _v) * sqrt(_p * _p + _v * _v)"},
        {
            "_lon": "atan2(_y, _x)",
            "_lat": f"""atan2(_z + {focal / minor} * _v * _v * _v / _cube,
                              _p - {focal / major} * _p * _p * _p / _cube)""",
        },
    ]


def _curvature_stages() -> list[Stage]:
    """The terms at ``_lat`` that the projection's series share in both directions."""
    eccentricity2 = AIRY.eccentricity_squared
    return [
        {"_sin": "sin(_lat)", "_cos": "cos(_lat)"},
        {
            "_nu": f"{AIRY.major * CENTRAL_MERIDIAN_SCALE} / sqrt(1 - {eccentricity2} * _sin * _sin)",
            "_eta2": f"{eccentricity2 / (1 - eccentricity2)} * _cos * _cos",
            "_t": "_sin / _cos",
            "_t2": "_sin * _sin / (_cos * _cos)",
        },
    ]


def _meridian_arc_sql() -> str:
    """The scaled distance along the meridian from the grid's origin to ``_lat``."""
    n = (AIRY.major - AIRY.minor) / (AIRY.major + AIRY.minor)
    span, middle = (f"(_lat {sign} radians({ORIGIN_LATITUDE}))" for sign in "-+")
    return f"""({AIRY.minor * CENTRAL_MERIDIAN_SCALE} * ({1 + n + 5 / 4 * n**2 + 5 / 4 * n**3} * {span}
        - {3 * n + 3 * n**2 + 21 / 8 * n**3} * sin({span}) * cos({middle})
        + {15 / 8 * (n**2 + n**3)} * sin(2 * {span}) * cos(2 * {middle})
        - {35 / 24 * n**3} * sin(3 * {span}) * cos(3 * {middle})))"""


def _evaluate_stages(
    df: DataFrame, stages: Sequence[Stage], results: Stage
) -> DataFrame:
    """Work through the stages, and emit the results from a generator as ``computed_once`` does."""
    columns, kept = df.columns, [name for name in df.columns if name not in results]
    for stage in stages:
        columns = [name for name in columns if name not in stage]
        df = df.selectExpr(*quote_names(columns), *_stage_to_sql(stage))
        columns += stage
    outputs = ", ".join(_stage_to_sql(results))
    return df.selectExpr(*quote_names(kept), f"inline(array(struct({outputs})))")


def _stage_to_sql(stage: Stage) -> list[str]:
    """The stage as SQL, with fractional literals marked as doubles rather than decimals."""
    fraction = re.compile(r"(?<![\w`])\d+\.\d+(e[+-]?\d+)?")
    return [
        fraction.sub(r"\g<0>D", formula) + f" AS `{name}`"
        for name, formula in stage.items()
    ]
