"""Density surfaces and hotspot statistics on the hexagonal grid."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import evaluate_once, is_finite, is_true
from beatlens.functions.distributions import normal_p_value
from beatlens.functions.hexagons import (
    CORNER_RADIUS,
    cell_centre,
    explode_offsets,
    offsets_within,
)
from beatlens.functions.text import ordinal
from beatlens.operators.joins import join_group_summary, zero_fill_counts
from beatlens.operators.ranking import deduplicate_by_key, top_per_group
from beatlens.operators.spatial.hexgrid import CELL_KEY, assign_hex_cell
from beatlens.operators.spatial.proximity import join_nearest_feature
from beatlens.operators.trends import SIGNIFICANCE_LEVEL
from beatlens.runtime import materialize

# The default kernel bandwidth and neighbourhood radius, in cell sizes.
NEIGHBOUR_RADIUS = 1.5


def kernel_density(
    points: DataFrame,
    grid: DataFrame,
    cell_size: float,
    bandwidth: float | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add the ``events`` count and the ``density`` at the cell centre to each row of ``grid``.

    The density is the unscaled quartic kernel, summed over exact point positions. Each point is
    exploded to the few cells in range, and contributions are partially aggregated before the
    shuffle. The ``by`` keys must exist in both tables. The grid may have additional keys, such as a
    region, whose groups then share the same points.
    """
    bandwidth = bandwidth or NEIGHBOUR_RADIUS * cell_size
    point_weight = F.lit(1) if weight is None else F.col(weight)
    binned_points = assign_hex_cell(
        points.filter(is_finite("x") & is_finite("y")), cell_size
    )
    offsets = explode_offsets(offsets_within(bandwidth / cell_size + CORNER_RADIUS))
    exploded = _apply_offsets(
        binned_points.select(
            *by, *CELL_KEY, "x", "y", point_weight.alias("mass"), offsets
        )
    )

    centre_x, centre_y = cell_centre(cell_size)
    dx = F.col("x") - centre_x
    dy = F.col("y") - centre_y
    kernel_term = F.greatest(1 - (dx * dx + dy * dy) / bandwidth**2, F.lit(0.0))
    cell_totals = exploded.groupBy(*by, *CELL_KEY).agg(
        F.sum(F.when(F.col("is_home"), F.col("mass"))).alias("events"),
        F.sum(F.col("mass") * kernel_term * kernel_term).alias("density"),
    )
    return zero_fill_counts(cell_totals, grid, [*by, *CELL_KEY])


def getis_ord(
    cells: DataFrame,
    value: str,
    by: Sequence[str] = (),
    radius: float = NEIGHBOUR_RADIUS,
    p_adjust: Literal["none", "bonferroni"] = "none",
) -> DataFrame:
    """Add the Gi* ``z_score`` (Ord and Getis, 1995) of each cell and its two-sided ``p_value``.

    Each group's cells, including empty ones, define its study area. A neighbourhood is the cells
    within ``radius`` cell sizes; ``bonferroni`` multiplies the p-value by their count. Scores are
    null if all values are equal or the neighbourhood covers the whole study area. ``cells`` is read
    several times.
    """
    exploded = _apply_offsets(
        cells.select(*by, *CELL_KEY, value, explode_offsets(offsets_within(radius)))
    )
    local_stats = exploded.groupBy(*by, *CELL_KEY).agg(
        F.count("*").alias("_w"), F.sum(value).alias("_sum")
    )
    group_stats = cells.groupBy(*by).agg(
        F.count("*").alias("_n"),
        F.avg(value).alias("_mean"),
        F.stddev_pop(value).alias("_sd"),
    )
    z_score = (
        "try_divide(_sum - _mean * _w, _sd * sqrt(try_divide(_w * (_n - _w), _n - 1)))"
    )
    scored = join_group_summary(
        join_group_summary(cells, local_stats, [*by, *CELL_KEY]), group_stats, by
    ).select(*cells.columns, "_w", evaluate_once(z_score=F.expr(z_score)))
    num_tests = {"none": F.lit(1), "bonferroni": F.col("_w")}[p_adjust]
    p_value = F.least(normal_p_value("z_score") * num_tests, F.lit(1.0))
    return scored.withColumn(
        "p_value", F.when(F.col("z_score").isNotNull(), p_value)
    ).drop("_w")


def detect_hotspots(
    points: DataFrame,
    grid: DataFrame,
    cell_size: float,
    by: Sequence[str] = (),
    weight: str | None = None,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compute count, density and Gi* for each row of ``grid``, and flag hotspots as ``significant``.

    ``by`` lists the grid's grouping keys. Keys also present in ``points``, such as a category,
    group the points too; the others, such as a region, only define study areas.
    """
    point_keys = [key for key in by if key in points.columns]
    surface = materialize(
        kernel_density(points, grid, cell_size, by=point_keys, weight=weight)
    )
    is_hotspot = (F.col("z_score") > 0) & (F.col("p_value") < alpha)
    return getis_ord(surface, "events", by).withColumn(
        "significant", is_true(is_hotspot)
    )


def label_hotspots(
    cells: DataFrame,
    places: DataFrame,
    place_key: str,
    name_col: str,
    by: Sequence[str] = (),
    max_candidates: int = 50,
    k: int = 12,
    min_percentile: float | None = None,
) -> DataFrame:
    """Return each group's top ``k`` hotspots, with a ``hotspot_number`` and a ``label``.

    The ``max_candidates`` densest significant cells are joined to their nearest place and
    deduplicated by place name, keeping the densest cell. If set, ``min_percentile`` first drops
    cells below that density percentile among the group's significant cells.
    """
    hotspots = cells.filter("significant")
    if min_percentile is not None:
        percentile = F.percent_rank().over(Window.partitionBy(*by).orderBy("density"))
        hotspots = hotspots.withColumn("_percentile", percentile)
        hotspots = hotspots.filter(F.col("_percentile") >= min_percentile).drop(
            "_percentile"
        )
    return label_top_cells(
        hotspots, "density", places, place_key, name_col, by, max_candidates, k
    )


def label_top_cells(
    cells: DataFrame,
    value: str,
    places: DataFrame,
    place_key: str,
    name_col: str,
    by: Sequence[str],
    max_candidates: int,
    k: int,
) -> DataFrame:
    """Rank each group's top ``k`` cells by ``value`` and label them with their nearest place.

    The top ``max_candidates`` cells are deduplicated by place name before the final ranking.
    """
    sort_order = [F.desc(value), *CELL_KEY]
    candidates = materialize(top_per_group(cells, by, sort_order, max_candidates))
    deduplicated = deduplicate_by_key(
        join_nearest_feature(candidates, places, place_key), [*by, name_col], sort_order
    )
    top_cells = top_per_group(deduplicated, by, sort_order, k, into="hotspot_number")
    return top_cells.withColumn(
        "label", F.concat(ordinal("hotspot_number"), F.lit(". "), name_col)
    )


def _apply_offsets(df: DataFrame) -> DataFrame:
    """Shift each row's cell coordinates by its offset, and flag zero offsets as ``is_home``."""
    return df.withColumns(
        {
            "q": F.col("q") + F.col("step_q"),
            "r": F.col("r") + F.col("step_r"),
            "is_home": F.expr("step_q = 0 AND step_r = 0"),
        }
    )
