"""Connected-component labelling of grid cells."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import first_match
from beatlens.functions.hexagons import explode_offsets
from beatlens.operators.joins import join_group_summary
from beatlens.runtime import materialize, materialize_with_metrics

# Three of a cell's six neighbour offsets, so each adjacent pair is generated only once.
FORWARD_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, -1))
KEY_BITS = 31
KEY_OFFSET = 1 << (KEY_BITS - 1)
BLOCK_GROWTH_BITS = 4


def label_connected_zones(
    cells: DataFrame, by: Sequence[str] = (), block_bits: int = 8
) -> DataFrame:
    """Add ``zone_q`` and ``zone_r``, the minimum cell of each connected component within a group.

    Tasks first merge cells within square blocks ``2 ** block_bits`` cells wide. Later passes merge
    zones in progressively larger blocks, using only the links that cross the smaller blocks'
    boundaries. The number of passes is therefore logarithmic in the grid's width, regardless of
    path lengths within a component.
    """
    cells = materialize(
        cells.withColumn("_cell", _pack_cell_key(F.col("q"), F.col("r")))
    )
    zones = cells.select(*by, "_cell", F.col("_cell").alias("_zone"))
    links, metrics = materialize_with_metrics(
        _build_adjacency_links(cells, by, block_bits),
        levels=F.concat_ws(" ", F.collect_set("level")),
    )
    for level in sorted(map(int, metrics["levels"].split())):
        level_links = links.filter(F.col("level") == level)
        for endpoint in ("near", "far"):
            level_links = join_group_summary(
                level_links,
                zones.toDF(*by, endpoint, f"{endpoint}_zone"),
                [*by, endpoint],
            )
        zone_roots = level_links.groupBy(*by, "block").applyInArrow(
            lambda block_links: _merge_block(block_links, by),
            zones.toDF(*by, "_zone", "_root").schema.toNullable(),
        )
        merged = join_group_summary(zones, zone_roots, [*by, "_zone"])
        zones = materialize(
            merged.select(*by, "_cell", F.coalesce("_root", "_zone").alias("_zone"))
        )

    zone_q = F.shiftright("_zone", KEY_BITS) - KEY_OFFSET
    zone_r = F.col("_zone").bitwiseAND((1 << KEY_BITS) - 1) - KEY_OFFSET
    return (
        join_group_summary(cells, zones, [*by, "_cell"])
        .withColumns({"zone_q": zone_q.cast("int"), "zone_r": zone_r.cast("int")})
        .drop("_cell", "_zone")
    )


def _pack_cell_key(q: Column, r: Column, dropped_bits: int = 0) -> Column:
    """Pack a cell into an integer key that sorts by q, then r. Dropping low bits gives its block."""
    q, r = (
        F.shiftright(coord.cast("bigint") + KEY_OFFSET, dropped_bits)
        for coord in (q, r)
    )
    return F.shiftleft(q, KEY_BITS) + r


def _build_adjacency_links(
    cells: DataFrame, by: Sequence[str], block_bits: int
) -> DataFrame:
    """Return adjacent cell pairs, with the smallest ``block`` containing both and its ``level``."""
    q, r = F.col("q"), F.col("r")
    neighbour_q = q + F.col("step_q")
    neighbour_r = r + F.col("step_r")
    smallest_block = first_match(
        (
            _pack_cell_key(q, r, bits)
            == _pack_cell_key(neighbour_q, neighbour_r, bits),
            F.struct(
                F.lit(bits).alias("level"), _pack_cell_key(q, r, bits).alias("block")
            ),
        )
        for bits in range(block_bits, KEY_BITS + BLOCK_GROWTH_BITS, BLOCK_GROWTH_BITS)
    )
    candidate_links = cells.select(
        "*", explode_offsets(FORWARD_NEIGHBOUR_OFFSETS)
    ).select(
        *by,
        F.col("_cell").alias("near"),
        _pack_cell_key(neighbour_q, neighbour_r).alias("far"),
        smallest_block.alias("shared"),
    )
    existing_cells = cells.select(
        *by, F.col("_cell").alias("far"), F.lit(True).alias("is_present")
    )
    links = join_group_summary(candidate_links, existing_cells, [*by, "far"]).filter(
        "is_present"
    )
    return links.select(*by, "near", "far", "shared.*")


def _merge_block(links: pa.Table, by: Sequence[str]) -> pa.Table:
    """Run union-find on one block's links, mapping each zone to its component's minimum zone."""
    endpoints = np.stack([links["near_zone"].to_numpy(), links["far_zone"].to_numpy()])
    zones, zone_indices = np.unique(endpoints, return_inverse=True)
    src, dst = zone_indices.reshape(endpoints.shape)
    root = np.arange(len(zones))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    keys = {key: pa.repeat(links[key][0], len(zones)) for key in by}
    return pa.table({**keys, "_zone": zones, "_root": zones[root]})
