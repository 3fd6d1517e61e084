"""Spatial joins, grids and hotspot statistics, built from equi-joins and aggregations.

A point is two double columns. A polygon layer is a table of *edges*: the area's key columns plus
``x1``, ``y1``, ``x2``, ``y2`` (see ``shapes.extract_edges``). No downstream step needs a full
geometry, so even a detailed coastline is partitioned across the cluster like any other table.
"""
