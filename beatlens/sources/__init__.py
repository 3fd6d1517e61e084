"""Readers and writers for input tables, ZIP releases, CSV folders, GeoJSON and output tables."""
