"""Reusable transformations for events with a timestamp, location and category.

Column names, vocabularies and thresholds are arguments. ``by`` lists optional grouping columns, so
one call handles any number of regions or categories; null keys form their own group.

Operators that take *events* aggregate before they shuffle. Those that take *counts*, *rates* or a
*series* expect pre-aggregated rows, and may load an entire group into a single task.
"""
