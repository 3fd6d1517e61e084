"""Row-level cleaning: renaming, recoding, binning and filtering. Events are not shuffled unless a
mapping is given as a table too large to broadcast."""

import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import (
    ColumnLike,
    as_column,
    first_match,
    is_true,
    quote_names,
    map_labels,
)
from beatlens.functions.text import leading_letters, remove_first, snake_case, squish
from beatlens.operators.joins import join_dimension

# Maps old labels to new labels, as a dictionary or a two-column lookup table.
Labels = Mapping[str, str] | DataFrame


def materialize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Evaluate existing columns once per row, using the same technique as ``evaluate_once``."""
    if not columns:
        return df
    other_columns = quote_names(name for name in df.columns if name not in columns)
    barrier = f"inline(array(struct({', '.join(quote_names(columns))})))"
    return df.selectExpr(*other_columns, barrier).selectExpr(*quote_names(df.columns))


def normalize_columns(
    df: DataFrame,
    lower: Sequence[str] = (),
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert column names to snake case, then rename and drop columns and lowercase values."""
    renamed = df.toDF(*map(snake_case, df.columns)).withColumnsRenamed(
        dict(rename or {})
    )
    return renamed.drop(*drop).withColumns({name: F.lower(name) for name in lower})


def classify_by_pattern(
    df: DataFrame, column: str, rules: Mapping[str, str | None], into: str
) -> DataFrame:
    """Label each row by the first matching regular expression, or null if none matches."""

    def matches(pattern: str) -> Column:
        is_literal = re.fullmatch(r"[\w -]*", pattern)
        return (
            F.col(column).contains(pattern)
            if is_literal
            else F.col(column).rlike(pattern)
        )

    cases = [(matches(pattern), label) for pattern, label in rules.items()]
    return df.withColumn(into, first_match(cases).cast("string"))


def look_up(df: DataFrame, column: str, labels: Labels, into: str) -> DataFrame:
    """Add each value's mapped label as the column ``into``, or null if it is unmapped.

    Rows are never duplicated: a lookup table with conflicting labels for a value fails the job.
    """
    if isinstance(labels, DataFrame):
        conflict_error = F.raise_error(
            F.format_string("several labels are given for %s", column)
        )
        label = F.when(F.min(into).eqNullSafe(F.max(into)), F.min(into)).otherwise(
            conflict_error
        )
        deduplicated = labels.toDF(column, into).groupBy(column).agg(label.alias(into))
        return join_dimension(df, deduplicated, [column]).select(*df.columns, into)
    return df.withColumn(into, map_labels(column, labels))


def recode(
    df: DataFrame,
    column: str,
    labels: Labels,
    null_value: str | None = None,
    into: str | None = None,
) -> DataFrame:
    """Apply a many-to-one mapping. Unmapped values pass through and nulls become ``null_value``."""
    recoded = F.coalesce("_recoded", column, F.lit(null_value))
    mapped = look_up(df, column, labels, "_recoded")
    return mapped.withColumn(into or column, recoded).drop("_recoded")


def override_category(
    df: DataFrame,
    column: str,
    rules: Sequence[tuple[Column, str | None]],
    into: str | None = None,
) -> DataFrame:
    """Override a category using the first matching rule; unmatched rows keep their value."""
    return df.withColumn(into or column, first_match(rules, F.col(column)))


def bin_values(
    df: DataFrame,
    value: ColumnLike,
    breaks: Sequence[float],
    labels: Sequence[str],
    into: str,
    closed: Literal["left", "right"] = "right",
) -> DataFrame:
    """Assign numeric values to labelled bins defined by ascending ``breaks``."""
    if len(labels) != len(breaks) + 1:
        raise ValueError("there must be one label more than there are breaks")
    df = df.withColumn(into, as_column(value))
    number = F.col(into)
    bin_conditions = [
        number <= edge if closed == "right" else number < edge for edge in breaks
    ]
    is_number = number.isNotNull() & ~F.isnan(number)
    return df.withColumn(into, first_match(zip([*bin_conditions, is_number], labels)))


def split_hierarchy(
    df: DataFrame, column: str, into: tuple[str, str, str], separator: str = " - "
) -> DataFrame:
    """Split ``group - detail`` into three columns: group, detail, and the group's first word."""
    parts = F.split(column, re.escape(separator), 2)
    output_columns = (F.get(parts, 0), F.get(parts, 1), leading_letters(column))
    return df.withColumns(dict(zip(into, output_columns)))


def select_cohort(
    df: DataFrame,
    include: Mapping[str, Collection] | None = None,
    exclude: Mapping[str, Collection] | None = None,
    not_null: Sequence[str] = (),
    between: Mapping[str, tuple] | None = None,
    matching: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep rows that satisfy every filter. Nulls never match a list, so ``exclude`` keeps them."""
    predicates = [
        *(F.col(name).isin(*values) for name, values in (include or {}).items()),
        *(
            ~is_true(F.col(name).isin(*values))
            for name, values in (exclude or {}).items()
        ),
        *(F.col(name).isNotNull() for name in not_null),
        *(F.col(name).between(*bounds) for name, bounds in (between or {}).items()),
        *(F.col(name).rlike(pattern) for name, pattern in (matching or {}).items()),
    ]
    for predicate in predicates:
        df = df.filter(predicate)
    return df


def canonicalize_names(
    df: DataFrame,
    column: str,
    into: str,
    drop: str | None = None,
    strip: Sequence[str] = (),
    aliases: Labels | None = None,
    overrides: Labels | None = None,
) -> DataFrame:
    """Normalize names to a short canonical form.

    Drops rows whose name is null or matches ``drop``, removes the first match of each ``strip``
    pattern in order, normalizes whitespace, and applies ``aliases`` once. ``overrides`` are keyed
    by the original name and take precedence over the normalized result.
    """
    filtered = df.filter(
        ~F.col(column).rlike(drop) if drop else F.col(column).isNotNull()
    )
    name = F.col(column)
    for pattern in strip:
        name = remove_first(name, pattern)
    aliased = recode(filtered.withColumn(into, squish(name)), into, aliases or {})
    overridden = look_up(aliased, column, overrides or {}, "_override")
    return overridden.withColumn(into, F.coalesce("_override", into)).drop("_override")


def period_columns(df: DataFrame, name_format: str) -> dict[str, date]:
    """Map each column whose name matches the ``strftime`` format to its period's start date."""
    periods = {}
    for name in df.columns:
        try:
            start = datetime.strptime(name, name_format).date()
        except ValueError:
            continue
        if start.strftime(name_format) == name:
            periods[name] = start
    return periods


def unpivot_periods(
    df: DataFrame,
    ids: Sequence[str],
    periods: Mapping[str, date],
    period_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the columns returned by ``period_columns`` into dated rows."""
    date_columns = [
        F.col(name).alias(start.isoformat()) for name, start in periods.items()
    ]
    return df.unpivot(list(ids), date_columns, period_col, value_col).withColumn(
        period_col, F.to_date(period_col)
    )
