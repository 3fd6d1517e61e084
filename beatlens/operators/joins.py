"""Joins, unions and key tables for filling in missing groups."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.columns import first_match

BROADCAST_LIMIT_SETTING = "spark.beatlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20
HOT_KEY_SETTING = "spark.beatlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 100_000
STREAM_SALTS = 16


def join_dimension(
    events: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    matched_only: bool = False,
    measured_bytes: int | None = None,
) -> DataFrame:
    """Join events to a dimension table; ``matched_only`` drops unmatched events.

    The dimension is broadcast if ``measured_bytes`` is within
    ``spark.beatlens.broadcastLimitBytes``; a larger one uses ``salted_join``. If no size is given,
    Spark chooses the join strategy from its own statistics.
    """
    how = "inner" if matched_only else "left"
    if measured_bytes is None:
        return events.join(dimension, list(on), how)
    limit = events.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    if measured_bytes <= int(limit):
        return events.join(F.broadcast(dimension), list(on), how)
    return salted_join(events, dimension, on, how, hint="merge")


def salted_join(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hint: str = "",
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys in ``rows`` to prevent skew.

    Keys are counted first, so ``rows`` is read twice. A key gets one salt for every
    ``spark.beatlens.hotKeyRows`` rows, and its dimension rows are replicated once per salt. Only
    the top ``MAX_HOT_KEYS`` keys are broadcast; any other key has a negligible share of the rows.
    Streaming input cannot be counted in advance, so every key gets ``STREAM_SALTS`` salts.
    """

    def with_salt_count(df: DataFrame) -> DataFrame:
        if rows.isStreaming:
            return df.withColumn("_salts", F.lit(STREAM_SALTS))
        return df.join(F.broadcast(_find_hot_keys(rows, on)), list(on), "left")

    salt_count = F.coalesce("_salts", F.lit(1))
    partition_id = F.spark_partition_id()
    # Null join keys never match, so their rows can go to any partition.
    salt = first_match(
        [(F.col(key).isNull(), partition_id) for key in on], partition_id % salt_count
    )
    left = with_salt_count(rows).withColumn("_salt", salt).drop("_salts")
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    right = with_salt_count(dimension).withColumn("_salt", all_salts).drop("_salts")
    return left.join(right.hint(hint) if hint else right, [*on, "_salt"], how).drop(
        "_salt"
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join a summary with one row per group, using null-safe key equality.

    Without keys the summary is read as a scalar subquery, which avoids a join.
    """
    if not by:
        subquery = summary.select(F.struct(*summary.columns)).scalar()
        return (
            rows.withColumn("_summary", subquery)
            .select("*", "_summary.*")
            .drop("_summary")
        )
    aliases = {key: f"_summary_{key}" for key in by}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined = rows.join(summary.withColumnsRenamed(aliases), join_conditions, "left")
    return joined.drop(*aliases.values())


def cross_join_levels(rows: DataFrame, **levels: Sequence) -> DataFrame:
    """Repeat each row for every combination of the given levels."""
    for name, values in levels.items():
        level_array = F.lit(list(values)) if values else F.array().cast("array<string>")
        rows = rows.withColumn(name, F.explode(level_array))
    return rows


def build_level_table(spark: SparkSession, **levels: Sequence) -> DataFrame:
    """Build a table with one row for every combination of the given levels."""
    return cross_join_levels(spark.range(1, numPartitions=1).drop("id"), **levels)


def zero_fill_counts(
    counts: DataFrame,
    universe: DataFrame,
    on: Sequence[str],
    how: Literal["left", "full"] = "left",
) -> DataFrame:
    """Return one row per member of ``universe``, filling missing numeric counts with 0.

    ``how="full"`` also keeps counts whose keys are not in ``universe``.
    """
    return universe.join(counts, list(on), how).fillna(0, counts.drop(*on).columns)


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def find_missing_members(
    universe: DataFrame, observed: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``universe`` with no matching key in ``observed``."""
    return universe.join(observed.select(*on).distinct(), list(on), "left_anti")


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    rows_per_salt = int(
        rows.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    return (
        rows.groupBy(*on)
        .agg(F.ceil(F.count("*") / rows_per_salt).cast("int").alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *on)
        .limit(MAX_HOT_KEYS)
    )
