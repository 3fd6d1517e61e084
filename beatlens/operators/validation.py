"""Validate a DataFrame against an expected schema, allowed values and ranges."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import is_one_of, quote_names
from beatlens.operators.cleaning import look_up
from beatlens.operators.joins import zero_fill_counts, build_level_table
from beatlens.runtime import materialize


class ValidationError(ValueError):
    """Raised when the data fails a check that the job cannot recover from."""


@dataclass(frozen=True)
class OneOf:
    """Require values to be in ``labels``: a collection, or the first column of a DataFrame."""

    column: str
    labels: Collection[str] | DataFrame
    nullable: bool = True

    def test(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return ``df`` with any helper columns, and the pass condition for non-null values."""
        if not isinstance(self.labels, DataFrame):
            return df, is_one_of(self.column, self.labels)
        match_col = f"_listed_{self.column}"
        allowed_df = self.labels.select(self.labels.columns[0], F.lit(True)).distinct()
        return (
            look_up(df, self.column, allowed_df, match_col),
            F.col(match_col).isNotNull(),
        )


@dataclass(frozen=True)
class Between:
    """Require values to be within an inclusive range. NaN fails the check."""

    column: str
    low: float
    high: float
    nullable: bool = True

    def test(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return ``df`` unchanged, and the pass condition for non-null values."""
        return df, F.col(self.column).between(self.low, self.high)


Rule = OneOf | Between


def check_schema(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise ``ValidationError`` unless column names and types match exactly, in any order."""
    actual = sorted(df.dtypes)
    expected = sorted(expected_types.items())
    if actual != expected:
        raise ValidationError(
            f"missing columns {[column for column in expected if column not in actual]}, "
            f"unexpected columns {[column for column in actual if column not in expected]}"
        )


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    checked_df, checks = _apply_rules(df, rules)
    return checked_df.filter(reduce(and_, checks, F.lit(True))).selectExpr(
        *quote_names(df.columns)
    )


def with_failed_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules``: the names of the columns that fail a rule, or null for valid rows."""
    checked_df, checks = _apply_rules(df, rules)
    names = F.concat_ws(
        ",", *(F.when(~is_valid, rule.column) for rule, is_valid in zip(rules, checks))
    )
    failed_rules = F.when(~reduce(and_, checks, F.lit(True)), F.split(names, ","))
    return checked_df.withColumn("failed_rules", failed_rules).selectExpr(
        *quote_names(df.columns), "failed_rules"
    )


def validate(
    df: DataFrame,
    expected_types: Mapping[str, str],
    rules: Sequence[Rule],
    strict: bool = False,
) -> DataFrame:
    """Check the schema, then count each rule's violations and distinct invalid values in one scan.

    In ``strict`` mode any violation raises ``ValidationError``.
    """
    check_schema(df, expected_types)
    checked_df, checks = _apply_rules(df, rules)
    group_keys, rule_results = [], []
    for index, (rule, is_valid) in enumerate(zip(rules, checks)):
        invalid_value = F.when(~is_valid, F.col(rule.column).cast("string"))
        group_keys += [
            (~is_valid).alias(f"failed_{index}"),
            invalid_value.alias(f"value_{index}"),
        ]
        rule_results.append(
            F.struct(
                F.lit(rule.column).alias("rule_name"),
                F.col(f"failed_{index}").alias("failed"),
                F.col(f"value_{index}").alias("value"),
            )
        )
    # All valid rows share one key, so each task reduces them to a single row before the shuffle.
    counts = (
        checked_df.groupBy(*group_keys)
        .count()
        .select("count", F.inline(F.array(*rule_results)))
    )
    totals = counts.groupBy("rule_name").agg(
        F.sum("count").alias("checked"),
        F.sum(F.when(F.col("failed"), F.col("count"))).alias("violations"),
        F.count_distinct("value").alias("bad_values"),
    )
    rules_df = build_level_table(
        df.sparkSession, rule_name=[rule.column for rule in rules]
    )
    report = zero_fill_counts(totals, rules_df, ["rule_name"])
    report = report.withColumn("passed", F.col("violations") == 0)
    if strict:
        report = materialize(report)
        if violations := dict(
            report.filter("NOT passed").select("rule_name", "violations").collect()
        ):
            raise ValidationError(f"rows that break each rule: {violations}")
    return report


def _apply_rules(
    df: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, list[Column]]:
    checks = []
    for rule in rules:
        df, is_valid = rule.test(df)
        is_null = F.col(rule.column).isNull()
        checks.append(is_null | is_valid if rule.nullable else ~is_null & is_valid)
    return df, checks
