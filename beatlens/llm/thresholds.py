"""Cutoffs with a bounded false rejection rate (Learn then Test; Angelopoulos et al., 2021).

Each candidate cutoff gets an exact binomial upper bound on the fraction of good rows it rejects in
a stratum. Bonferroni correction makes the bounds hold simultaneously, so any choice of cutoffs
preserves the guarantee.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import evaluate_once
from beatlens.operators.joins import join_dimension
from beatlens.runtime import materialize, materialize_with_metrics

BISECTION_STEPS = 40
CUTOFF_ENTRY_BYTES = 64


@dataclass(frozen=True)
class CutoffRule:
    """A rule that rejects rows whose ``signal``, a SQL expression, is above or below a cutoff.

    ``candidates`` are ordered from lenient to strict and must be chosen independently of the labels.
    """

    name: str
    signal: str
    rejects: Literal["above", "below"]
    candidates: Sequence[float]

    def fails(self, cutoff: Column | float) -> Column:
        signal = F.expr(self.signal)
        return signal > cutoff if self.rejects == "above" else signal < cutoff


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """A per-stratum limit on the false rejection rate that holds with probability ``confidence``.

    ``max_false_rejection`` is an upper bound, not a target: a cutoff is selected only if it rejects
    more than ``rejection_cost`` bad rows per good row rejected. Strata with fewer than
    ``min_good_labels`` good rows are too small for useful bounds, so they form one pooled stratum.
    """

    max_false_rejection: float = 0.1
    confidence: float = 0.95
    rejection_cost: float = 20.0
    min_good_labels: int = 100


def calibrate(
    labelled: DataFrame,
    rules: Sequence[CutoffRule],
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Select cutoffs using held-out rows with ``stratum``, ``good`` and the rules' signals.

    Returns one row per ``stratum`` (null for the pooled one) with ``n_good``, ``cutoffs`` by rule
    name, and the combined ``false_rejection_bound``. Each rule uses the cutoff with the highest net
    benefit among those that meet the guarantee, with ties going to the more lenient one. Rules are
    enabled in descending order of net benefit while the sum of their bounds stays within the
    guarantee. If there are too few labels, no rule is enabled.
    """
    rejection_counts = _count_rejections(labelled, rules, guarantee.min_good_labels)
    alpha = (1 - guarantee.confidence) / max(rejection_counts.count(), 1)
    net_benefit = F.col("caught") - guarantee.rejection_cost * F.col("lost")
    sort_order = [F.desc("profit"), "rule", "rung"]
    is_best_cutoff = (
        F.row_number().over(Window.partitionBy("stratum", "rule").orderBy(*sort_order))
        == 1
    )
    cumulative_bound = F.sum("bound").over(
        Window.partitionBy("stratum").orderBy(*sort_order)
    )
    bound = binomial_upper_bound(F.col("lost"), F.col("n_good"), alpha)
    meets_guarantee = F.col("bound") <= guarantee.max_false_rejection
    is_enabled = meets_guarantee & (F.col("spent") <= guarantee.max_false_rejection)
    cutoff_entries = F.sort_array(
        F.collect_list(F.when(is_enabled, F.struct("rule", "cutoff")))
    )
    return (
        rejection_counts.select(
            "*", evaluate_once(bound=F.when(net_benefit > 0, bound))
        )
        .withColumn("profit", F.when(meets_guarantee, net_benefit))
        .repartition("stratum")
        .withColumn("offered", is_best_cutoff)
        .filter("offered")
        .withColumn("spent", cumulative_bound)
        .groupBy("stratum", "n_good")
        .agg(
            F.map_from_entries(cutoff_entries).alias("cutoffs"),
            F.sum(F.when(is_enabled, F.col("bound")).otherwise(0.0)).alias(
                "false_rejection_bound"
            ),
        )
    )


def apply_cutoffs(
    df: DataFrame, rules: Sequence[CutoffRule], calibration: DataFrame
) -> DataFrame:
    """Add ``failed_rules`` and ``false_rejection_bound`` to rows with a stratum and the signals.

    Null, undersized and unseen strata fall back to the pooled cutoffs. A null signal fails no rule.
    """
    stratum_params = F.struct("cutoffs", "false_rejection_bound").alias("terms")
    estimated_bytes = F.sum(
        F.octet_length("stratum") + CUTOFF_ENTRY_BYTES * (len(rules) + 1)
    )
    strata, metrics = materialize_with_metrics(
        calibration.select("stratum", stratum_params), size=estimated_bytes
    )
    pooled_params = strata.filter("stratum IS NULL").select("terms").scalar()
    failures = [
        F.when(
            rule.fails(F.try_element_at("terms.cutoffs", F.lit(rule.name))), rule.name
        )
        for rule in rules
    ]
    return (
        join_dimension(df, strata, ["stratum"], measured_bytes=metrics["size"] or 0)
        .withColumn("terms", F.coalesce("terms", pooled_params))
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn(
            "false_rejection_bound",
            F.coalesce("terms.false_rejection_bound", F.lit(0.0)),
        )
        .drop("terms")
    )


def binomial_upper_bound(failures: Column, trials: Column, alpha: float) -> Column:
    """Compute the Clopper-Pearson upper bound: the rate at which ``P(X <= failures) = alpha``."""
    term_indices = F.slice(F.sequence(F.lit(0), failures), 2, failures.cast("int"))

    def log_cdf(rate: Column, log_coeff: Column) -> Column:
        # Sum the lower tail relative to its last and largest term, using Horner's rule.
        relative_sum = F.aggregate(
            term_indices,
            F.lit(1.0),
            lambda acc, i: 1 + acc * i * (1 - rate) / ((trials - i + 1) * rate),
        )
        log_last_term = (
            log_coeff + failures * F.log(rate) + (trials - failures) * F.log1p(-rate)
        )
        return log_last_term + F.log(relative_sum)

    def bisect_step(state: Column, _: Column) -> Column:
        mid = (state.low + state.high) / 2
        is_upper_bound = log_cdf(mid, state.log_ways) <= F.log(F.lit(alpha))
        lower_half = make_state(state.low, mid, state.log_ways)
        return F.when(is_upper_bound, lower_half).otherwise(
            make_state(mid, state.high, state.log_ways)
        )

    def make_state(low: Column, high: Column, log_coeff: Column) -> Column:
        return F.struct(
            low.alias("low"), high.alias("high"), log_coeff.alias("log_ways")
        )

    log_binomial_coeff = F.aggregate(
        term_indices, F.lit(0.0), lambda acc, i: acc + F.log((trials - i + 1) / i)
    )
    initial_state = make_state(
        F.try_divide(failures, trials), F.lit(1.0), log_binomial_coeff
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), initial_state, bisect_step
    ).high


def _count_rejections(
    labelled: DataFrame, rules: Sequence[CutoffRule], min_good_labels: int
) -> DataFrame:
    """Count good rows, rejected good rows and rejected bad rows per stratum and candidate cutoff."""
    cutoff_checks = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(cutoff_index).alias("rung"),
            F.lit(float(cutoff)).alias("cutoff"),
            rule.fails(cutoff).alias("fails"),
        )
        for rule in rules
        for cutoff_index, cutoff in enumerate(rule.candidates)
    ]
    group_keys = ["stratum", "rule", "rung", "cutoff"]
    count_conditions = {
        "n_good": "good",
        "lost": "good AND fails",
        "caught": "NOT good AND fails",
    }
    return materialize(
        labelled.select("stratum", "good", F.inline(F.array(*cutoff_checks)))
        .groupBy(*group_keys)
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn(
            "stratum", F.when(F.col("n_good") >= min_good_labels, F.col("stratum"))
        )
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
