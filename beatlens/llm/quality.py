"""Quality rules for documents, with cutoffs calibrated on labels. Everything runs in Spark SQL."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import evaluate_once
from beatlens.llm.bloom import BlockedBloomFilter
from beatlens.llm.frames import unwrap_columns, wrap_columns, wrapped_column_names
from beatlens.llm.thresholds import (
    FalseRejectionGuarantee,
    CutoffRule,
    apply_cutoffs,
    calibrate,
)
from beatlens.llm.words import WORD_PATTERN
from beatlens.runtime import materialize, repartition_if_small

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
)

SHARE_CUTOFFS = (0.8, 0.6, 0.5, 0.4, 0.3, 0.2)
DEFAULT_RULES = (
    CutoffRule(
        "symbols",
        "try_divide(n_symbols, n_words)",
        "above",
        (2, 1, 0.5, 0.25, 0.1, 0.05),
    ),
    CutoffRule(
        "capitals", "try_divide(n_capitals, word_chars)", "above", SHARE_CUTOFFS
    ),
    CutoffRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", "above", SHARE_CUTOFFS
    ),
    CutoffRule(
        "repetition", "try_divide(n_repeat_words, n_words)", "above", SHARE_CUTOFFS
    ),
    CutoffRule(
        "long_words", "try_divide(word_chars, n_words)", "above", (20, 15, 12, 10, 8)
    ),
    CutoffRule(
        "short_words", "try_divide(word_chars, n_words)", "below", (1.5, 2, 2.5, 3, 3.5)
    ),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for two fixed base rules and for ``rules`` calibrated per ``stratum`` column value.

    The guarantee covers only the calibrated rules, on documents that pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    stratum: str = "lang"
    rules: Sequence[CutoffRule] = DEFAULT_RULES
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee()


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute quality signals and rule results for each row of ``docs`` in one full-text pass.

    Returns ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``failed_rules`` and the
    ``false_rejection_bound`` of the document's stratum. ``labels`` has ``doc_id`` and ``quality``
    (1 is good).

    A null or empty text has no words and fails the base rules. A signal equal to its cutoff passes.
    Labels with a null field or no matching document are ignored, duplicate rows count once, and a
    document with conflicting labels is treated as good. Without labels only the base rules apply.
    """
    signals = materialize(_select_signals(docs, policy))
    evaluated = _apply_quality_rules(
        signals, _calibrate_cutoffs(signals, labels, policy), policy
    )
    result_columns = ["base_failed", "kept", "failed_rules", "false_rejection_bound"]
    return evaluated.select("doc_id", *COUNT_COLUMNS, *result_columns)


def fit_quality_cutoffs(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Fit the per-stratum cutoffs and bounds used by ``evaluate_quality``, for storage or review.

    Prefiltering with a Bloom filter of the labelled ids skips nearly all unlabelled documents.
    """
    key = F.col("doc_id").cast("string")
    bloom_filter = BlockedBloomFilter.build(labels.select(key), labels.count())
    projected = docs.select(
        "doc_id", "text", F.col(policy.stratum).alias("stratum"), key.alias("key")
    )
    candidates = bloom_filter.probe(projected, "key", "possible").filter("possible")
    signals = _select_signals(candidates, replace(policy, stratum="stratum"))
    return _calibrate_cutoffs(signals, labels, policy)


def filter_quality(
    docs: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows of ``docs`` that pass the base rules and the fitted cutoffs, unchanged."""
    return unwrap_columns(
        _apply_quality_rules(_with_signals(docs, policy), cutoffs, policy).filter(
            "kept"
        )
    )


def _calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    labelled = signals.filter("NOT base_failed").distinct().join(doc_labels, "doc_id")
    return calibrate(labelled, policy.rules, policy.guarantee)


def _apply_quality_rules(
    signals: DataFrame, cutoffs: DataFrame, policy: QualityPolicy
) -> DataFrame:
    evaluated = apply_cutoffs(signals, policy.rules, cutoffs)
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _select_signals(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    signals = _with_signals(docs, policy)
    return signals.drop(*wrapped_column_names(signals))


def _with_signals(docs: DataFrame, policy: QualityPolicy) -> DataFrame:
    text = F.coalesce("row_text", F.lit(""))
    stratum = F.col(policy.stratum).cast("string")
    wrapped = wrap_columns(
        repartition_if_small(docs), doc_id=F.col("doc_id"), stratum=stratum
    )
    words_and_lines = evaluate_once(
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
    }
    too_short = F.col("n_words") < policy.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col(
        "n_words"
    )
    return (
        _with_repeat_starts(wrapped.select("*", words_and_lines))
        .select(
            "*", evaluate_once(**{name: n.cast("long") for name, n in counts.items()})
        )
        .drop("words", "lines", "tags", "suspects", "repeat_starts")
        .withColumn("base_failed", too_short | too_repetitive)
    )


def _with_repeat_starts(df: DataFrame) -> DataFrame:
    """Add the sorted start positions of the n-grams that occur more than once in a row's ``words``.

    Each n-gram is packed into an integer (hash in the high bits, position in the low bits), so a
    cheap sort makes candidate duplicates adjacent. Only those are then sorted and compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [F.get("words", start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    def find_adjacent_duplicates(array_column: str, key) -> Column:
        return F.filter(
            array_column,
            lambda value, i: (key(value) == key(F.get(array_column, i - 1)))
            | (key(value) == key(F.get(array_column, i + 1))),
        )

    start_words = F.slice(
        "words", 1, F.greatest(F.size("words") - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = find_adjacent_duplicates(
        "tags", lambda packed: F.shiftright(packed, 32)
    )
    repeats = find_adjacent_duplicates("suspects", lambda candidate: candidate.window)
    return (
        df.select(
            "*", evaluate_once(tags=F.sort_array(F.transform(start_words, pack_ngram)))
        )
        .select(
            "*",
            evaluate_once(suspects=F.sort_array(F.transform(candidates, unpack_ngram))),
        )
        .select("*", evaluate_once(repeat_starts=F.sort_array(repeats.start)))
    )


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, x: acc + x
    )
