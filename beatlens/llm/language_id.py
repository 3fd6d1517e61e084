"""Word-based language identification with backoff to progressively shorter character n-grams.

Follows Jauhiainen, Linden and Jauhiainen (2016). A word seen in any language is scored by its log
frequency in each language. An out-of-vocabulary word is scored by the mean log frequency of its
longest known n-grams. A text's score is the mean over its words.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.llm.frames import chunked_text_udf, unwrap_columns, wrap_columns
from beatlens.llm.words import split_words, window_hashes
from beatlens.runtime import materialize, repartition_if_small

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 1000
WHOLE_WORD = 0


@dataclass(frozen=True)
class FrequencyTable:
    """``scores[language, i]`` is the log relative frequency of feature ``keys[i]``."""

    keys: pa.Array
    scores: np.ndarray

    def find(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the known keys and their column indices in ``scores``."""
        columns = pc.index_in(keys, self.keys).fill_null(-1).to_numpy()
        known = np.flatnonzero(columns >= 0)
        return known, columns[known]


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages, most common first, and frequency tables for words (0) and n-grams by length."""

    languages: Sequence[str]
    tables: dict[int, FrequencyTable]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each normalised text's language, with a softmax of mean word scores as confidence."""
        words = split_words(texts)
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        totals = [
            np.bincount(text_indices, scores[words.codes], len(texts))
            for scores in self.word_scores(words.vocabulary)
        ]
        means = np.array(totals) / np.maximum(words.counts, 1)
        predictions = pa.array(self.languages).take(means.argmax(axis=0))
        confidence = 1 / np.exp(means - means.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays(
            [predictions, pa.array(confidence)], ["lang_pred", "score"]
        )

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Score each word in each language. A word with no known letter scores 0 in all of them."""
        scores = np.zeros((len(self.languages), len(words)), np.float32)
        known, columns = self.tables[WHOLE_WORD].find(words)
        scores[:, known] = self.tables[WHOLE_WORD].scores[:, columns]
        unscored = np.delete(np.arange(len(words)), known)
        for length in range(max(self.tables), 0, -1):
            table = self.tables[length]
            ngrams, word_indices = _ngram_hashes(
                words.take(unscored), length, padded=length > 1
            )
            known, columns = table.find(ngrams)
            word_indices = word_indices[known]
            match_counts = np.bincount(word_indices, minlength=len(unscored))
            for language, frequencies in enumerate(table.scores):
                sums = np.bincount(word_indices, frequencies[columns], len(unscored))
                scores[language, unscored] = sums / np.maximum(match_counts, 1)
            unscored = unscored[match_counts == 0]
        return scores


def fit_language_profiles(
    docs: DataFrame,
    texts_per_language: int = 2000,
    longest_gram: int = 4,
    max_scores: int = 1_000_000,
) -> LanguageProfiles:
    """Fit profiles on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Trains on a deterministic sample of at most ``texts_per_language`` distinct, untruncated texts
    per language. The model keeps the features that are most frequent in any language, up to
    ``max_scores`` scores in total, which bounds the data collected to the driver and sent to tasks.
    """
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    languages, sample = _sample_by_language(
        labelled.select("lang", "text"), texts_per_language
    )
    if not languages:
        return LanguageProfiles([], {})
    counts = materialize(_count_features(sample, longest_gram))
    totals = materialize(
        counts.groupBy("language", "length").agg(F.sum("count").alias("total"))
    )
    features = (
        counts.join(F.broadcast(totals), ["language", "length"])
        .withColumn("score", F.log(F.col("count") / F.col("total")))
        .groupBy("length", "feature")
        .agg(
            F.expr("collect_list(struct(language, score)) AS seen"),
            F.max("score").alias("top"),
        )
        .orderBy(F.desc("top"), "length", "feature")
        .limit(max_scores // len(languages))
        .toArrow()
    )
    # A feature unseen in a language gets a pseudo-count of 0.1, relative to the largest sample.
    max_totals = dict(totals.groupBy("length").agg(F.max("total")).collect())
    tables = {
        length: _table(
            features, length, len(languages), math.log(0.1 / max_totals.get(length, 1))
        )
        for length in range(longest_gram + 1)
    }
    return LanguageProfiles(languages, tables)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), based only on the full ``text``.

    A text that is null or has no letter gets "und" and 0, as does every text if ``profiles`` is
    empty. Ties go to the language with the most training texts, then by name. Rows are
    independent, so duplicates and nulls in other columns pass through.
    """
    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if profiles.languages:
        predict_udf = chunked_text_udf(
            profiles.predict, "lang_pred string, score double"
        )
        text = F.col("text")
        prediction = F.when(
            text.rlike(LETTER_PATTERN), predict_udf(_normalize_text(text))
        ).otherwise(prediction)
    df = wrap_columns(repartition_if_small(docs), best=prediction).select(
        "*", F.inline(F.array("best"))
    )
    return unwrap_columns(df, "lang_pred", "score")


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace everything except letters and combining marks with spaces."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M} ]+", " "))


def _sample_by_language(
    labelled: DataFrame, sample_size: int
) -> tuple[list[str], DataFrame]:
    """Return the languages, most common first, and a stratified sample with language indices."""
    hashed = labelled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    distinct_hashes = materialize(hashed.select("lang", "draw").distinct())
    language_counts = (
        distinct_hashes.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rates = labelled.sparkSession.createDataFrame(
        [
            (lang, index, sample_size / count)
            for index, (lang, count) in enumerate(language_counts)
        ],
        "lang string, language int, rate double",
    )
    # The sampling rate gives roughly the target size, and the cutoff trims any excess.
    cutoff = F.array_max(F.slice(F.sort_array(F.collect_list("draw")), 1, sample_size))
    cutoffs = (
        distinct_hashes.join(F.broadcast(rates), "lang")
        .filter("draw <= rate")
        .groupBy("lang", "language")
        .agg(cutoff.alias("cutoff"))
    )
    sample = (
        hashed.join(F.broadcast(cutoffs), "lang")
        .filter("draw <= cutoff")
        .dropDuplicates(["language", "draw"])
        .repartition(labelled.sparkSession.sparkContext.defaultParallelism, "draw")
    )
    return [row.lang for row in language_counts], sample


def _count_features(sample: DataFrame, longest_gram: int) -> DataFrame:
    """Count words and their character n-grams. Words are padded with spaces for n >= 2."""
    words = (
        sample.select(
            "language",
            F.explode(F.split(_normalize_text(F.col("text")), " ")).alias("word"),
        )
        .filter("word != ''")
        .groupBy("language", "word")
        .count()
    )
    return (
        words.withColumn(
            "length", F.explode(F.sequence(F.lit(WHOLE_WORD), F.lit(longest_gram)))
        )
        .withColumn("word", F.expr("if(length > 1, concat(' ', word, ' '), word)"))
        .withColumn(
            "width", F.expr(f"if(length = {WHOLE_WORD}, char_length(word), length)")
        )
        .filter("width <= char_length(word)")
        .withColumn(
            "start", F.expr("explode(sequence(1, char_length(word) - width + 1))")
        )
        .groupBy(
            "language",
            "length",
            F.expr("substring(word, start, width)").alias("feature"),
        )
        .agg(F.sum("count").alias("count"))
    )


def _table(
    features: pa.Table, length: int, num_languages: int, penalty: float
) -> FrequencyTable:
    features = features.filter(pc.field("length") == length)
    observed_scores = features["seen"].combine_chunks()
    language, score = (
        field.to_numpy() for field in observed_scores.flatten().flatten()
    )
    scores = np.full((num_languages, len(features)), penalty, np.float32)
    scores[language, observed_scores.value_parent_indices().to_numpy()] = score
    keys = features["feature"].combine_chunks().cast(pa.large_binary())
    if length != WHOLE_WORD:
        keys, _ = _ngram_hashes(keys, length, padded=False)
    return FrequencyTable(keys, scores)


def _ngram_hashes(
    words: pa.Array, length: int, padded: bool
) -> tuple[pa.Array, np.ndarray]:
    """Return the hashes of the words' character n-grams and the word index of each."""
    pad = b" " * padded
    joined = pad + (2 * pad).join(words.to_numpy(zero_copy_only=False)) + pad
    code_points = np.frombuffer(joined.decode().encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_lengths = pc.utf8_length(words.view(pa.large_string())).to_numpy() + 2 * len(
        pad
    )
    hashes, word_indices, _ = window_hashes(code_points, word_lengths, length)
    return pa.array(hashes), word_indices
