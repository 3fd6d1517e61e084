import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beatlens.llm import queries
from beatlens.llm.language_id import (
    WHOLE_WORD,
    fit_language_profiles,
    identify_languages,
)
from tests.llm.corpus import documents, collect_sorted

TRAINING_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [("xx", "Abc, abc!"), ("xx", "de"), ("xx", "de"), ("yy", "de fgé")]
    rows += [(None, "zzz"), ("zz", None), ("zz", "123")]
    return fit_language_profiles(
        spark.createDataFrame(rows, TRAINING_SCHEMA), longest_gram=3
    )


def test_scores_back_off_from_whole_words_to_shorter_ngrams(profiles):
    words = pa.array([b"de", b"abq", b"qbcq", b"qgq", b"q"], pa.large_binary())
    scores = profiles.word_scores(words)
    frequencies = [
        (1 / 3, 1 / 2),
        (2 / 8, 0.1 / 8),
        (2 / 11, 0.1 / 11),
        (0.1 / 8, 1 / 5),
        (1, 1),
    ]
    assert profiles.languages == ["xx", "yy"]
    assert scores.T.tolist() == [
        pytest.approx(list(map(math.log, pair))) for pair in frequencies
    ]


def test_edge_case_texts_and_existing_lang_and_score_columns(spark, profiles):
    texts = [
        None,
        "",
        "12 %",
        "FGÉ",
        "FGÉ",
        "漢字",
        "abc " * 600_000 + "fgé " * 700_000,
    ]
    docs = documents(spark, texts).withColumns(
        {"lang": F.lit("xx"), "score": F.lit("mine")}
    )
    rows = collect_sorted(identify_languages(docs, profiles))
    assert [row.lang_pred for row in rows] == [
        "und",
        "und",
        "und",
        "yy",
        "yy",
        "xx",
        "yy",
    ]
    assert [row.score for row in rows[:6]] == pytest.approx(
        [0, 0, 0, 15 / 16, 15 / 16, 0.5]
    )


def test_respects_sample_and_model_size_limits(spark):
    rows = [("xx", first + second) for first in "abcdefghij" for second in "klmnopqrst"]
    training = spark.createDataFrame(rows, TRAINING_SCHEMA)
    assert (
        0
        < len(
            fit_language_profiles(training, texts_per_language=20)
            .tables[WHOLE_WORD]
            .keys
        )
        <= 20
    )
    tables = fit_language_profiles(training, max_scores=30).tables.values()
    assert sum(table.scores.size for table in tables) == 30


def test_empty_tables(spark, profiles):
    assert identify_languages(documents(spark, []), profiles).collect() == []
    empty_profiles = fit_language_profiles(spark.createDataFrame([], TRAINING_SCHEMA))
    row = identify_languages(documents(spark, ["a"]), empty_profiles).first()
    assert tuple(row) == (0, "a", "und", 0)


def test_held_out_accuracy(spark, folder):
    docs = queries.read_corpus_table(spark, folder, "documents")
    held_out = queries.predicted_languages(spark, folder).filter("held_out")
    rows = held_out.join(docs, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 0
    assert all(0 <= row.score <= 1 for row in rows)
