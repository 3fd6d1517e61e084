"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatlens.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_text, generate_text

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, n_chars long, kept string, n_words string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}
FILTER_STAGES = [name for name, _ in corpus_pipeline.STAGES[:-1]]


def row(doc_id, text):
    return doc_id, text, "en", len(text) if text else None, "mine", None


def write_tables(spark, base_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.write.parquet(f"{base_dir}/{name}.parquet")
    return str(base_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(3)
    clean = [row(n, generate_text(rng, 300)) for n in [*range(120), None]]
    passage, benchmark_text, unique_text, long_unique_text = (
        generate_text(rng, n) for n in (60, 20, 100, 500)
    )
    low_quality = [row(200, generate_text(rng, 80).replace(" ", " | "))]
    low_quality += [row(n, text) for n, text in enumerate(EDGE_CASE_TEXTS, 210)]
    duplicates = [
        clean[0],
        row(300, clean[1][1]),
        row(301, mutate_text(rng, clean[2][1], 2)),
    ]
    first_occurrence = row(400, f"{generate_text(rng, 100)} {passage}")
    repeats = [row(401, f"{unique_text}\n{passage}"), row(402, passage)]
    contaminated = [
        row(500, f"{generate_text(rng, 100)} {benchmark_text}"),
        row(501, f"{long_unique_text} {benchmark_text.upper()}"),
    ]
    input_dir = write_tables(
        spark,
        tmp_path,
        documents=[
            *clean,
            *low_quality,
            *duplicates,
            first_occurrence,
            *repeats,
            *contaminated,
        ],
        labels=[*((n, 1) for n in range(120)), (200, 0)],
        benchmark=[(1, benchmark_text)],
    )
    sequences = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out").collect()

    expected_by_stage = [
        [*clean, *duplicates, first_occurrence, *repeats, *contaminated],
        [*clean, first_occurrence, *repeats, *contaminated],
        [*clean, first_occurrence, row(401, unique_text), *contaminated],
        [*clean, first_occurrence, row(401, unique_text), row(501, long_unique_text)],
    ]
    for stage, expected in zip(FILTER_STAGES, expected_by_stage, strict=True):
        stage_df = read_table(spark, f"{input_dir}/out/{stage}")
        assert Counter(map(tuple, stage_df.collect())) == Counter(expected), stage
    token_counts = Counter()
    for sequence in sequences:
        token_counts[sequence.doc_id] += len(sequence.token_ids) // 4
    assert token_counts == {
        sequence.doc_id: sequence.doc_tokens for sequence in sequences
    }
    assert set(token_counts) == {doc[0] for doc in expected_by_stage[-1]}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_accept_unfiltered_edge_case_rows(
    spark, tmp_path, name, stage
):
    rows = [row(n or None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = spark.createDataFrame([*rows, *rows, (None,) * 6], SCHEMAS["documents"])
    result_df = stage(spark, docs_df, write_tables(spark, tmp_path))
    assert {record.doc_id for record in result_df.collect()} == {doc[0] for doc in rows}
    assert name not in FILTER_STAGES or result_df.dtypes == docs_df.dtypes


def test_pipeline_resumes_after_failure_and_restarts_on_input_change(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(spark, tmp_path, documents=[row(1, "a")])
    started_stages, failing_stages = [], {"c"}

    def make_append_stage(letter):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(letter)
            suffix = (
                F.raise_error("stopped") if letter in failing_stages else F.lit(letter)
            )
            return docs_df.withColumn("text", F.concat("text", suffix))

        return letter, stage

    def run_and_collect_texts():
        return sorted(
            doc.text
            for doc in corpus_pipeline.run(spark, input_dir, output_dir).collect()
        )

    output_dir = f"{input_dir}/out"
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "bcd")))
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_texts()
    failing_stages.clear()
    assert run_and_collect_texts() == run_and_collect_texts() == ["abcd"]
    assert "".join(started_stages) == "bccd"

    new_docs_df = spark.createDataFrame([row(2, "z")], SCHEMAS["documents"])
    new_docs_df.write.mode("append").parquet(f"{input_dir}/documents.parquet")
    assert run_and_collect_texts() == ["abcd", "zbcd"]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
