"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables. All but the last stage preserve the columns of ``docs``. See each operator
for how it handles nulls, duplicates and empty input. Stages that remove text update ``n_chars``.
"""

from pyspark.sql import DataFrame, SparkSession

from beatlens.llm.decontamination import decontaminate
from beatlens.llm.frames import transform_texts
from beatlens.llm.near_duplicates import drop_near_duplicates
from beatlens.llm.packing import pack_documents
from beatlens.llm.quality import filter_quality, fit_quality_cutoffs
from beatlens.llm.queries import build_sequence_index, read_corpus_table, with_checksums
from beatlens.llm.substrings import remove_repeated_substrings
from beatlens.runtime import resolve_output_folder
from beatlens.sources.inputs import Inputs
from beatlens.sources.tables import (
    read_table,
    get_table_location,
    get_table_metadata,
    write_table,
)

INPUT_TABLES = ("documents", "labels", "benchmark")
REPEAT_WINDOW = 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the cutoffs calibrated on the labels."""
    cutoffs = fit_quality_cutoffs(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_quality(docs, cutoffs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence. Drop documents that become empty."""

    def deduplicate_passages(texts: DataFrame) -> DataFrame:
        deduplicated = remove_repeated_substrings(
            texts, REPEAT_WINDOW, max_length=REPEAT_WINDOW
        )
        return deduplicated.filter("n_removed = 0 OR n_removed < n_words")

    return transform_texts(docs, deduplicate_passages)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the remaining ones."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents and return one row per training sequence, with its token IDs."""
    return build_sequence_index(with_checksums(pack_documents(docs)), "token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the training sequences.

    Each stage's result is written as a Parquet table under ``output`` (by default a new folder in
    shared storage) and read back for the next stage. Rerunning with the same ``output`` skips
    completed stages unless an input file has changed. After modifying a stage, use a new folder.
    """
    output_folder = resolve_output_folder(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents")
    upstream_version = Inputs(spark, sf_dir).fingerprint(*INPUT_TABLES)
    for name, stage in STAGES:
        path = f"{output_folder}/{name}"
        metadata = {"built_from": upstream_version}
        if get_table_metadata(spark, path) != metadata:
            write_table(stage(spark, docs, sf_dir), path, notes=metadata)
        docs = read_table(spark, path)
        upstream_version = get_table_location(spark, path)
    return docs
