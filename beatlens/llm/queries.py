"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query processes its whole table and returns digests instead of text, so runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatlens.functions.columns import is_true
from beatlens.llm.decontamination import find_contamination
from beatlens.llm.html_text import extract_main_text
from beatlens.llm.language_id import fit_language_profiles, identify_languages
from beatlens.llm.language_model import score_documents
from beatlens.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from beatlens.llm.packing import assign_sequence_ids, tokenize_into_pieces
from beatlens.llm.quality import evaluate_quality
from beatlens.llm.sharding import assign_shards, text_key, text_size
from beatlens.llm.substrings import remove_repeated_substrings
from beatlens.llm.url_filter import UrlRule, apply_url_rules

NUM_SHARDS = 16
URL_RULES = (
    UrlRule("allow", "org"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document piece with its token id checksum and its sequence id."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, folder, "documents"))
    return build_sequence_index(
        assign_sequence_ids(with_checksums(pieces).drop("token_ids"))
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def build_sequence_index(sequences: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the index of packed sequences. Each piece fills its sequence, so its offset is 0."""
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    return sequences.select(
        *columns, F.lit(0).cast("long").alias("offset"), *extra_columns
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and verdict, with cutoffs calibrated per language."""
    tables = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return evaluate_quality(*tables).drop("n_capitals")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log10 probability with a trigram model trained on 6/7 of the corpus."""
    return score_documents(
        read_corpus_table(spark, folder, "documents"), _in_fold(2, of=7)
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 16 shards of near-equal bytes, colocating identical texts."""
    text = F.coalesce("text", F.lit(""))
    doc_index = read_corpus_table(spark, folder, "documents").select(
        "doc_id",
        text_size(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        text_key(text).alias("group_key"),
    )
    sharded = assign_shards(doc_index, NUM_SHARDS, F.col("group_key"), F.col("size"))
    shard_exprs = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the items it matches."""
    tables = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group at 80% similarity of two-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that repeat an earlier passage, and hash the retained words."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    retained_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_substrings(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.coalesce(retained_text, F.lit("")), 256).alias("kept_sha256"),
        "longest_repeat",
    )


def url_verdicts(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Evaluate each page against the host and path rules in ``URL_RULES`` and a URL block list."""
    evaluated = apply_url_rules(pages.select("page_id", "url"), block_list, URL_RULES)
    return evaluated.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with profiles fitted on a two-thirds training split."""
    docs = read_corpus_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", "lang", _in_fold(1, of=3).alias("held_out"))
    predictions = identify_languages(
        docs.drop("lang"), fit_language_profiles(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using a deterministic hash of ``doc_id``. A null id is in no fold."""
    return is_true(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold)
