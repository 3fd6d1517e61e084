"""DataFrame helpers shared by the corpus operators.

Operators pass unrecognised columns through. An input column with the name of a result column is
replaced; no other name is reserved, because input columns are temporarily prefixed with ``row_``.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatlens.functions.columns import alias_columns, quote_names
from beatlens.llm.words import chunk_bounds

WRAPPED_PREFIX = "row_"
NULL_ID_SENTINEL = 2**63 - 1
NUMBERING_CELLS = 1024


def wrap_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Prefix the input columns with ``WRAPPED_PREFIX`` and add the operator's working columns."""
    return df.select(
        *alias_columns(
            {WRAPPED_PREFIX + name: _quoted_column(name) for name in df.columns}
            | working_columns
        )
    )


def wrapped_column_names(df: DataFrame) -> list[str]:
    """Return the names of the columns prefixed by ``wrap_columns``."""
    return [name for name in df.columns if name.startswith(WRAPPED_PREFIX)]


def unwrap_columns(df: DataFrame, *result_names: str) -> DataFrame:
    """Undo ``wrap_columns``. Each result replaces the input column of that name, or is appended."""
    results = {name.lower(): F.col(name) for name in result_names}
    names = [name.removeprefix(WRAPPED_PREFIX) for name in wrapped_column_names(df)]
    restored = [
        results.pop(name.lower(), _quoted_column(WRAPPED_PREFIX + name).alias(name))
        for name in names
    ]
    return df.select(*restored, *results.values())


def has_unique_ids(docs: DataFrame) -> bool:
    """Return whether every ``doc_id`` is unique. All nulls count as the same id."""
    return docs.groupBy(_doc_id_or_sentinel()).count().filter("count > 1").isEmpty()


def add_document_keys(docs: DataFrame, unique_ids: bool) -> DataFrame:
    """Wrap the columns and add ``doc`` and ``variant``, the keys that identify and sort documents.

    ``doc`` is the ``doc_id``, with nulls sorted last. ``variant`` distinguishes texts that share
    an id; with ``unique_ids`` it is constant, and so costs nothing in a shuffle. Rows with the same
    id and text are treated as one document.
    """
    variant = F.lit(0).cast("long") if unique_ids else F.xxhash64("text")
    return wrap_columns(docs, doc=_doc_id_or_sentinel(), variant=variant)


def transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which may drop rows and edit ``text``, keeping only the input columns.

    ``n_chars``, if present, is recomputed for the texts whose length changed.
    """
    length = F.length("text")
    texts = wrap_columns(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), old_length=length
    )
    columns = {name: _quoted_column(WRAPPED_PREFIX + name) for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        n_chars = F.when(length != F.col("old_length"), length).otherwise(
            columns["n_chars"]
        )
        columns["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return transform(texts.drop("row_text")).select(*alias_columns(columns))


def chunked_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to texts in chunks of a few megabytes."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, end in chunk_bounds(texts):
                yield func(texts[start:end])

    return F.arrow_udf(apply_in_chunks, result_type)


def number_rows(
    df: DataFrame,
    output_col: str,
    group_col: str,
    key_cols: Sequence[str],
    restart: bool,
) -> DataFrame:
    """Assign consecutive row numbers from 0, across groups or, if ``restart``, within each group.

    Rows in a group are ordered deterministically by a hash of ``key_cols``. Each group is split
    into ``NUMBERING_CELLS`` buckets that are numbered in parallel, so large groups do not cause
    skew. There must be few groups, because the bucket offsets are broadcast. ``df`` is read twice.
    """
    key_hash = F.xxhash64(*key_cols)
    bucketed = df.withColumn("cell", F.pmod(key_hash, NUMBERING_CELLS))
    offset_window = Window.partitionBy(
        F.col(group_col) if restart else F.col(group_col).isNull()
    )
    offsets = (
        bucketed.groupBy(group_col, "cell")
        .count()
        .withColumn(
            "first",
            F.sum("count").over(offset_window.orderBy(group_col, "cell"))
            - F.col("count"),
        )
        .drop("count")
    )
    rank = F.row_number().over(
        Window.partitionBy(group_col, "cell").orderBy(key_hash, *key_cols)
    )
    return (
        bucketed.withColumn(output_col, rank - 1)
        .join(F.broadcast(offsets), [group_col, "cell"])
        .select(
            *quote_names(df.columns),
            (F.col("first") + F.col(output_col)).alias(output_col)
        )
    )


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))


def _quoted_column(name: str) -> Column:
    return F.col(*quote_names([name]))
