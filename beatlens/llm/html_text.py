"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

After the markup is stripped, a block's density is the amount of text in a few consecutive lines.
Density rises sharply where the article begins and drops to zero where it ends.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatlens.functions.columns import evaluate_once
from beatlens.llm.frames import chunked_text_udf, unwrap_columns, wrap_columns
from beatlens.llm.markup import LINE_TYPE, Line, strip_markup
from beatlens.runtime import repartition_if_small

# Score multiplier, applied once if a segment has a headline and once if it is in an article.
MARKUP_BONUS = 8
LINE_FIELD_TYPES = (
    pa.string(),
    pa.int32(),
    pa.int32(),
    pa.int64(),
    pa.bool_(),
    pa.bool_(),
)


def extract_main_text(
    pages: DataFrame, block_lines: int = 3, min_density: int = 80
) -> DataFrame:
    """Extract the article from each page's full ``html`` as ``text``, with ``n_chars`` in code points.

    A segment is a run of non-empty blocks of ``block_lines`` lines. It is a candidate if a block
    reaches ``min_density`` characters (capped at the page's peak, so short pages keep their text),
    or if it has headline or article markup. The highest-scoring candidate, the first on a tie, is
    the article, with its headline and its sibling sections. Character references are decoded,
    whitespace in an HTML block collapses to one space, and HTML blocks are joined by a newline.

    Null or empty HTML and boilerplate-only pages give an empty text. Malformed markup is parsed
    leniently. Rows are independent, so duplicates and nulls in other columns pass through.
    """
    if block_lines < 1:
        raise ValueError("block_lines must be positive")
    lines = chunked_text_udf(_parse_page_lines, f"array<{LINE_TYPE}>")(
        F.make_valid_utf8("row_html")
    )
    steps = {
        "lines": lines,
        "layout": _layout(F.col("lines"), block_lines),
        "blocks": _blocks(F.col("layout"), block_lines),
        "stretches": _find_segments(F.col("layout"), F.col("blocks")),
        "surge": F.least(F.lit(min_density), F.array_max("blocks")),
        "main": _main_segment_index(F.col("stretches"), F.col("surge")),
        "text": _build_article_text(F.col("stretches"), F.col("main")),
    }
    df = wrap_columns(repartition_if_small(pages))
    for name, column in steps.items():
        df = df.select("*", evaluate_once(**{name: column}))
    return unwrap_columns(
        df.withColumn("n_chars", F.length("text").cast("long")), "text", "n_chars"
    )


def _parse_page_lines(pages: pa.Array) -> pa.Array:
    lines_type = pa.list_(pa.struct(zip(Line._fields, LINE_FIELD_TYPES, strict=True)))
    return pa.array(
        [strip_markup(html or "") for html in pages.to_pylist()], lines_type
    )


def _layout(lines: Column, block_lines: int) -> Column:
    """Expand the gaps between lines into null entries, and pad both ends of the page with nulls."""

    def blank_lines(count: Column | int) -> Column:
        return F.array_repeat(F.lit(None).cast(LINE_TYPE), count)

    def prepend_gap(line: Column) -> Column:
        return F.array_append(blank_lines(F.least(line.gap, F.lit(block_lines))), line)

    return F.concat(
        blank_lines(block_lines),
        F.flatten(F.transform(lines, prepend_gap)),
        blank_lines(1),
    )


def _blocks(layout: Column, block_lines: int) -> Column:
    def compute_density(_: Column, start: Column) -> Column:
        weights = [
            F.get(layout, start + offset).weight for offset in range(block_lines)
        ]
        return sum(F.coalesce(weight, F.lit(0)) for weight in weights)

    return F.transform(layout, compute_density)


def _find_segments(layout: Column, blocks: Column) -> Column:
    """Return the lines and peak density of each run of non-empty blocks."""

    def find_boundaries(rising: bool) -> Column:
        def index_if_boundary(block: Column, index: Column) -> Column:
            return F.when(
                ((block > 0) == rising) & ((F.get(blocks, index - 1) > 0) != rising),
                index,
            )

        return F.array_compact(F.transform(blocks, index_if_boundary))

    def build_segment(start: Column, end: Column) -> Column:
        return F.struct(
            F.array_compact(F.slice(layout, start + 1, end - start)).alias("lines"),
            F.array_max(F.slice(blocks, start + 1, end - start)).alias("peak"),
        )

    return F.zip_with(
        find_boundaries(rising=True), find_boundaries(rising=False), build_segment
    )


def _main_segment_index(segments: Column, min_density: Column) -> Column:
    """Return the index of the highest-scoring candidate segment."""

    def score_segment(segment: Column, index: Column) -> Column:
        lines = segment.lines
        has_headline = F.array_contains(lines.headline, True) & (F.size(lines) > 1)
        num_signals = has_headline.cast("int") + F.array_contains(
            lines.article, True
        ).cast("int")
        weight = F.aggregate(lines.weight, F.lit(0.0), lambda acc, x: acc + x)
        score = F.when(
            (segment.peak >= min_density) | (num_signals > 0),
            weight * F.pow(MARKUP_BONUS, num_signals),
        )
        return F.struct(score.alias("merit"), (-index).alias("earliness"))

    return -F.array_max(F.transform(segments, score_segment)).earliness


def _build_article_text(segments: Column, main_index: Column) -> Column:
    sibling_key = F.get(F.get(segments, main_index).lines, 0).kin

    def is_article_segment(segment: Column, index: Column) -> Column:
        return (index == main_index) | (F.get(segment.lines, 0).kin == sibling_key)

    article_lines = F.flatten(F.filter(segments, is_article_segment).lines)
    preceding_lines = F.flatten(F.slice(segments, 1, main_index).lines)
    headline = F.try_element_at(
        F.filter(preceding_lines, lambda line: line.headline), F.lit(-1)
    ).text
    return F.concat_ws(
        "\n",
        F.when(~F.array_contains(article_lines.headline, True), headline),
        article_lines.text,
    )
